import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.learning import fold
from tablekit.llm.line_templates import drop_recurring_lines
from tablekit.llm.quality import fit_quality, quality_score
from tablekit.llm.secret_scan import RULES, mask_spans, secret_spans, trigram_query
from tablekit.llm.toxicity import fit_toxicity, toxicity_score

# Made-up credentials, only to have something to find.
SECRETS = [
    None, "", "plain text", 'password = "hunter22"', "PASSWD:abc", "api_key: 'AbC-123_x' apikey=zzzzzzz", "ſecret=abcdefg",
    "my token = " + "0a" * 20 + " and " + "f" * 23 + " " + "0" * 24, "é AKIA" + "B2" * 9 + " AKIASHORT",
    "token=password=secret99", "secret" * 500 + "=abcdef", "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END", "token=abcdef token=abcdef",
]


def brute_spans(text):
    found = []
    for order, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end()))
    return [(RULES[k].kind, a, b) for a, k, b in sorted(found)]


def test_secret_spans_match_a_full_scan(spark):
    docs = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    rows = docs.withColumn("found", secret_spans(F.col("text"))).withColumn("masked", mask_spans(F.col("text"), F.col("found"))).collect()
    for r in rows:
        assert [tuple(s) for s in r.found] == brute_spans(r.text)
        assert r.masked == r.text if not r.found else not brute_spans(r.masked)
    assert sum(bool(r.found) for r in rows) == 8
    assert rows[3].masked == "[secret]\"" and rows[2].masked == "plain text"


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") is None and trigram_query("(abcd|x)y") is None
    assert trigram_query("ab(cd)?e(FGH)+") == frozenset([frozenset([b"fgh"])])
    assert trigram_query("abcd|xyz") == frozenset([frozenset([b"abc", b"bcd"]), frozenset([b"xyz"])])


def labelled(spark, bad):
    """Made-up documents; every third is spoiled by ``bad`` and labelled so."""
    draw = random.Random(2)
    rows = []
    for i in range(900):
        words = ["".join(draw.choice("aeioubdfgklmnprst") for _ in range(draw.randrange(2, 8))) for _ in range(draw.randrange(8, 60))]
        rows.append((i, " ".join(bad(words, draw) if i % 3 == 0 else words), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows] + [(5000, None, 1), (5001, "", 1), (None, "w " * 9000, 1)], "doc_id long, text string, label int")
    return docs, spark.createDataFrame([(i, 1 - y, y) for i, _, y in rows] + [(0, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def held_out_accuracy(docs, labels, score, label):
    held = docs.where(fold(F.col("doc_id"), 4) == 2).select("doc_id", score.alias("score")).join(labels, "doc_id").where(F.col(label).isNotNull())
    return held.agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]


@pytest.mark.parametrize("fit, score, label, bad", [
    (fit_quality, quality_score, "quality", lambda words, draw: [w.upper() + "!!" for w in words]),
    (fit_toxicity, toxicity_score, "toxic", lambda words, draw: [*words[:4], draw.choice(["zorkish", "zorked", "quibly"]), *words[4:]]),
])
def test_classifiers_learn_and_score_every_row(spark, fit, score, label, bad):
    docs, labels = labelled(spark, bad)
    model = fit(docs, labels, fold(F.col("doc_id"), 4) != 2)
    assert held_out_accuracy(docs, labels, score(F.col("text"), model), label) > 0.95
    scores = [r[0] for r in docs.select(score(F.col("text"), model)).collect()]
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores)
    unlabelled = fit(docs, labels.limit(0), F.lit(True))
    assert 0 <= docs.limit(1).select(score(F.col("text"), unlabelled)).first()[0] <= 1
    assert docs.limit(0).select(score(F.col("text"), model)).count() == 0


def test_recurring_lines_go_and_others_stay(spark):
    draw = random.Random(3)
    unique = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(9))
    texts = {i: [unique(), f"Posted by {draw.choice('xyz')}{i} on the public board of 2024-01-{i:02}", unique(), ""] for i in range(1, 9)}
    rows = [(i, "\n".join(lines)) for i, lines in texts.items()] + [(50, None), (51, ""), (52, "rare\nrare\nrare\nrare"), (None, texts[1][1])]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    for i, lines in texts.items():
        assert got[i].text == "\n".join([lines[0], lines[2], ""]) and (got[i].n_lines, got[i].n_dropped) == (4, 1)
    assert (got[50].text, got[51].text, got[52].n_dropped, got[None].n_dropped) == (None, "", 0, 1)
    assert drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_go_with_changed_words_anywhere(spark):
    fixed = "all texts of this board are free to copy for any use but sale and need a link".split()
    changed = lambda i: " ".join(f"new{'abcd'[i]}" if k in (4 + i, 8 + i, 12 + i) else word for k, word in enumerate(fixed))
    docs = spark.createDataFrame([(i, f"own{'abcd'[i]} text\n{changed(i)}") for i in range(4)], "doc_id long, text string")
    assert sorted(r.text for r in drop_recurring_lines(docs).collect()) == ["owna text", "ownb text", "ownc text", "ownd text"]


def test_short_lines_with_a_common_opening_stay(spark):
    lines = ["i want to sleep", "i want to eat", "i want to sing", "he said that nobody came", "he said that rain helps", "he said that dogs bark"]
    docs = spark.createDataFrame([(i, f"{line}\nread more here\nshare this page with friends") for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()} == dict(enumerate(lines))


def test_long_lines_of_two_documents_stay_in_one(spark):
    long, numbers = " ".join(f"word{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(60)), lambda k: " ".join(str(i * k) for i in range(60))
    rows = [(7, f"one\n{long}"), (3, f"two\n{long}"), (8, numbers(3)), (9, numbers(7)), (None, long.upper()), (None, long.upper())]
    for docs in (rows[:4], rows):  # with ids of their own, and with rows that have none
        got = drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string"), documents=9).collect()
        assert sorted((r.doc_id or 99, r.text) for r in got) == sorted(
            [(7, "one"), (3, rows[1][1]), rows[2], rows[3]] + ([(99, ""), (99, long.upper())] if len(docs) > 4 else []))


def plain_template_lines(docs, documents=3, share=0.6):
    """The lines to drop, by definition: docs is a list of documents, each a list of lines."""
    leaf = lambda line: (len(line.split()), *line.split()[:3])
    words = lambda line: [*enumerate(line.split()[3:])]
    holders = lambda of: {key: len({d for d, k in of if k == key}) for key in {k for _, k in of}}
    held = {(d, line) for d, lines in enumerate(docs) for line in lines}
    leaves = holders([(d, leaf(line)) for d, line in held])
    common = holders([(d, (leaf(line), w)) for d, line in held for w in words(line)])
    known = {line: sorted(((common[leaf(line), w], *w) for w in words(line) if common[leaf(line), w] >= documents), reverse=True)
             for _, line in held if leaves[leaf(line)] >= documents}
    known = {line: [w[1:] for w in found] for line, found in known.items() if len(found) >= share * len(words(line))}
    branch = {line: (leaf(line), *found[:2]) for line, found in known.items()}
    in_branch = holders([(d, branch[line]) for d, line in held if line in branch])
    shared = holders([(d, (branch[line], w)) for d, line in held if line in branch for w in known[line]])
    dropped = set()
    for line, found in known.items():
        n = in_branch[branch[line]]
        fixed = [w for w in found if shared[branch[line], w] >= max(documents, n / 2)]
        beyond = [w for w in fixed if w not in found[:2]]
        if n >= documents and len(fixed) >= share * len(words(line)) and len(beyond) >= min(1, len(words(line)) - len(found[:2])):
            dropped.add(line)
    return dropped


@pytest.mark.parametrize("n, words", [(300, 12), (3000, 300)])
def test_template_lines_equal_the_plain_rule(spark, n, words):
    draw = random.Random(n)
    name = lambda k: "".join("abcdefghij"[int(c)] for c in str(k))
    some = lambda k: [name(draw.randrange(words)) for _ in range(k)]
    docs = [["i want to " + " ".join(some(7))] for _ in range(n)]
    for i in range(20):  # a template with two varying words in the same leaf
        docs[i * 7] = ["i want to thank {} and all {} for your".format(*some(2)) + " help"]
    rows = [(i, "\n".join([f"own{name(i)} text", *lines])) for i, lines in enumerate(docs)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    dropped = {docs[r.doc_id][0] for r in got if r.n_dropped}
    assert dropped == plain_template_lines(docs)
    assert all(docs[i * 7][0] in dropped for i in range(20))
    assert words == 12 or len(dropped) <= 20 + n / 100
