import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import divergence, jobs
from tablekit.llm.bpe import vocabulary_path
from tablekit.llm.divergence import source_divergence
from tablekit.llm.merkle import fold_path, merkle_proofs, row_digest
from tablekit.llm.token_counts import TokenCounter, read_merges, token_count
from tablekit.sources.tables import read_named


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fanout):
    """(root, for every leaf the digests before and after its node on each level), by definition."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, range(len(paths))):
            first = place[i] // fanout * fanout
            path.append(("".join(nodes[first:place[i]]), "".join(nodes[place[i] + 1:first + fanout])))
            place[i] //= fanout
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout,depth,sizes", [(3, 1, [1, 40, 2, 9, 10]), (2, 2, [33, 3]), (3, 7, [5]), (3, 7, [1])])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, depth, sizes):
    sources = [None, "A", "a", "ä", "\U0001f600"]
    rows = [(sources[s], i, sha(f"{s} {i}"), "x") for s, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    proofs = merkle_proofs(spark.createDataFrame(rows, "source string, doc_id long, leaf string, root string"), fanout, depth)
    trees = [tree([sha(f"{s} {i}") for i in range(n)], fanout) for s, n in enumerate(sizes)]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    expected = {sha(f"{s} {i}"): (subroot, root, path + above[s]) for s, (subroot, paths) in enumerate(trees) for i, path in enumerate(paths)}
    found = proofs.withColumn("folded", fold_path(F.col("leaf"), F.col("path"))).collect()
    assert {r.leaf: (r.subroot, r.root, [tuple(step) for step in r.path]) for r in found} == expected
    assert len(found) == len(rows) and all(r.folded == root for r in found)


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "-", "")], "a long, b string, c string").select(row_digest("a", "b", "c")).collect()
    assert [r[0] for r in rows] == [sha("1:1-2:é"), sha("-1:-0:")]


def test_rows_without_ids_and_repeated_rows_are_proven(spark):
    leaves = spark.createDataFrame([(None, None, sha("x"))] * 3 + [(None, 1, sha("y"))] * 2, "source string, doc_id long, leaf string")
    rows = merkle_proofs(leaves, 2, 1).withColumn("folded", fold_path(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 5 and all(r.folded == r.root for r in rows)
    assert merkle_proofs(leaves.limit(0)).count() == 0


def test_lost_line_feeds_fail_the_audit(spark, odd_dir):
    texts = {r.doc_id: r.text for r in read_named(spark, odd_dir, "documents").collect()}
    rows = jobs.manifest_audit(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 2 == 1 or "\n" not in (texts[r.doc_id] or ""))


TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_divergence(rows, least, extra=5, top=50):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            return {t: 1 + 10 ** 9 * (count[t] + extra) // (sum(count[k] for k in kept) + extra * len(kept)) for t in kept}

        by_source = {s: shares(counts[lang, s]) for s in sources}
        everywhere = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, own in by_source.items():
            parts = {
                "pair": {o: sum(abs(own[t] - by_source[o][t]) for t in kept) for o in sources if o != s},
                "term": {t: own[t] - everywhere[t] for t in kept if counts[lang, s][t] and own[t] > everywhere[t]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1) if part == "pair" or i <= top]
    return sorted(out)


@pytest.mark.parametrize("cells", [divergence.CELLS, 10])
def test_divergence_equals_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence, "PAIRS", cells)
    draw = random.Random(2)
    words = ["the", "The", "a", "ä", "É", "x" * 8, "x" * 9, "y" * 16, "y" * 17, "中文" * 9, "z" * 3000, "z9z", "it's"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", "", "\n", "1"]) for _ in range(draw.randrange(20)))
    rows = [(draw.choice([text(), text(), None]), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ä", None])) for _ in range(400)]
    rows += [("alone", "fr", "a"), (None, "fr", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    assert sorted(map(tuple, source_divergence(docs, least=20).collect())) == plain_divergence(rows, 20)


def test_divergence_of_odd_documents(spark, odd_dir):
    docs = read_named(spark, odd_dir, "documents")
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(rows, 30)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(None, "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_merges(vocabulary_path(None, "word_bpe_49k.json")))


PARTS = ["a", "aa", "in", "ing", "The", "st", "er", "'", "'s", "'re", "'ll", "İ", "ΑΣ", "é", "é", "中", "1", "٣", "!", "!!", "<|endoftext|>", "<|", "\n", " ", "\x85", "\x00", "👍🏽"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=15).map("".join), max_size=8))
def test_token_counts_equal_those_of_the_tokenizer(counter, tokenizer, texts):
    assert counter.count(texts).tolist() == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_count_of_long_and_missing_texts(spark, tokenizer):
    texts = [None, "", "  ", "ab" * 5000, "the cat's 12 " * 5000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.withColumn("n", token_count(F.col("text"), spark, vocabulary_path(None, "word_bpe_49k.json"))).collect()
    assert [r.n for r in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_forgotten_states_are_made_again(counter):
    before = counter.count(["some words again"])
    counter._forget()
    assert counter.count(["some words again"]).tolist() == before.tolist()
