import fnmatch
import random

from tablekit.operators.many_search import find_patterns, find_texts

LINES = ["", "one two three", "*two* [x]", "Two", "aaaa", "caf\u00e9 \U0001f600 end", "tab\there", "no match", "b.c", "a" * 20_000 + "two"]


def _lines(spark, texts):
    return spark.createDataFrame([("/srv/s1/f", i + 1, t) for i, t in enumerate(texts)], "path string, line_no bigint, line string").repartition(3)


def test_every_text_is_found_in_every_line_that_holds_it(spark):
    wanted = ["two", "wo", "o t", "*two*", "[x]", "a", "aa", "aaaaa", "\u00e9 \U0001f600", "\t", ".", "absent", "", None, "two"]
    texts = spark.createDataFrame([(t,) for t in wanted], "payload string")
    expected = sorted((i + 1, t) for i, line in enumerate(LINES) for t in set(wanted) if t and t in line)
    for block_chars in (1_000, 7):
        found = find_texts(_lines(spark, LINES), texts, block_chars).collect()
        assert sorted((r.line_no, r.text) for r in found) == expected
        assert all(r.line == LINES[r.line_no - 1] for r in found)


def test_searches_for_nothing_and_in_nothing_give_no_rows(spark):
    texts = spark.createDataFrame([("",), (None,)], "t string")
    assert find_texts(_lines(spark, LINES), texts).collect() == []
    assert find_texts(_lines(spark, LINES).limit(0), spark.createDataFrame([("a",)], "t string")).collect() == []


def test_a_thousand_patterns_in_one_pass_equal_single_searches(spark):
    pick = random.Random(5)
    some = lambda letters, least, most: "".join(pick.choice(letters) for _ in range(pick.randint(least, most)))
    lines = LINES + [some("abc d", 0, 12) for _ in range(150)]
    patterns = ["*", "?", "", "[ab]*", "*two*", "*[*"] + ["*" + some("abcd?* ", 1, 5) + "*" for _ in range(1_000)]
    found = find_patterns(_lines(spark, lines), patterns).collect()
    expected = sorted((i + 1, p) for i, line in enumerate(lines) for p in set(patterns) if fnmatch.fnmatchcase(line, p))
    assert sorted((r.line_no, r.pattern) for r in found) == expected
