from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcompare import assert_same_rows
from tablekit.functions.text import words
from tablekit.plans import documents as docs

QUERIES = [
    (docs.word_count, docs.WORD_COUNT_SQL),
    (docs.distinct_text_word_stats, docs.DISTINCT_TEXT_WORD_STATS_SQL),
    (docs.top_words, docs.TOP_WORDS_SQL),
    (docs.frequent_words_approx, docs.FREQUENT_WORDS_APPROX_SQL),
    (docs.document_line_search, docs.DOCUMENT_LINE_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_document_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_word_count_hand_case(spark):
    df = spark.createDataFrame([(1, "a  A a, a"), (2, None), (3, "")], "doc_id long, text string")
    got = sorted(tuple(r) for r in docs.word_counts(df).collect())
    assert got == [(1, "A", 1), (1, "a", 2), (1, "a,", 1)]


def test_words_of_repeated_ids_are_counted_together(spark):
    rows = [(1, "b a b"), (2, "a b"), (2, "b"), (2, "b"), (None, "a"), (None, "a c"), (3, " "), (4, None), (4, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = Counter((doc_id, word) for doc_id, text in rows for word in (text or "").split())
    got = [tuple(r) for r in docs.word_counts(df).collect()]
    assert len(got) == len(expected) and {(doc_id, word): n for doc_id, word, n in got} == expected


def test_words_of_single_ids_are_counted_without_a_shuffle(spark, small_dir):
    counts = docs.word_count(spark, small_dir)
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Exchange hashpartitioning" not in plan and "HashAggregate" not in plan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab,\t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　 é")),
                        max_size=12), min_size=1, max_size=5))
def test_words_match_str_split(spark_session_cache, texts):
    spark = spark_session_cache
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(words(F.col("t"))).collect()]
    assert got == [t.split() for t in texts]


@pytest.fixture(scope="module")
def spark_session_cache(spark):
    return spark


def test_distinct_texts_evaluated_once(spark):
    df = spark.createDataFrame([(1, "x y x"), (2, "x y x"), (3, None)], "doc_id long, text string")
    from tablekit.operators.distinct import apply_per_distinct

    out = apply_per_distinct(df, "text", docs.text_word_stats, ["n_words", "n_distinct_words"])
    got = sorted((r.doc_id, r.n_words, r.n_distinct_words) for r in out.collect())
    assert got == [(1, 3, 2), (2, 3, 2), (3, 0, 0)]
