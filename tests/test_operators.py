"""Hand-made cases for single operators."""

import numpy as np
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import functions as F

from tablekit.operators.growth import successive_ratio
from tablekit.operators.merge import classify_changes, latest_per_key, lookup
from tablekit.operators.ml import string_indexer
from tablekit.operators.ranking import global_row_number


def test_successive_ratio_one_to_ten(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(1, 11)], "k string, pos int, v double")
    out = successive_ratio(df, "v", ["k"], [F.col("pos")], carry=["pos"]).orderBy("pos").collect()
    assert [r.ratio_4 for r in out] == [2.0, 1.5, 1.3333, 1.25, 1.2, 1.1667, 1.1429, 1.125, 1.1111]
    values = np.arange(1, 11, dtype=float)
    assert np.allclose([r.log_ratio for r in out], np.log(values[1:] / values[:-1]))


def test_successive_ratio_zero_and_null(spark):
    df = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 0.0), ("s", 3, 5.0), ("t", 1, None), ("t", 2, 3.0)],
                               "k string, pos int, v double")
    out = {(r.k, r.pos): r for r in successive_ratio(df, "v", ["k"], [F.col("pos")], carry=["pos"]).collect()}
    assert out[("s", 2)].ratio == 0.0 and out[("s", 2)].log_ratio is None
    assert out[("s", 3)].ratio is None and out[("s", 3)].log_ratio is None
    assert out[("t", 2)].ratio is None and len(out) == 3


def test_string_index_most_frequent_first_ties_by_code_point(spark):
    df = spark.createDataFrame([("z",), ("b",), ("a",), ("z",)], "c string")
    labels = string_indexer("c", "i").fit(df).labelsArray[0]
    assert list(labels) == ["z", "a", "b"]


def test_vector_index_zero_first_then_ascending(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (2.0,)], "f double")
    vec = VectorAssembler(inputCols=["f"], outputCol="v").transform(df)
    maps = VectorIndexer(inputCol="v", outputCol="w", maxCategories=4).fit(vec).categoryMaps
    assert maps[0] == {0.0: 0, -1.0: 1, 1.0: 2, 2.0: 3}


def test_lookup_matches_null_keys_and_fans_out(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("a", 21)], "k string, v int")
    got = sorted((r.k or "", r.v, r.v_table) for r in lookup(left, right, ["k"]).collect())
    assert got == [("", 1, 10), ("a", 2, 20), ("a", 2, 21)]


def test_classify_by_presence_not_value(spark):
    incoming = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    stored = spark.createDataFrame([("a", None), ("a", None), (None, 5)], "k string, v int")
    got = sorted((r.k or "", r.action) for r in classify_changes(incoming, stored, ["k"]).collect())
    assert got == [("", "update"), ("a", "update"), ("b", "insert")]


def test_latest_per_key_orders_lexicographically(spark):
    df = spark.createDataFrame([("k", 2, "a", 1), ("k", 2, "b", 0), ("k", 1, "z", 9), (None, 1, "x", 7)],
                               "key string, t int, f string, v int")
    got = sorted((r.key or "", r.v) for r in latest_per_key(df, ["key"], ["t", "f"], ["v"]).collect())
    assert got == [("", 7), ("k", 0)]


def test_global_row_number_is_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(5)
    out = global_row_number(df, ["x"], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, 1001))
    assert all(r.n == r.x + 1 for r in out)


def test_latest_per_key_fast_path_agrees(spark):
    df = spark.createDataFrame([("k", 1, 1.0, None), ("k", 3, None, 2.0), ("k", 3, None, 2.0), ("j", 2, 5.0, 6.0)],
                               "key string, t int, a double, b double")
    slow = sorted(map(tuple, latest_per_key(df, ["key"], ["t"], ["t", "a", "b"]).collect()))
    fast = latest_per_key(df, ["key"], ["t"], ["t", "a", "b"], order_is_total=True)
    assert sorted(map(tuple, fast.collect())) == slow == [("j", 2, 5.0, 6.0), ("k", 3, None, 2.0)]
    assert "HashAggregate" in fast._jdf.queryExecution().executedPlan().toString()


def test_upsert_rejects_repeated_incoming_keys(spark):
    import pytest

    from tablekit.operators.merge import upsert

    stored = spark.createDataFrame([("a", 1)], "k string, v int")
    incoming = spark.createDataFrame([("b", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    with pytest.raises(ValueError, match="repeat keys"):
        upsert(stored, incoming, ["k"], ["v"])
