"""Results stay whole and exact when one key holds a third of all rows (made-up rows built by the tests)."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tablekit.operators.merge import upsert
from tablekit.operators.ranking import running_total_before, with_previous
from tablekit.plans import rates


def test_upsert_with_a_hot_stored_key(spark):
    day = dt.date(2020, 1, 1)
    stored_rows = [(day, "HOT", Decimal(i % 7)) for i in range(3000)]
    stored_rows += [(day + dt.timedelta(days=i), f"C{i % 50}", Decimal(i)) for i in range(6000)]
    stored = spark.createDataFrame(stored_rows, "RateDate date, Country string, Value decimal(18,6)").repartition(13)
    t = dt.datetime(2021, 1, 1)
    feed_rows = [("f.csv", i, "2020-01-01", "HOT", str(i), t) for i in range(2, 3000)]
    feed_rows += [("g.csv", i, "2021-06-01", f"N{i % 10}", "1.5", t) for i in range(2, 6000)]
    feed = spark.createDataFrame(feed_rows, "source_file string, line_no int, Date string, Country string, "
                                            "Value string, loaded_at timestamp").repartition(11)
    out = rates.load_rates(stored, feed)
    counts = {r.action: r.n for r in out.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"update": 3000, "keep": 6000, "insert": 10}
    hot = out.where("Country = 'HOT'").select("Value").distinct().collect()
    assert [r.Value for r in hot] == [Decimal("2999.000000")]


def test_running_total_with_a_dominant_group(spark):
    rows = [("big", i, 1) for i in range(3000)] + [(f"g{i % 20}", i, 2) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_total_before(df, ["g"], ["k"], "v", ranges=9).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "k", "v"]).sort_values(["g", "k"])
    pdf["expect"] = pdf.groupby("g")["v"].cumsum() - pdf["v"]
    merged = got.merge(pdf, on=["g", "k", "v"])
    assert len(merged) == len(rows) and (merged["total_before"] == merged["expect"]).all()


def test_upsert_generic_hot_winner_side_is_one_row_per_key(spark):
    stored = spark.createDataFrame([("a", 1)] * 500 + [("b", 2)], "k string, v int")
    winners = spark.createDataFrame([("a", 9), ("c", 3)], "k string, v int")
    got = sorted((r.k, r.v, r.action) for r in upsert(stored, winners, ["k"], ["v"]).collect())
    assert got.count(("a", 9, "update")) == 500 and ("b", 2, "keep") in got and ("c", 3, "insert") in got
    assert len(got) == 502


def test_previous_row_of_a_dominant_group(spark):
    rows = [("big", i // 2, i % 3) for i in range(3000)] + [(None, i, None) for i in range(50)] + [("one", 1, 1)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    out = with_previous(df, ["g"], ["k", "v"], ranges=9)
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2] or 0)):
        by_group.setdefault(r[0], []).append(r[1:])
    expected = [(g, *b, a) for g, series in by_group.items() for a, b in zip([None, *series], series)]
    got = [(r.g, r.k, r.v, r.previous and tuple(r.previous)) for r in out.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # these few rows would be put into one task again
    try:
        tasks = with_previous(df, ["g"], ["k", "v"], ranges=9).where("g = 'big'").select(F.spark_partition_id().alias("task"))
        assert tasks.distinct().count() > 2
    finally:
        spark.conf.set(coalesce, before)


def test_rate_growth_of_a_dominant_country(spark):
    day = dt.date(2020, 1, 1)
    rows = [(day + dt.timedelta(days=i), "HOT", Decimal(i + 1)) for i in range(2000)] + [(day, "C", Decimal(1))]
    rates_table = spark.createDataFrame(rows, "RateDate date, Country string, Value decimal(18,6)")
    got = {r.RateDate: r for r in rates.rate_growth(rates_table).collect()}
    assert len(got) == 1999 and day not in got
    assert all(r.prev_date == d - dt.timedelta(days=1) and r.ratio == (i + 2) / (i + 1) for i, (d, r) in enumerate(sorted(got.items())))
