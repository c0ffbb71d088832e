import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows
from tablekit.plans import load

QUERIES = [
    (load.capacity_label, load.CAPACITY_LABEL_SQL),
    (load.signal_magnitude, load.SIGNAL_MAGNITUDE_SQL),
    (load.signal_histogram, load.SIGNAL_HISTOGRAM_SQL),
    (load.service_scaling_plan, load.SERVICE_SCALING_PLAN_SQL),
    (load.service_plan_backtest, load.SERVICE_PLAN_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_capacity_hand_cases(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 0.7, -1.0, 1.5, 2.0, 3.0]], "signal double")
    out = df.select(load.capacity_demand(F.col("signal")).alias("d")).withColumn("s", load.capacity_size(F.col("d")))
    rows = out.collect()
    assert [r.d for r in rows] == [0.0, 0.0, 2.0, 4.0, 8.0, 18.0]
    assert [r.s for r in rows] == [1.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_forest_holds_out_by_id_and_scores(spark, small_dir):
    scored = load.capacity_forest_train_score(spark, small_dir)
    labelled = load.capacity_label(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/load_readings.parquet").select("reading_id", "signal").distinct(),
        "reading_id").where("signal is not null")
    from tablekit.operators.ml import hash_split_flag

    expected = {r.reading_id for r in labelled.where(hash_split_flag(F.col("reading_id"))).collect()}
    got = [r.reading_id for r in scored.collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    acc = load.capacity_accuracy(scored).first()
    assert acc.accuracy >= 0.99


def test_fresh_period_scores_all_later_rows_and_no_others(spark, small_dir):
    scored = load.capacity_fresh_score(spark, small_dir)
    later = load.capacity_label(spark, small_dir).where(F.col("size").isNotNull() & (F.col("ts") >= F.lit("2023-07-01 00:00:00").cast("timestamp")))
    assert sorted(r.reading_id for r in scored.collect()) == sorted(r.reading_id for r in later.collect())
    assert load.capacity_accuracy(scored).first().accuracy >= 0.99


def test_hour_fields_ignore_session_time_zone(spark):
    import datetime as dt

    ts = dt.datetime(2023, 3, 1, 10, 45, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(load.hour_of_day("ts").alias("h"), F.unix_micros(load.hour_start("ts")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == 10
    assert row.s == int(dt.datetime(2023, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_scaling_plan_by_hand(spark):
    rows = [(1, 23, 2.0)] * 19 + [(1, 23, 5.0), (1, 0, 4.0), (1, 0, None), (1, 2, 3.0), (2, 5, None)]
    plan = {(r.service_id, r.hour): r for r in load.scaling_plan(spark.createDataFrame(rows, "service_id long, hour int, size double")).collect()}
    assert len(plan) == 48
    got = lambda *key: (plan[key].n_readings, plan[key].size, plan[key].step)
    assert [got(1, 23), got(1, 0), got(1, 1), got(1, 2)] == [(20, 2.0, None), (1, 4.0, 2.0), (0, None, None), (1, 3.0, None)]
    assert got(2, 5) == (0, None, None)


def test_a_higher_percent_is_never_short_more_often(spark, small_dir):
    runs = [{r.service_id: r for r in load.service_plan_backtest(spark, small_dir, percent=p).collect()} for p in (50, 80, 95, 100)]
    assert runs[0]
    for low, high in zip(runs, runs[1:]):
        assert low.keys() == high.keys()
        assert all(high[s].n_short <= low[s].n_short and high[s].idle >= low[s].idle for s in low)


def test_forest_accuracy_report(spark, small_dir):
    report = load.capacity_forest_accuracy(spark, small_dir).first()
    assert report.n > 0 and report.accuracy >= 0.99 and report.accuracy == report.n_correct / report.n
