import os

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows
from tablekit.plans import rates, usage
from tablekit.streaming import streams


def _fresh(tmp_path, name):
    return str(tmp_path / name)


def test_rate_stream_equals_batch_load_and_survives_restart(spark, small_dir, tmp_path):
    sink = _fresh(tmp_path, "rates")
    first = streams.rate_feed_stream_upsert(spark, small_dir, sink_root=sink)
    sql = "SELECT RateDate, Country, Value FROM (" + rates.RATE_FEED_UPSERT_SQL + ")"
    assert_same_rows(first, small_dir, sql)
    again = streams.rate_feed_stream_upsert(spark, small_dir, sink_root=sink)
    assert_same_rows(again, small_dir, sql)
    quarantined = streams.quarantined_lines(spark, sink)
    assert_same_rows(quarantined, small_dir, rates.RATE_FEED_QUARANTINE_SQL)


def test_rate_stream_in_several_batches(spark, odd_dir, tmp_path):
    # split the feed into delivery files so the stream sees several batches, late files included
    src = _fresh(tmp_path, "feed")
    feed = spark.read.parquet(f"{odd_dir}/rate_feed.parquet")
    feed.repartition(6, "source_file").write.parquet(src)
    sink = _fresh(tmp_path, "sink")
    stream = streams.stream_parquet(spark, src, max_files_per_trigger=1)
    streams.run_until_caught_up(streams.start_rate_feed_stream(stream, sink, f"{sink}/_ck"))
    got = streams.current_rates(spark.read.parquet(f"{odd_dir}/daily_rates.parquet"), sink)
    assert len([d for d in os.listdir(f"{sink}/winners") if d.startswith("epoch=")]) > 1
    assert_same_rows(got, odd_dir, "SELECT RateDate, Country, Value FROM (" + rates.RATE_FEED_UPSERT_SQL + ")")


def test_usage_stream_equals_batch_totals(spark, odd_dir, tmp_path):
    got = streams.usage_stream_cost_totals(spark, odd_dir, sink_root=_fresh(tmp_path, "usage"))
    assert_same_rows(got, odd_dir, usage.ACCOUNT_COST_TOTALS_SQL)


def test_hourly_load_counts_repeats_once(spark, odd_dir, tmp_path):
    got = streams.service_hourly_load(spark, odd_dir, sink_root=_fresh(tmp_path, "load"))
    assert_same_rows(got, odd_dir, streams.SERVICE_HOURLY_LOAD_SQL)


def test_inspection_stream_scores_each_test_once(spark, small_dir, tmp_path):
    got = streams.inspection_stream_scoring(spark, small_dir, sink_root=_fresh(tmp_path, "insp"))
    from tablekit.plans import inspections as insp

    expected = {r.test_id for r in insp.inspection_cohort_features(spark, small_dir).collect()}
    rows = got.collect()
    assert len(rows) == len(expected) and {r.test_id for r in rows} == expected
    assert all(r.predictedTestResult in ("F", "P") for r in rows)


def test_compaction_keeps_the_merged_result(spark, small_dir, tmp_path):
    # the feed split into several files only so that the stream sees several batches
    src = _fresh(tmp_path, "feed")
    spark.read.parquet(f"{small_dir}/rate_feed.parquet").repartition(4, "source_file").write.parquet(src)
    sink = _fresh(tmp_path, "sink")
    stream = streams.stream_parquet(spark, src, max_files_per_trigger=2)
    streams.run_until_caught_up(streams.start_rate_feed_stream(stream, sink, f"{sink}/_ck"))
    upto = streams.compact(spark, sink, "winners", streams.RATE_WINNER_SCHEMA, rates.KEYS, rates.WINNER_ORDER)
    assert upto is not None and os.path.exists(f"{sink}/winners_compacted/upto={upto}/_SUCCESS")
    stored = spark.read.parquet(f"{small_dir}/daily_rates.parquet")
    sql = "SELECT RateDate, Country, Value FROM (" + rates.RATE_FEED_UPSERT_SQL + ")"
    assert_same_rows(streams.current_rates(stored, sink), small_dir, sql)
    assert streams.compact(spark, sink, "winners", streams.RATE_WINNER_SCHEMA, rates.KEYS, rates.WINNER_ORDER) == upto


def test_hourly_load_over_several_batches(spark, odd_dir, tmp_path):
    # the readings split into several files only so that the stream sees several batches
    src = _fresh(tmp_path, "readings")
    readings = spark.read.parquet(f"{odd_dir}/load_readings.parquet")
    micros = readings.withColumn("_r", F.unix_micros("received_at"))
    cuts = micros.approxQuantile("_r", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *cuts, None]
    ranges = list(zip(edges, edges[1:]))
    for lo, hi in [ranges[0], *ranges[2:], ranges[1]]:  # the second file is delivered last
        part = micros
        if lo is not None:
            part = part.where(F.col("_r") > lo)
        if hi is not None:
            part = part.where(F.col("_r") <= hi)
        part.drop("_r").coalesce(1).write.mode("append").parquet(src)
    sink = _fresh(tmp_path, "sink")
    stream = streams.stream_parquet(spark, src, max_files_per_trigger=1)
    streams.run_until_caught_up(streams.start_hourly_load_stream(stream, sink, f"{sink}/_ck"))
    assert len([d for d in os.listdir(f"{sink}/readings") if d.startswith("epoch=")]) > 1
    assert_same_rows(streams.current_hourly_load(spark, sink), odd_dir, streams.SERVICE_HOURLY_LOAD_SQL)
    assert streams.compact_readings(spark, sink) is not None
    assert_same_rows(streams.current_hourly_load(spark, sink), odd_dir, streams.SERVICE_HOURLY_LOAD_SQL)


def test_stream_source_accepts_folders_named_like_files(spark, tmp_path):
    folder = str(tmp_path / "table.parquet")
    spark.range(0, 7).write.parquet(folder)
    stream = streams.stream_parquet(spark, folder)
    seen = []
    query = (stream.writeStream.option("checkpointLocation", str(tmp_path / "ck"))
             .foreachBatch(lambda batch, epoch: seen.append(batch.count())).trigger(availableNow=True).start())
    streams.run_until_caught_up(query)
    assert sum(seen) == 7


def test_a_stream_that_fails_within_a_batch_goes_on_without_loss_or_doubles(spark, odd_dir, tmp_path, monkeypatch):
    # the feed split into several files only so that the stream sees several batches
    src, sink = _fresh(tmp_path, "feed"), _fresh(tmp_path, "sink")
    spark.read.parquet(f"{odd_dir}/rate_feed.parquet").repartition(4, "source_file").write.parquet(src)
    run = lambda: streams.run_until_caught_up(streams.start_rate_feed_stream(streams.stream_parquet(spark, src, 1), sink, f"{sink}/_ck"))
    clean, calls = rates.clean_rate_lines, []

    def fail_once(batch):
        calls.append(1)
        if len(calls) == 2:  # the batch's quarantine is written by now, its winners are not
            raise RuntimeError("made up for the test")
        return clean(batch)

    monkeypatch.setattr(rates, "clean_rate_lines", fail_once)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    run()
    assert len(calls) > 3
    stored = spark.read.parquet(f"{odd_dir}/daily_rates.parquet")
    assert_same_rows(streams.current_rates(stored, sink), odd_dir, "SELECT RateDate, Country, Value FROM (" + rates.RATE_FEED_UPSERT_SQL + ")")
    assert_same_rows(streams.quarantined_lines(spark, sink), odd_dir, rates.RATE_FEED_QUARANTINE_SQL)


def test_streamed_scores_are_accurate(spark, tmp_path):
    scored = streams.inspection_stream_scoring(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), sink_root=_fresh(tmp_path, "scores"))
    share = scored.agg(F.avg((F.col("predictedTestResult") == F.col("test_result")).cast("int"))).first()[0]
    assert share >= 0.85
