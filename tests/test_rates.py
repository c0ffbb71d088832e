import pytest

from rowcompare import assert_same_rows
from tablekit.plans import rates

QUERIES = [
    (rates.rate_feed_clean, rates.RATE_FEED_CLEAN_SQL),
    (rates.rate_feed_quarantine, rates.RATE_FEED_QUARANTINE_SQL),
    (rates.rate_feed_upsert, rates.RATE_FEED_UPSERT_SQL),
    (rates.rate_feed_change_split, rates.RATE_FEED_CHANGE_SPLIT_SQL),
    (rates.rate_feed_duplicate_keys, rates.RATE_FEED_DUPLICATE_KEYS_SQL),
    (rates.rate_feed_file_audit, rates.RATE_FEED_FILE_AUDIT_SQL),
    (rates.rate_feed_daily_loads, rates.RATE_FEED_DAILY_LOADS_SQL),
    (rates.rate_change_history, rates.RATE_CHANGE_HISTORY_SQL),
    (rates.rates_head_preview, rates.RATES_HEAD_PREVIEW_SQL),
    (rates.rates_left_join_suffixed, rates.RATES_LEFT_JOIN_SUFFIXED_SQL),
    (rates.rates_append_inserts, rates.RATES_APPEND_INSERTS_SQL),
    (rates.rates_update_by_key, rates.RATES_UPDATE_BY_KEY_SQL),
    (rates.stored_rate_duplicate_keys, rates.STORED_RATE_DUPLICATE_KEYS_SQL),
    (rates.stored_rates_labeled_read, rates.STORED_RATES_LABELED_READ_SQL),
    (rates.latest_rate_per_country, rates.LATEST_RATE_PER_COUNTRY_SQL),
    (rates.country_rate_growth, rates.COUNTRY_RATE_GROWTH_SQL),
    (rates.snapshot_publish, rates.SNAPSHOT_PUBLISH_SQL),
    (rates.rate_feed_month_load, rates.RATE_FEED_MONTH_LOAD_SQL),
    (rates.country_rate_calendar, rates.COUNTRY_RATE_CALENDAR_SQL),
    (rates.country_rate_correlation, rates.COUNTRY_RATE_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_rate_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_load_summary_matches_sql(spark, small_dir):
    assert_same_rows(rates.rate_load_summary(spark, small_dir), small_dir, rates.RATE_LOAD_SUMMARY_SQL)


def test_hand_made_upsert(spark):
    import datetime as dt
    from decimal import Decimal

    day = dt.date(2020, 1, 1)
    t = dt.datetime(2021, 1, 1)
    stored = spark.createDataFrame([(day, "A", Decimal(1)), (day, "B", None), (day, "C", Decimal(3))],
                                   "RateDate date, Country string, Value decimal(18,6)")
    # made-up feed lines for the test
    feed = spark.createDataFrame([
        ("f.csv", 2, "2020-01-01", "A", "1", t), ("f.csv", 3, "2020-01-01", "B", "2", t),
        ("f.csv", 4, "2020-01-01", "D", None, t), ("f.csv", 5, "2020-02-31", "E", "1", t),
        ("f.csv", 6, "2020-01-01", None, "NA", t),
    ], "source_file string, line_no int, Date string, Country string, Value string, loaded_at timestamp")
    got = sorted((r.Country or "", str(r.Value), r.action) for r in rates.load_rates(stored, feed).collect())
    assert got == [("", "0.000000", "insert"), ("A", "1.000000", "update"), ("B", "2.000000", "update"),
                   ("C", "3.000000", "keep"), ("D", "0.000000", "insert")]
    again = rates.load_rates(rates.load_rates(stored, feed, action=None), feed)
    assert sorted((r.Country or "", str(r.Value)) for r in again.collect()) == [(c, v) for c, v, _ in got]


def _feed(spark, rows):
    import datetime as dt

    made = [(f"{name}.csv", i, day, country, value, dt.datetime(2021, 1, loaded)) for i, (name, loaded, day, country, value) in enumerate(rows)]
    return spark.createDataFrame(made, "source_file string, line_no int, Date string, Country string, Value string, loaded_at timestamp")


def test_load_leaves_a_table_and_a_quarantine(spark, tmp_path, caplog):
    import datetime as dt
    from decimal import Decimal

    from tablekit.sources.snapshots import read_snapshot

    stored = spark.createDataFrame([(dt.date(2020, 1, 1), "A", Decimal(1)), (dt.date(2020, 1, 1), "C", None)],
                                   "RateDate date, Country string, Value decimal(18,6)")
    # made-up feed lines for the test
    feed = _feed(spark, [("a", 1, "2020-01-01", "A", "5"), ("b", 2, "2020-01-01", "A", "7"), ("b", 2, "2020-01-02", "B", "NA"), ("b", 2, "2020/01/02", "B", "1"), ("b", 2, "", "B", "1")])
    root = str(tmp_path / "load")
    # what a run that stopped half way leaves behind: staged winners and a snapshot without its marker
    spark.range(3).write.parquet(f"{root}/winners")
    spark.range(3).write.parquet(f"{root}/rates/snapshot_id=0")
    (tmp_path / "load" / "rates" / "snapshot_id=0" / "_SUCCESS").unlink()
    with caplog.at_level("INFO"):
        loaded = rates.load_and_publish(stored, feed, root)
    expected = [("2020-01-01", "A", "7.000000", "update"), ("2020-01-01", "C", "None", "keep"), ("2020-01-02", "B", "0.000000", "insert")]
    assert sorted((str(r.RateDate), r.Country, str(r.Value), r.action) for r in loaded.collect()) == expected
    assert read_snapshot(spark, f"{root}/rates").count() == 3
    assert sorted(r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()) == ["bad_date", "missing_date"]
    assert "1 inserted, 1 updated, 1 kept" in caplog.text


def test_delivered_files_by_header_name(spark):
    import datetime as dt

    # made-up files, some of them damaged on purpose
    contents = {
        "a": b"\xef\xbb\xbfDate,Country,Value\r\n2020-01-01,\"A, \"\"b\"\"\",1\r\n\r\n2020-01-02,,\r\n",
        "b": "Unit,Value,Country,Date\nx,2,É,2020-01-03\nx,2,C\nx,2,C,2020-01-03,".encode(),
        "c": b"", "d": b"Date,Country,Amount\n2020-01-01,A,1", "e": b"Date,Country,Value\n\xff,A,1", "f": b"Date,Country,Value",
    }
    files = spark.createDataFrame([(p, dt.datetime(2021, 1, 1), c) for p, c in contents.items()], "path string, modification_time timestamp, content binary")
    lines, rejected = rates.parse_rate_files(files)
    assert sorted((r.source_file, r.Date, r.Country, r.Value) for r in lines.collect()) == [
        ("a", "2020-01-01", 'A, "b"', "1"), ("a", "2020-01-02", None, None), ("b", "2020-01-03", "É", "2")]
    assert sorted((r.source_file, r.reason) for r in rejected.collect()) == [
        ("b", "field_count"), ("b", "field_count"), ("c", "empty_file"), ("d", "missing_column"), ("e", "not_utf8")]


def test_delivered_files_load(spark, odd_dir):
    loaded = rates.rate_feed_csv_upsert(spark, odd_dir)
    stored = spark.read.parquet(f"{odd_dir}/daily_rates.parquet")
    assert loaded.where("action <> 'insert'").count() == stored.count()
    assert loaded.where("action = 'insert'").count() > 0 and loaded.where("action = 'update'").count() > 0


def test_deliveries_one_by_one_end_in_the_loaded_table(spark, small_dir):
    feed, stored = spark.read.parquet(f"{small_dir}/rate_feed.parquet"), spark.read.parquet(f"{small_dir}/daily_rates.parquet")
    counts = rates.rate_feed_daily_loads(spark, small_dir).agg({"n_inserts": "sum"}).first()[0]
    assert counts == rates.load_rates(stored, feed).where("action = 'insert'").count()


def test_deliveries_one_by_one_leave_a_table(spark, small_dir):
    from tablekit.session import latest_path
    from tablekit.sources.snapshots import read_snapshot

    rates.rate_feed_daily_loads(spark, small_dir)
    assert_same_rows(read_snapshot(spark, f"{latest_path(spark, 'rate-daily-loads')}/rates"), small_dir, rates.RATE_FEED_UPSERT_SQL)


def test_correlation_of_countries_by_hand(spark):
    import calendar
    import datetime as dt

    days = [dt.date(2010 + m // 12, m % 12 + 1, calendar.monthrange(2010 + m // 12, m % 12 + 1)[1]) for m in range(14)]
    up_and_down = [1.0 + m % 3 for m in range(14)]
    series = {"a": up_and_down, "b": [7 * v for v in up_and_down], "c": [1 / v for v in up_and_down], "d": [2.0] * 14, "e": [0.0, 0.0] + up_and_down[2:]}
    rows = [(c, day, v) for c, values in series.items() for day, v in zip(days, values)]
    changes = rates.monthly_changes(spark.createDataFrame(rows, "Country string, day date, Value double"))
    got = {(r.country_a, r.country_b): (r.n_months, r.correlation) for r in rates.correlate_countries(changes).collect()}
    assert got.keys() == {(x, y) for x in "abcd" for y in "abcd" if x < y}
    assert got["a", "b"] == (13, pytest.approx(1)) and got["a", "c"] == (13, pytest.approx(-1)) and got["a", "d"] == (13, None)
