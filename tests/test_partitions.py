import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablekit.plans import rates
from tablekit.sources import partitions
from tablekit.sources.partitions import upsert_partitions, write_partitions

SCHEMA = "RateDate date, Country string, Value decimal(18,6), month date"


def rate(spark, *rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), c, None if v is None else Decimal(v), dt.date.fromisoformat(d[:8] + "01")) for d, c, v in rows], SCHEMA)


def files(store):
    return {p: p.stat().st_mtime_ns for p in store.rglob("*.parquet")}


def table(spark, store):
    return sorted((str(r.RateDate), r.Country or "", str(r.Value)) for r in spark.read.schema(SCHEMA).parquet(str(store)).collect())


@pytest.fixture
def store(spark, tmp_path):
    stored = rate(spark, ("2020-01-01", "A", 1), ("2020-01-01", "A", 2), ("2020-02-01", "A", 3), ("2020-02-02", None, None), ("2020-03-01", "A", 5))
    write_partitions(stored, str(tmp_path / "rates"), "month", rates.KEYS)
    return tmp_path / "rates"


def test_only_changed_partitions_are_rewritten(spark, store, tmp_path):
    before = files(store)
    incoming = rate(spark, ("2020-01-01", "A", 2), ("2020-02-02", None, 0), ("2020-03-01", "A", 5), ("2020-04-01", "B", 6))
    changes = upsert_partitions(str(store), incoming, rates.KEYS, ["Value"], "month", str(tmp_path / "load"))
    assert sorted((r.month.month, r.n_inserts, r.n_changed) for r in changes.collect()) == [(1, 0, 1), (2, 0, 1), (3, 0, 0), (4, 1, 0)]
    after = files(store)
    assert {p for p in before if "2020-03" in str(p)} <= {p for p in after if before.get(p) == after[p]}
    assert not any("2020-01" in str(p) or "2020-02" in str(p) for p in before.keys() & after.keys())
    rows = table(spark, store)
    assert rows == [("2020-01-01", "A", "2.000000")] * 2 + [("2020-02-01", "A", "3.000000"), ("2020-02-02", "", "0.000000"),
                                                           ("2020-03-01", "A", "5.000000"), ("2020-04-01", "B", "6.000000")]
    upsert_partitions(str(store), incoming, rates.KEYS, ["Value"], "month", str(tmp_path / "again"))
    assert files(store) == after  # the same rows again change nothing


def test_a_load_that_stopped_while_replacing_is_finished(spark, store, tmp_path, monkeypatch):
    incoming, work = rate(spark, ("2020-01-01", "A", 9), ("2020-02-05", "C", 1)), str(tmp_path / "load")

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(partitions, "write_partitions", stop)
        with pytest.raises(OSError):
            upsert_partitions(str(store), incoming, rates.KEYS, ["Value"], "month", work)
    for part in (store / "month=2020-01-01").iterdir():  # the old files were gone, the new ones not there yet
        part.unlink()
    upsert_partitions(str(store), incoming, rates.KEYS, ["Value"], "month", work)
    assert [r for r in table(spark, store) if r[0] < "2020-03"] == [("2020-01-01", "A", "9.000000")] * 2 + [
        ("2020-02-01", "A", "3.000000"), ("2020-02-02", "", "None"), ("2020-02-05", "C", "1.000000")]


def test_month_load_leaves_the_table_of_a_full_load(spark, small_dir, tmp_path):
    feed, stored = spark.read.parquet(f"{small_dir}/rate_feed.parquet"), spark.read.parquet(f"{small_dir}/daily_rates.parquet")
    by_month = stored.select(*rates.KEYS, "Value", F.trunc("RateDate", "month").alias("month"))
    write_partitions(by_month, str(tmp_path / "rates"), "month", rates.KEYS)
    rates.load_rate_months(str(tmp_path / "rates"), feed, str(tmp_path / "load"))
    expected = rates.load_rates(stored, feed, action=None)
    assert table(spark, tmp_path / "rates") == sorted((str(r.RateDate), r.Country or "", str(r.Value)) for r in expected.collect())
    assert spark.read.parquet(str(tmp_path / "load" / "quarantine")).count() == rates.quarantine_rate_lines(feed).count()


def test_an_empty_table_takes_a_first_load(spark, tmp_path):
    store = str(tmp_path / "new")
    write_partitions(rate(spark), store, "month", rates.KEYS)
    upsert_partitions(store, rate(spark, ("2020-01-01", "A", 1)), rates.KEYS, ["Value"], "month", str(tmp_path / "load"))
    assert table(spark, tmp_path / "new") == [("2020-01-01", "A", "1.000000")]
