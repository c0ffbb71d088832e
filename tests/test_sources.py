import os

import pytest
from pyspark.sql import functions as F

from tablekit.sources import snapshots
from tablekit.sources.files import NULL_MARKER, scan_csv_folder, write_csv


def test_snapshots_publish_read_and_rewrite_unfinished(spark, tmp_path):
    root = str(tmp_path / "snaps")
    assert snapshots.write_snapshot(spark.range(1, 5).toDF("id"), root) == 0
    assert snapshots.write_snapshot(spark.range(5, 10).toDF("id"), root) == 1
    assert sorted(r.id for r in snapshots.read_snapshot(spark, root).collect()) == list(range(5, 10))
    assert sorted(r.id for r in snapshots.read_history(spark, root).collect()) == list(range(1, 10))
    # a writer that stopped half way: files but no completion marker
    spark.range(100, 103).toDF("id").write.parquet(f"{root}/snapshot_id=2")
    os.remove(f"{root}/snapshot_id=2/_SUCCESS")
    assert snapshots.latest_snapshot(spark, root) == 1
    assert sorted(r.id for r in snapshots.read_history(spark, root).collect()) == list(range(1, 10))
    assert snapshots.write_snapshot(spark.range(20, 22).toDF("id"), root) == 2
    assert sorted(r.id for r in snapshots.read_snapshot(spark, root).collect()) == [20, 21]
    assert sorted(r.id for r in snapshots.read_snapshot(spark, root, 0).collect()) == [1, 2, 3, 4]


def test_csv_folder_binds_by_header_and_rejects_unknown_layouts(spark, tmp_path):
    root = tmp_path / "csv"
    a = spark.createDataFrame([("1", "x", ""), ("2", None, "y")], "k string, a string, b string")
    write_csv(a, str(root / "one"), single_file=True, null_value=NULL_MARKER)
    write_csv(a.select("b", "k", "a"), str(root / "two"), single_file=True, null_value=NULL_MARKER)
    got = scan_csv_folder(spark, str(root), ["k", "a", "b"], null_value=NULL_MARKER)
    rows = sorted((r.k, r.a, r.b) for r in got.collect())
    assert rows == [("1", "x", ""), ("1", "x", ""), ("2", None, "y"), ("2", None, "y")]
    assert got.select("file_path").distinct().count() == 2
    filtered = scan_csv_folder(spark, str(root), ["k", "a", "b"], where=F.col("k") == "2", null_value=NULL_MARKER)
    assert filtered.count() == 2
    write_csv(spark.createDataFrame([("1", "2")], "k string, z string"), str(root / "three"))
    with pytest.raises(ValueError):
        scan_csv_folder(spark, str(root), ["k", "a", "b"])



def test_inferred_csv_types(spark, tmp_path):
    from tablekit.sources.files import read_csv

    path = tmp_path / "r.csv"
    path.write_text("Date,Country,Value\n1982-01-01,Alpha,0.5\n1982-01-02,Beta,2\n")
    df = read_csv(spark, str(path), infer=True)
    types = dict(df.dtypes)
    assert types["Value"] == "double" and types["Country"] == "string" and types["Date"] == "date"
    as_text = read_csv(spark, str(path))
    assert set(dict(as_text.dtypes).values()) == {"string"}


def test_header_probe_and_text_scan_agree(spark, tmp_path):
    from tablekit.sources.files import _headers_by_text_scan, csv_headers

    root = tmp_path / "h"
    (root / "a").mkdir(parents=True)
    (root / "a" / "one.csv").write_text("k,a,b\r\n1,x,y\n")
    (root / "two.csv").write_text("b,k,a\n2,z,w")
    (root / "empty.csv").write_text("")
    probe = sorted((r.file_path.split("/")[-1], r.header) for r in csv_headers(spark, str(root)).collect())
    scan = sorted((r.file_path.split("/")[-1], r.header) for r in _headers_by_text_scan(spark, str(root), "*.csv").collect())
    assert probe == scan == [("one.csv", "k,a,b"), ("two.csv", "b,k,a")]


def test_merge_statement_updates_each_key_from_its_own_row():
    from tablekit.sources.jdbc import merge_statement

    sql = merge_statement("DAILY_RATES", "DAILY_RATES_STAGING", ["RATEDATE", "COUNTRY"], ["VALUE"])
    assert sql == ("MERGE INTO DAILY_RATES t USING DAILY_RATES_STAGING s ON "
                   "(t.RATEDATE = s.RATEDATE OR (t.RATEDATE IS NULL AND s.RATEDATE IS NULL)) AND "
                   "(t.COUNTRY = s.COUNTRY OR (t.COUNTRY IS NULL AND s.COUNTRY IS NULL)) "
                   "WHEN MATCHED THEN UPDATE SET VALUE = s.VALUE")
