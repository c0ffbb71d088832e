import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows
from tablekit.operators.versions import row_changes
from tablekit.plans import versioned

QUERIES = [
    (versioned.versioned_table_current, versioned.VERSIONED_TABLE_CURRENT_SQL),
    (versioned.versioned_table_as_of, versioned.VERSIONED_TABLE_AS_OF_SQL),
    (versioned.versioned_table_raw_scan, versioned.VERSIONED_TABLE_RAW_SCAN_SQL),
    (versioned.version_row_counts, versioned.VERSION_ROW_COUNTS_SQL),
    (versioned.dataset_files, versioned.DATASET_FILES_SQL),
    (versioned.stale_file_report, versioned.STALE_FILE_REPORT_SQL),
    (versioned.arrow_batch_map, versioned.ARROW_BATCH_MAP_SQL),
    (versioned.version_change_feed, versioned.VERSION_CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_versioned_jobs_match_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_arrow_batches_round_trip(spark, small_dir):
    out = versioned.arrow_batch_map(spark, small_dir)
    rows = spark.read.parquet(f"{small_dir}/version_rows.parquet")
    expected = rows.select("file_name", "row_no", "id", F.length("payload").alias("payload_chars"))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_overwrite_hides_earlier_versions(spark):
    log = spark.createDataFrame([
        ("t", 0, "append", "t/a"), ("t", 1, "append", "t/b"), ("t", 2, "overwrite", "t/c"), ("t", 3, "append", "t/d"),
    ], "table_name string, version long, mode string, file_name string")
    rows = spark.createDataFrame([("t/a", 0, 1, None), ("t/c", 0, 5, "x"), ("t/d", 0, 6, "y"), ("t/z", 0, 9, "u")],
                                 "file_name string, row_no long, id long, payload string")
    from tablekit.operators import versions as v

    cur = sorted(r.file_name for r in v.current_files(log).collect())
    assert cur == ["t/c", "t/d"]
    counts = sorted(tuple(r) for r in v.counts_per_version(log, rows).collect())
    assert counts == [("t", 0, 1, 1), ("t", 1, 2, 1), ("t", 2, 1, 1), ("t", 3, 2, 2)]
    asof1 = sorted(r.file_name for r in v.files_as_of(log, 1).collect())
    assert asof1 == ["t/a", "t/b"]


def test_versions_without_a_log_row(spark):
    import datetime as dt

    from tablekit.operators import versions

    day = dt.datetime(2022, 1, 1)
    rows = [("t", 0, "append", "t/a"), ("t", 2, "overwrite", "t/b"), ("t", 5, "append", "t/c"), ("u", 1, "append", "u/a")]
    log = spark.createDataFrame([(*r, day) for r in rows], "table_name string, version long, mode string, file_name string, committed_at timestamp")
    at = lambda v: sorted((r.table_name, r.version, r.file_name) for r in versions.files_as_of(log, v).collect())
    assert at(0) == [("t", 0, "t/a")]
    assert at(1) == [("t", 1, "t/a"), ("u", 1, "u/a")]
    assert at(4) == [("t", 4, "t/b"), ("u", 1, "u/a")]
    assert at(9) == [("t", 5, "t/b"), ("t", 5, "t/c"), ("u", 1, "u/a")]
    data = spark.createDataFrame([("u/a", 0), ("t/a", 0), ("t/c", 0)], "file_name string, row_no long")
    counts = {(r.table_name, r.version): (r.n_files, r.n_rows) for r in versions.counts_per_version(log, data).collect()}
    assert counts == {("t", 0): (1, 1), ("t", 2): (1, 0), ("t", 5): (2, 1), ("u", 1): (1, 1)}


def test_changes_of_each_version_by_hand(spark):
    from tablekit.operators.versions import row_changes

    log = spark.createDataFrame([
        ("t", 0, "append", "t/0"), ("t", 2, "append", "t/2"), ("t", 3, "overwrite", "t/3"), ("t", 3, "overwrite", "t/3"), ("t", 4, "overwrite", "t/4"),
        ("u", 1, "append", "u/1")], "table_name string, version long, mode string, file_name string")
    rows = spark.createDataFrame([
        ("t/0", 1, "a"), ("t/0", 1, "a"), ("t/0", 2, None), ("t/2", 1, "a"), ("t/2", 3, "c"),
        ("t/3", 1, "a"), ("t/3", 2, None), ("t/4", 2, None), ("t/4", 2, ""), ("t/lost", 9, "uncommitted"), ("u/1", 1, "a")],
        "file_name string, id long, payload string")
    got = {tuple(r) for r in row_changes(log, rows).collect()}
    assert got == {
        ("t", 0, 1, "a", 0, 2), ("t", 0, 2, None, 0, 1), ("t", 2, 1, "a", 2, 3), ("t", 2, 3, "c", 0, 1),
        ("t", 3, 1, "a", 3, 1), ("t", 3, 3, "c", 1, 0), ("t", 4, 1, "a", 1, 0), ("t", 4, 2, "", 0, 1), ("u", 1, 1, "a", 0, 1)}


def test_changes_of_rows_spread_over_files(spark):
    log = spark.createDataFrame(
        [("t", 0, "append", "a"), ("t", 0, "append", "b"), ("t", 0, "append", "b"), ("t", 2, "overwrite", "c"),
         ("t", 2, "overwrite", "d"), ("t", 5, "append", "e")], "table_name string, version long, mode string, file_name string")
    rows = spark.createDataFrame(
        [("a", 1, None), ("a", 1, None), ("b", 1, None), ("a", 2, "x"), ("b", 2, "x"), ("b", 3, "y"), ("c", 1, None),
         ("c", 2, "x"), ("d", 2, "x"), ("e", 3, "y"), ("e", 1, None), ("lost", 9, "z"), (None, 9, "z")],
        "file_name string, id long, payload string")
    got = sorted((r.version, r.id, r.payload, r.n_before, r.n_after) for r in row_changes(log, rows).collect())
    assert got == [(0, 1, None, 0, 3), (0, 2, "x", 0, 2), (0, 3, "y", 0, 1), (2, 1, None, 3, 1), (2, 3, "y", 1, 0),
                   (5, 1, None, 1, 2), (5, 3, "y", 0, 1)]


def test_change_feed_shuffles_data_rows_twice(spark, small_dir):
    plan = versioned.version_change_feed(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "payload" in line]) == 2
