"""Versioned-table jobs: read tables at their current or an earlier version, audit their files.

Data rows live in data files (``version_rows``: file_name, row_no, id,
payload); the commit log says which files each version of a table adds and
whether it overwrites. Superseded files and files of unfinished writes stay on
disk, so a plain folder scan would return stale rows; these jobs read through
the log instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import versions as v
from tablekit.operators.batches import map_batches
from tablekit.sources.tables import read_named


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, data_dir, "commit_log"), read_named(spark, data_dir, "version_rows")


def versioned_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every table as of its latest committed version."""
    log, rows = _tables(spark, data_dir)
    return v.rows_of(v.current_files(log), rows)


def versioned_table_as_of(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Rows of every table as of ``version`` (its latest, when that is lower)."""
    log, rows = _tables(spark, data_dir)
    return v.rows_of(v.files_as_of(log, version), rows)


def versioned_table_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored data row, marked committed and current as the log says."""
    log, rows = _tables(spark, data_dir)
    out = rows.join(v.committed_files(log).withColumn("committed", F.lit(True)), "file_name", "left")
    return out.select(v.table_of(F.col("file_name")).alias("table_name"), "file_name", "row_no", "id", "payload",
                      F.coalesce("committed", F.lit(False)).alias("committed"),
                      F.coalesce("current", F.lit(False)).alias("current"))


def version_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and row counts of every table as of each of its committed versions."""
    log, rows = _tables(spark, data_dir)
    return v.counts_per_version(log, rows)


def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each version of a table added or removed, with their copies before and after."""
    changes = v.row_changes(*_tables(spark, data_dir))
    change = F.when(F.col("n_after") > F.col("n_before"), "added").otherwise("removed").alias("change")
    return changes.select("table_name", "version", "id", "payload", change, "n_before", "n_after")


def dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files behind each table's current version, with their row counts (0 for empty files)."""
    log, rows = _tables(spark, data_dir)
    files = v.current_files(log).join(v.file_row_counts(rows), "file_name", "left")
    return files.select("table_name", "file_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def stale_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a folder scan would read that no current version includes: uncommitted or superseded."""
    log, rows = _tables(spark, data_dir)
    status = v.file_status(log, rows).where(~F.col("current"))
    reason = F.when(F.col("committed"), F.lit("superseded")).otherwise(F.lit("uncommitted"))
    return status.select("table_name", "file_name", reason.alias("reason"), "n_rows")


def payload_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Example user code on Arrow batches: the character length of each row's payload."""
    for batch in batches:
        payload = batch.column("payload")
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_name"), batch.column("row_no"), batch.column("id"), pc.utf8_length(payload)],
            names=["file_name", "row_no", "id", "payload_chars"])


def arrow_batch_map(spark: SparkSession, data_dir: str,
                    fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = payload_lengths,
                    schema: str = "file_name string, row_no bigint, id bigint, payload_chars int") -> DataFrame:
    """Run user code over the data rows in Arrow batches on the executors and return its rows."""
    _, rows = _tables(spark, data_dir)
    return map_batches(rows.select("file_name", "row_no", "id", "payload"), fn, schema)


# --------------------------------------------------------------------------- SQL statements of the results

_VERSIONS_CTE = """
versions AS (SELECT table_name, version, bool_or(mode = 'overwrite') AS ow FROM commit_log GROUP BY table_name, version),
starts AS (
    SELECT table_name, version,
           COALESCE(max(CASE WHEN ow THEN version END) OVER (PARTITION BY table_name ORDER BY version
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS s
    FROM versions),
latest AS (SELECT table_name, max(version) AS v FROM versions GROUP BY table_name),
files AS (SELECT DISTINCT table_name, version, file_name FROM commit_log),
cur AS (
    SELECT f.table_name, l.v AS version, f.file_name
    FROM files f JOIN latest l ON f.table_name = l.table_name
    JOIN starts st ON st.table_name = l.table_name AND st.version = l.v
    WHERE f.version BETWEEN st.s AND l.v)
"""

VERSIONED_TABLE_CURRENT_SQL = "WITH " + _VERSIONS_CTE + """
SELECT c.table_name, c.version, r.file_name, r.row_no, r.id, r.payload
FROM cur c JOIN version_rows r ON c.file_name = r.file_name
"""

VERSIONED_TABLE_AS_OF_SQL = "WITH " + _VERSIONS_CTE + """,
chosen AS (SELECT table_name, least(v, 0) AS v FROM latest),
as_of_files AS (
    SELECT f.table_name, ch.v AS version, f.file_name
    FROM files f JOIN chosen ch ON f.table_name = ch.table_name
    JOIN starts st ON st.table_name = ch.table_name AND st.version = ch.v
    WHERE f.version BETWEEN st.s AND ch.v)
SELECT a.table_name, a.version, r.file_name, r.row_no, r.id, r.payload
FROM as_of_files a JOIN version_rows r ON a.file_name = r.file_name
"""

VERSIONED_TABLE_RAW_SCAN_SQL = "WITH " + _VERSIONS_CTE + """
SELECT split_part(r.file_name, '/', 1) AS table_name, r.file_name, r.row_no, r.id, r.payload,
       r.file_name IN (SELECT file_name FROM files) AS committed,
       r.file_name IN (SELECT file_name FROM cur) AS current
FROM version_rows r
"""

VERSION_ROW_COUNTS_SQL = "WITH " + _VERSIONS_CTE + """,
counts AS (SELECT file_name, count(*) AS n FROM version_rows GROUP BY file_name)
SELECT st.table_name, st.version, count(f.file_name) AS n_files, CAST(COALESCE(sum(COALESCE(c.n, 0)), 0) AS BIGINT) AS n_rows
FROM starts st JOIN files f ON f.table_name = st.table_name AND f.version BETWEEN st.s AND st.version
LEFT JOIN counts c ON c.file_name = f.file_name
GROUP BY st.table_name, st.version
"""

DATASET_FILES_SQL = "WITH " + _VERSIONS_CTE + """,
counts AS (SELECT file_name, count(*) AS n FROM version_rows GROUP BY file_name)
SELECT cur.table_name, cur.file_name, COALESCE(c.n, 0) AS n_rows
FROM cur LEFT JOIN counts c ON c.file_name = cur.file_name
"""

STALE_FILE_REPORT_SQL = "WITH " + _VERSIONS_CTE + """,
named AS (SELECT file_name FROM commit_log UNION SELECT file_name FROM version_rows),
counts AS (SELECT file_name, count(*) AS n FROM version_rows GROUP BY file_name)
SELECT split_part(n.file_name, '/', 1) AS table_name, n.file_name,
       CASE WHEN n.file_name IN (SELECT file_name FROM files) THEN 'superseded' ELSE 'uncommitted' END AS reason,
       COALESCE(c.n, 0) AS n_rows
FROM named n LEFT JOIN counts c ON c.file_name = n.file_name
WHERE n.file_name NOT IN (SELECT file_name FROM cur)
"""

ARROW_BATCH_MAP_SQL = """
SELECT file_name, row_no, id, CAST(length(payload) AS INTEGER) AS payload_chars FROM version_rows
"""

VERSION_CHANGE_FEED_SQL = """
WITH logged AS (SELECT DISTINCT table_name, version, mode, file_name FROM commit_log),
versions AS (
    SELECT table_name, version, lag(version) OVER (PARTITION BY table_name ORDER BY version) AS lower,
           coalesce(max(CASE WHEN ow THEN version END) OVER (PARTITION BY table_name ORDER BY version), 0) AS start
    FROM (SELECT table_name, version, bool_or(mode = 'overwrite') AS ow FROM logged GROUP BY ALL)),
contents AS (
    SELECT v.table_name, v.version, r.id, r.payload, count(*) AS n
    FROM versions v JOIN logged l ON l.table_name = v.table_name AND l.version BETWEEN v.start AND v.version
    JOIN version_rows r ON r.file_name = l.file_name GROUP BY ALL),
both_sides AS (
    SELECT table_name, version, id, payload, 0 AS b, n AS a FROM contents
    UNION ALL
    SELECT v.table_name, v.version, c.id, c.payload, c.n, 0 FROM versions v JOIN contents c ON c.table_name = v.table_name AND c.version = v.lower),
compared AS (
    SELECT table_name, version, id, payload, CAST(sum(b) AS BIGINT) AS n_before, CAST(sum(a) AS BIGINT) AS n_after
    FROM both_sides GROUP BY ALL)
SELECT table_name, version, id, payload, CASE WHEN n_after > n_before THEN 'added' ELSE 'removed' END AS change, n_before, n_after
FROM compared WHERE n_after <> n_before
"""
