"""Versioned tables described by a commit log: which data files make up each version.

The log has one row per data file a commit added: (table_name, version, mode,
committed_at, file_name, n_rows). A table's files as of version v are the files
of versions s..v, where s is the latest version at most v with an 'overwrite'
file (0 if none). Files without a log row (writes that stopped before their
commit) never belong to a version; the version to read always comes from the
log, never from the files present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_of(file_name: Column) -> Column:
    """The table a data file belongs to: its name up to the first '/'."""
    return F.substring_index(file_name, "/", 1)


def log_files(log: DataFrame) -> DataFrame:
    """(table_name, version, file_name): one row per committed file."""
    return log.select("table_name", "version", "file_name").distinct()


def version_starts(log: DataFrame) -> DataFrame:
    """(table_name, version, start) for every committed version: the first version it reads from.

    One row per commit; the running maximum is a window per table over its
    commits, which are few next to the data.
    """
    versions = log.groupBy("table_name", "version").agg(F.max(F.col("mode") == "overwrite").alias("_ow"))
    upto = Window.partitionBy("table_name").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.max(F.when(F.col("_ow"), F.col("version"))).over(upto), F.lit(0)).cast("long")
    return versions.select("table_name", "version", start.alias("start"))


def latest_versions(log: DataFrame) -> DataFrame:
    """(table_name, version): each table's highest committed version."""
    return log.groupBy("table_name").agg(F.max("version").alias("version"))


def files_at(log: DataFrame, chosen: DataFrame) -> DataFrame:
    """Files of each table at the chosen version: ``chosen`` holds one (table_name, version) per table.

    Returns (table_name, version, file_name) with ``version`` the version read.
    """
    # The chosen version need not be in the log itself: a commit without files leaves no row.
    upto = log.withColumnRenamed("version", "_file_version").join(chosen, "table_name").where("_file_version <= version")
    start = upto.where("mode = 'overwrite'").groupBy("table_name").agg(F.max("_file_version").alias("_start"))
    files = upto.join(start, "table_name", "left").where("_file_version >= coalesce(_start, 0)")
    return files.select("table_name", "version", "file_name").distinct()


def current_files(log: DataFrame) -> DataFrame:
    """Files of each table's latest version."""
    return files_at(log, latest_versions(log))


def files_as_of(log: DataFrame, version: int) -> DataFrame:
    """Files of each table as of ``version``, or of its latest version when that is lower."""
    chosen = latest_versions(log).select("table_name", F.least(F.col("version"), F.lit(version)).alias("version"))
    return files_at(log, chosen)


def rows_of(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Data rows of the given files: (table_name, version, file_name, row_no, id, payload)."""
    return files.join(rows, "file_name").select("table_name", "version", "file_name", "row_no", "id", "payload")


def file_row_counts(rows: DataFrame) -> DataFrame:
    """(file_name, n_rows) per data file present in the rows."""
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))


def counts_per_version(log: DataFrame, rows: DataFrame) -> DataFrame:
    """(table_name, version, n_files, n_rows) as of every committed version.

    Instead of joining every version with every file in its range, each
    version's own file and row counts are summed cumulatively per table, and
    the counts as of v are the cumulative sum at v minus the one just before
    its start version (an equi-join on the start).
    """
    per_file = log_files(log).join(file_row_counts(rows), "file_name", "left")
    own = per_file.groupBy("table_name", "version").agg(
        F.count(F.lit(1)).alias("_files"), F.sum(F.coalesce("n_rows", F.lit(0))).alias("_rows"))
    upto = Window.partitionBy("table_name").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    cum = own.select("table_name", "version",
                     F.sum("_files").over(upto).alias("_cf"), F.sum("_rows").over(upto).alias("_cr"),
                     "_files", "_rows")
    before = cum.select("table_name", F.col("version").alias("start"),
                        (F.col("_cf") - F.col("_files")).alias("_bf"), (F.col("_cr") - F.col("_rows")).alias("_br"))
    with_start = cum.join(version_starts(log), ["table_name", "version"]).join(before, ["table_name", "start"], "left")
    return with_start.select("table_name", "version",
                             (F.col("_cf") - F.coalesce("_bf", F.lit(0))).cast("long").alias("n_files"),
                             (F.col("_cr") - F.coalesce("_br", F.lit(0))).cast("long").alias("n_rows"))


def committed_files(log: DataFrame) -> DataFrame:
    """(file_name, current): every committed file, and whether its table's latest version includes it."""
    start = log.where("mode = 'overwrite'").groupBy("table_name").agg(F.max("version").alias("_start"))
    included = F.col("table_name").isNotNull() & (F.col("version") >= F.coalesce("_start", F.lit(0)))
    return log.join(start, "table_name", "left").groupBy("file_name").agg(
        F.max(F.coalesce(included, F.lit(False))).alias("current"))


def file_status(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Every file named by the log or the rows: (table_name, file_name, committed, current, n_rows).

    Log entries and data rows are added up in one aggregation per file, so each is read and shuffled once.
    """
    logged = committed_files(log).select("file_name", F.lit(True).alias("committed"), "current", F.lit(0).alias("n"))
    stored = rows.select("file_name", F.lit(False).alias("committed"), F.lit(False).alias("current"), F.lit(1).alias("n"))
    return logged.union(stored).groupBy("file_name").agg(
        F.max("committed").alias("committed"), F.max("current").alias("current"), F.sum("n").alias("n_rows"),
    ).select(table_of(F.col("file_name")).alias("table_name"), "file_name", "committed", "current", "n_rows")


def row_changes(log: DataFrame, rows: DataFrame) -> DataFrame:
    """(table_name, version, id, payload, n_before, n_after): rows whose number of copies a version changed.

    A file's rows come with its own version and go with the table's next overwrite. So every row gives at most
    two signed counts, and these are added up: versions are never compared in full. Rows that an overwrite
    writes again cancel out. Copies are counted per file first, so a common row doesn't weigh on one task. Then each
    row content is sent to one place, where its changes per version and its running total need a single sort.
    """
    versions = log.groupBy("table_name", "version").agg(F.max(F.when(F.col("mode") == "overwrite", F.col("version"))).alias("_ow"))
    later = Window.partitionBy("table_name").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    ends = versions.select("table_name", "version", F.min("_ow").over(later).alias("_end"))
    files = log_files(log).join(ends, ["table_name", "version"])
    counted = rows.groupBy("file_name", "id", "payload").agg(F.count("*").alias("_n")).join(files, "file_name")
    keys = ["table_name", "id", "payload"]
    signed = counted.repartition(*keys).select(*keys, F.inline(F.array(
        F.struct(F.col("version"), F.col("_n").alias("_by")), F.struct(F.col("_end").alias("version"), (-F.col("_n")).alias("_by")))))
    upto = Window.partitionBy(*keys).orderBy("version")
    totals = signed.where("version is not null").select(
        "*", F.sum("_by").over(Window.partitionBy(*keys, "version")).alias("_net"),
        F.sum("_by").over(upto).alias("n_after"), F.lead("version").over(upto).alias("_next"))
    # Rows of one version have equal totals; the last of them stands for all.
    changed = totals.where("_net <> 0 and not (_next <=> version)")
    return changed.select("table_name", "version", "id", "payload", (F.col("n_after") - F.col("_net")).alias("n_before"), "n_after")
