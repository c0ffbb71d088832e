"""Snapshot tables: each full replacement of a table is kept as its own partition.

Layout: ``<root>/snapshot_id=<n>/part-*.parquet``. A snapshot is complete once
Spark's job commit has written its ``_SUCCESS`` marker, i.e. after all of its
files are in place. Readers only ever see complete snapshots, writers never
write into a snapshot that is being read, and a writer that stopped half way
leaves an incomplete folder that the next write replaces. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMN = "snapshot_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def list_snapshots(spark: SparkSession, root: str) -> dict[int, bool]:
    """Snapshot numbers found under ``root``, each with whether it is complete."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, bool] = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{SNAPSHOT_COLUMN}="):
            number = name.split("=", 1)[1]
            if number.isdigit():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found[int(number)] = bool(done)
    return found


def complete_snapshots(spark: SparkSession, root: str) -> list[int]:
    return sorted(n for n, done in list_snapshots(spark, root).items() if done)


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    done = complete_snapshots(spark, root)
    return done[-1] if done else None


def write_snapshot(df: DataFrame, root: str) -> int:
    """Publish ``df`` as the next snapshot and return its number.

    The number is one past the latest complete snapshot, so an unfinished
    earlier attempt at that number is overwritten rather than kept.
    """
    spark = df.sparkSession
    latest = latest_snapshot(spark, root)
    number = 0 if latest is None else latest + 1
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{SNAPSHOT_COLUMN}={number}")
    return number


def read_snapshot(spark: SparkSession, root: str, snapshot: int | None = None) -> DataFrame:
    """Rows of one complete snapshot (the latest by default); the partition filter prunes the others."""
    number = latest_snapshot(spark, root) if snapshot is None else snapshot
    if number is None or number not in complete_snapshots(spark, root):
        raise ValueError(f"no complete snapshot {'' if snapshot is None else snapshot} under {root}")
    return spark.read.parquet(root).where(F.col(SNAPSHOT_COLUMN) == F.lit(number)).drop(SNAPSHOT_COLUMN)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every complete snapshot with their ``snapshot_id``; unfinished writes are left out."""
    done = complete_snapshots(spark, root)
    df = spark.read.parquet(root)
    return df.where(F.col(SNAPSHOT_COLUMN).isin(done)) if done else df.limit(0)
