"""Tables kept in one folder per value of a partition column, loaded without touching the other folders.

Layout: ``<store>/<column>=<value>/part-*.parquet``. A load reads and rewrites only the partitions that hold
keys of the incoming rows, and of these only the ones whose rows change. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.merge import upsert
from tablekit.sources.snapshots import is_complete


def write_partitions(df: DataFrame, store: str, column: str, order: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows for and leave all others as they are.

    Rows are spread by ranges of ``column`` and ``order``, so a partition gets few files and a very large
    one is still written by several tasks.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, column, *order).sortWithinPartitions(column, *order)
    ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(store)


def upsert_partitions(store: str, incoming: DataFrame, keys: Sequence[str], values: Sequence[str], column: str, work: str) -> DataFrame:
    """Upsert ``incoming`` (one row per key) into a partitioned table; return what changed in each partition.

    The result has ``column``, n_inserts (keys added), n_changed (stored rows with another value afterwards)
    for every partition that ``incoming`` has keys of. ``column`` must follow from the keys and never be NULL.

    The new rows of these partitions are first written to ``work``, a folder for this one load. After a stop
    half way, the same call goes on from there, also when a partition was just being replaced, and ends in the
    same table. The driver only sees the values of ``column``.
    """
    spark, columns = incoming.sparkSession, [*keys, *values, column]
    staged, before = f"{work}/partitions", [F.col(v).alias(f"_before_{v}") for v in values]
    if not is_complete(spark, staged):
        touched = [r[0] for r in incoming.select(column).distinct().collect()]
        stored = spark.read.schema(incoming.select(*columns).schema).parquet(store).where(F.col(column).isin(touched))
        new = incoming.select(*columns, *(F.lit(None).cast(incoming.schema[v].dataType).alias(f"_before_{v}") for v in values))
        upsert(stored.select(*columns, *before), new, keys, values, "_action", check_unique=False).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    insert, same = F.col("_action") == "insert", F.lit(True)
    for v in values:
        same &= F.col(v).eqNullSafe(F.col(f"_before_{v}"))
    changes = rows.groupBy(column).agg(F.count_if(insert).alias("n_inserts"), F.count_if(~insert & ~same).alias("n_changed"))
    rewritten = [r[0] for r in changes.where("n_inserts + n_changed > 0").select(column).collect()]
    if rewritten:
        write_partitions(rows.where(F.col(column).isin(rewritten)).select(*columns), store, column, keys)
    return changes
