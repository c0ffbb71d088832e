"""Ordering operators: consecutive numbering over a whole table, and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import work_dir


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` over the whole table.

    A window without a partition key would pull every row into one task.
    Instead the rows are range-partitioned on the order, numbered inside each
    range, and shifted by the row count of all earlier ranges. Only the
    per-range counts (one row per partition) are gathered and broadcast. The
    ranged rows are checkpointed so both passes see the same partitions. The
    order should make rows unique: rows equal in it share one range (and get
    numbers in no particular order among themselves).
    """
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*ordered).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*ordered)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_local", "_offset")


def head(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-n, no full sort)."""
    return df.orderBy(*order).limit(n)


def running_total_before(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                         name: str = "total_before", ranges: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its ``by`` group, in ``order``.

    A window keyed by ``by`` alone would put a whole group into one task, so a
    group holding a third of the rows would land on one executor. Instead the
    rows are range-partitioned on (by, order): a group may span several ranges.
    Sums are taken inside each range, and each (range, group) gets the total of
    the same group in earlier ranges. That carry table has at most one row per
    range and group, and its window is keyed by group over at most one row per
    range. ``order`` must make rows unique within a group. ``ranges`` defaults
    to the shuffle partition count and is kept as given (not coalesced).
    """
    keys = [*by, *order]
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    totals = ranged.groupBy("_range", *by).agg(F.sum(value).alias("_range_total"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_range", *by, F.coalesce(F.sum("_range_total").over(earlier), F.lit(0)).alias("_carry"))
    joined = local.join(carry, ["_range", *by])
    return joined.withColumn(name, F.col("_carry") + F.col("_local")).drop("_range", "_local", "_carry")


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "previous",
                  ranges: int | None = None) -> DataFrame:
    """Add the ``order`` columns of the row before each row of its ``by`` group, as a struct (NULL for the first).

    Rows are range-partitioned on (by, order), so a group holding most rows spans many tasks. A range's
    first row of a group takes its predecessor from the last row of the group's previous range; that table
    has at most one row per range and group. Ascending order, NULL first; a NULL key is a group like any
    other. ``ranges`` is as in ``running_total_before``.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    row = F.struct(*order)
    local = ranged.withColumn("_before", F.lag(row).over(Window.partitionBy("_range", *by).orderBy(*order)))
    last = ranged.groupBy("_range", *by).agg(F.max(row).alias("_last"))
    carry = last.select(F.col("_range").alias("_of"), *[F.col(c).alias(f"_by_{c}") for c in by],
                        F.lag("_last").over(Window.partitionBy(*by).orderBy("_range")).alias("_carry"))
    same = F.col("_range") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return local.join(carry, same).select(*df.columns, F.coalesce("_before", "_carry").alias(name))
