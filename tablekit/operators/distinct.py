"""Work once per distinct input, and tell keys that stand in one row from repeated ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import fresh_path


def apply_per_distinct(df: DataFrame, column: str, fn: Callable[[DataFrame], DataFrame],
                       results: Sequence[str]) -> DataFrame:
    """Add ``results`` computed by ``fn`` once per distinct value of ``column``.

    Rows are keyed by a SHA-256 digest of the value, so only the short digest
    travels with every row through the join, while each distinct value is
    shuffled once to be evaluated (a hash aggregation on digest and value,
    partially applied per task, so repeated texts are dropped before the shuffle). ``fn`` receives a frame with one row per distinct value (in
    ``column``) and must return it with the ``results`` columns added; built-in
    column expressions keep it inside generated code, a pandas UDF works too.
    Rows whose value is NULL get ``fn``'s result for NULL.
    """
    digest = F.sha2(F.col(column).cast("binary"), 256)
    keyed = df.withColumn("_digest", digest)
    distinct = keyed.select("_digest", column).distinct()
    evaluated = fn(distinct).select("_digest", *results)
    return keyed.join(evaluated, keyed["_digest"].eqNullSafe(evaluated["_digest"]), "left").drop("_digest")


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` stands in no other row, all other rows); NULL counts as a key like any other.

    Only the keys are shuffled to find the repeated ones. These are stored, so that the joins are planned by
    their true size: they are broadcast when they are few, and shuffled when they are many.
    """
    path = fresh_path(df.sparkSession, "repeated-keys")
    df.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(F.col(key).alias("_key")).write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    held = df[key].eqNullSafe(repeated["_key"])
    return df.join(repeated, held, "left_anti"), df.join(repeated, held, "left_semi")
