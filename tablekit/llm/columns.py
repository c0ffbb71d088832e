"""Helpers for operators that work on whole Arrow columns inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import fresh_path

BATCH_ROWS = 250


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Hand at most ``rows`` rows at once to Python tasks, so that long texts fit in a worker's memory.

    Lowers the session's Arrow batch size and leaves a smaller one as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key, "10000"))
    if now <= 0 or now > rows:
        spark.conf.set(key, str(rows))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    This cuts the lineage (a lost executor costs a re-read, not a re-run) and keeps later plans short.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a different number for every row in ``row_key``, in the order of doc_id and NULL last.

    That is the doc_id itself if every row has its own. Else the rows are numbered and staged, so that they
    have the same numbers each time they are read.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    if ids.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    order = F.col("doc_id").cast("long").asc_nulls_last(), F.col("row_key")
    numbered = docs.withColumn("row_key", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(numbered.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and the n + 1 places where its rows start and end; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def list_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A list column from flat values and the n + 1 places where its rows start and end."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each of the n ranges given by n + 1 places; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[ends[1:]] - total[ends[:-1]]
