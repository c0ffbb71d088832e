"""Database tables over JDBC: read selected columns, append in batches, update rows by key.

Reads push the column list and the condition into the database query and can
be split into parallel range reads. Appends use the JDBC writer's batches.
Updates stage the rows in a table with a parallel write and then apply them
with one set-based ``MERGE`` statement run through the JVM's ``DriverManager``
(classic Spark; not available through Spark Connect).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.clean import LabeledColumn, select_labeled


def read_table(spark: SparkSession, url: str, table: str, columns: Sequence[LabeledColumn | str],
               where: str | None = None, properties: Mapping[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Chosen columns of a database table under an optional condition, read through their labels.

    Only the listed columns are read, and ``where`` becomes part of the
    database query. With a numeric ``partition_column`` and bounds, the read
    is split into ``num_partitions`` parallel range queries.
    """
    specs = [c if isinstance(c, LabeledColumn) else LabeledColumn(c) for c in columns]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    if where:
        df = df.where(where)
    return select_labeled(df, specs)


def append_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_size: int = 10_000) -> bool:
    """Bulk-insert the rows of ``df`` in batches; nothing is sent when it has no rows.

    Emptiness is tested by looking for a first row, not by counting. Returns
    whether anything was written.
    """
    if df.isEmpty():
        return False
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).mode("append").save())
    return True


def merge_statement(table: str, staging: str, keys: Sequence[str], values: Sequence[str]) -> str:
    """``MERGE`` that overwrites the values of stored rows whose key is in the staging table.

    Key parts compare null-safely, as everywhere else in the library: NULL matches NULL.
    """
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    return f"MERGE INTO {table} t USING {staging} s ON {on} WHEN MATCHED THEN UPDATE SET {sets}"


def update_table(df: DataFrame, url: str, table: str, keys: Sequence[str], values: Sequence[str],
                 properties: Mapping[str, str] | None = None, staging: str | None = None) -> None:
    """Overwrite stored values by key, each key with its own row, in one set-based statement.

    ``df`` must hold one row per key. Its rows are written to a staging table in
    parallel, the ``MERGE`` runs once in the database, and the staging table is
    dropped afterwards.
    """
    spark = df.sparkSession
    staging = staging or f"{table}_staging"
    props = dict(properties or {})
    (df.select(*keys, *values).write.format("jdbc").option("url", url).option("dbtable", staging)
     .options(**props).mode("overwrite").save())
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, java_props)
    try:
        statement = connection.createStatement()
        statement.executeUpdate(merge_statement(table, staging, keys, values))
        statement.executeUpdate(f"DROP TABLE {staging}")
        statement.close()
    finally:
        connection.close()
