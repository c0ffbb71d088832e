"""CSV and Parquet folders: header-bound CSV scans with the file of origin, exports and clustered writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False,
             **options) -> DataFrame:
    """Read CSV with a header. With ``schema`` the header must name its columns in that order
    (``enforceSchema`` off), so a file with another layout fails instead of shifting values.
    Without a schema, every column is text unless ``infer`` is set."""
    reader = spark.read.option("header", True).options(**options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


# Marker written for NULL so that empty text and NULL stay apart in CSV files.
NULL_MARKER = "\\N"


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
              null_value: str | None = None) -> None:
    """Overwrite a CSV export. ``single_file`` shuffles to one partition just for the write,
    so the work before it stays parallel; use it only for bounded outputs. With
    ``null_value`` NULL is written as that marker (empty text stays ``""``)."""
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    (writer.option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_clustered(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite a Parquet folder with rows of equal ``by`` values in the same task output file."""
    df.repartition(*by).sortWithinPartitions(*by).write.mode("overwrite").parquet(path)


def _arrow_uri(path: str) -> str:
    """Hadoop-style 'file:/a' as the 'file:///a' form pyarrow expects; other URIs unchanged."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path


def _arrow_can_open(path: str) -> bool:
    try:
        from pyarrow import fs as pafs

        pafs.FileSystem.from_uri(_arrow_uri(path))
        return True
    except Exception:
        return False


def _same_uri(path: Column) -> Column:
    """One spelling for URIs without an authority: 'file:///a' and 'file:/a' both become 'file:/a'."""
    return F.regexp_replace(path, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def csv_headers(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """(file_path, header): the first line of every non-empty file under ``root``.

    Each task opens its files and reads only up to the first line break, so
    finding the layouts costs a few kilobytes per file instead of a pass over
    the data. Where pyarrow cannot open the folder's file system, the first
    line is found by a text scan of the folder instead.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob)
               .load(root).where(F.col("length") > 0).select(F.col("path").alias("file_path")))
    probe = listing.limit(1).collect()
    if probe and not _arrow_can_open(probe[0]["file_path"]):
        return _headers_by_text_scan(spark, root, glob)

    # Runs on the executors; it refers to nothing at module level, so it is
    # shipped by value and needs no library installed there.
    def first_lines(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        for batch in batches:
            headers = []
            for path in batch["file_path"]:
                uri = path if not path.startswith("file:") or path.startswith("file://") else "file://" + path[5:]
                filesystem, inner = pafs.FileSystem.from_uri(uri)
                head = b""
                with filesystem.open_input_stream(inner) as stream:
                    while b"\n" not in head and b"\r" not in head:
                        chunk = stream.read(65536)
                        if not chunk:
                            break
                        head += chunk
                line = head.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n", 1)[0]
                headers.append(line.decode("utf-8", "replace"))
            yield pd.DataFrame({"file_path": batch["file_path"], "header": headers})

    return listing.mapInPandas(first_lines, "file_path string, header string")


def _headers_by_text_scan(spark: SparkSession, root: str, glob: str) -> DataFrame:
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(root)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"),
                    F.col("_metadata.file_block_start").alias("_start")))
    first = text.where(F.col("_start") == 0).groupBy("file_path").agg(F.first("value").alias("header"))
    return first


def scan_csv_folder(spark: SparkSession, root: str, columns: Sequence[str], where: Column | None = None,
                    glob: str = "*.csv", null_value: str | None = None) -> DataFrame:
    """Read every CSV file under ``root`` binding columns by header name, with the file of origin.

    The lines of all files are read as text and meet their own file's header
    (see :func:`csv_headers`), which says in what order their fields stand. The
    driver only sees the different layouts. Files without a recognised header
    make the scan fail. ``where`` is applied to the parsed rows. A field must
    not hold a line break, and lines equal to the header are left out.
    """
    headers = csv_headers(spark, root, glob).select(_same_uri(F.col("file_path")).alias("_file"), F.coalesce("header", F.lit("")).alias("_header"))
    layouts = {r["_header"]: r["file"] for r in headers.groupBy("_header").agg(F.min("_file").alias("file")).collect()}
    unknown = [file for header, file in layouts.items() if sorted(header.split(",")) != sorted(columns)]
    if unknown:
        raise ValueError(f"CSV files with an unknown layout: {unknown[:5]}")
    names = [*columns, "file_path", "file_name"]
    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in names]))
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(root)
            .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name")))
    lines = text.where("value <> ''").join(headers, _same_uri(F.col("file_path")) == F.col("_file")).where("value <> _header")
    options = {"nullValue": null_value} if null_value is not None else {}
    parsed = F.lit(None)
    for header in sorted(layouts):
        row = F.from_csv("value", ", ".join(f"`{c}` string" for c in header.split(",")), options)
        parsed = F.when(F.col("_header") == header, F.struct(*(row[c].alias(c) for c in columns))).otherwise(parsed)
    rows = lines.select(parsed.alias("_row"), "file_path", "file_name").select("_row.*", "file_path", "file_name")
    return rows.where(where) if where is not None else rows
