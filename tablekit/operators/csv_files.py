"""Delivered CSV files held as a table of whole files: their lines, fields and column types.

A file is UTF-8 text, a leading byte-order mark aside, with LF or CRLF line ends; empty lines don't count.
Commas separate fields. A field in double quotes may hold commas and doubled quotes, never line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_iso_day

# A field after its comma: quoted, with doubled quotes inside, or plain. Possessive runs keep long fields cheap.
_FIELD = r',("(?:[^"]++|"")*+"|(?!")[^,]*)'
_WHOLE = r"\A-?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line without their quotes; NULL when a quote is not closed or text follows a closed one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    # What the pattern had to skip is missing from its matches.
    return F.when(F.length(F.array_join(raw, ",")) == F.length(line), F.transform(raw, plain))


def open_csv_files(files: DataFrame) -> DataFrame:
    """Add ``names`` (fields of the first line), ``rows`` (all lines) and ``reason`` to files with ``content``.

    ``reason`` says why a file has no names: 'not_utf8', 'empty_file' or 'bad_quotes'; else it is NULL.
    """
    text = F.regexp_replace(F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", "")
    opened = files.withColumn("rows", F.filter(F.split(text, "\r?\n"), lambda line: line != "")).drop("content")
    opened = opened.withColumn("names", csv_fields(F.get("rows", F.lit(0))))
    return opened.withColumn("reason", F.when(F.col("rows").isNull(), "not_utf8").when(F.size("rows") == 0, "empty_file")
                             .when(F.col("names").isNull(), "bad_quotes"))


def csv_lines(opened: DataFrame) -> DataFrame:
    """The lines below the names of opened files: ``line_no`` (the names are line 1), ``fields`` and ``reason``.

    ``reason`` is 'bad_quotes' or 'field_count' (more or fewer fields than names) for lines that can't be used.
    """
    kept = [c for c in opened.columns if c not in ("rows", "reason")]
    lines = opened.where("reason is null").select(*kept, F.posexplode("rows").alias("at", "line")).where("at > 0")
    lines = lines.withColumn("fields", csv_fields(F.col("line"))).withColumn("line_no", F.col("at") + 1)
    return lines.select(*kept, "line_no", "fields", F.when(F.col("fields").isNull(), "bad_quotes").when(
        F.size("fields") != F.size("names"), "field_count").alias("reason"))


def column_types(files: DataFrame, missing: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """(path, position, column_name, type, n_values, n_missing) of every column of every file.

    The type is the first of BIGINT, DOUBLE, DATE and STRING that all values fit, NULL (as text) without
    values. Each value gives one flag for each type, and flags are combined with "and": so tasks infer the
    types of their own lines, whatever the size of a file. Files without names and unusable lines are left out.
    """
    opened = open_csv_files(files)
    names = opened.where("reason is null").select("path", F.posexplode("names").alias("at", "column_name"))
    fields = csv_lines(opened).where("reason is null").select("path", F.posexplode("fields").alias("at", "field"))
    value = F.when(~F.col("field").isin(*missing), F.col("field"))
    fits = {
        "BIGINT": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(),
        "DOUBLE": value.rlike(_NUMBER),
        "DATE": parse_iso_day(value).isNotNull(),
    }
    found = fields.groupBy("path", "at").agg(
        F.count(value).alias("n_values"), F.count_if(value.isNull()).alias("n_missing"),
        *(F.bool_and(F.when(value.isNotNull(), test)).alias(name) for name, test in fits.items()))
    kind = F.when(F.coalesce("n_values", F.lit(0)) == 0, "NULL")
    for name in fits:
        kind = kind.when(F.col(name), name)
    zero = lambda n: F.coalesce(n, F.lit(0)).alias(n)
    return names.join(found, ["path", "at"], "left").select(
        "path", (F.col("at") + 1).alias("position"), "column_name", kind.otherwise("STRING").alias("type"), zero("n_values"), zero("n_missing"))
