"""Equal-width density histograms with NumPy's bin rules."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(x: Column, lo: float, width: float, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` bins of ``width`` starting at ``lo``.

    Bin b holds [lo + b·w, lo + (b+1)·w); the last bin also holds the maximum.
    The estimate floor((x - lo) / w) is capped and then moved by one where
    floating-point rounding put it beside the bin whose edges hold ``x``.
    """
    b0 = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower = F.lit(lo) + b0.cast("double") * F.lit(width)
    upper = F.lit(lo) + (b0 + 1).cast("double") * F.lit(width)
    return (F.when(x < lower, b0 - 1)
            .when((b0 < bins - 1) & (x >= upper), b0 + 1)
            .otherwise(b0))


def density_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Rows (bin, lower, upper, count, density) for the non-NULL values of ``column``.

    The range needs one pass (min, max, count) and the bin counts a second, so
    the single value column is persisted across both instead of computing its
    upstream twice (it is recomputed from its source if an executor is lost).
    Both passes are partial aggregations whose results are tiny: one row, and
    one row per bin. Every bin is listed, empty ones with 0; density is
    count / (n × width), so densities times the width sum to 1. Constant input
    is widened by 0.5 each way. Without values there are no rows.
    """
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    values = (df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
        n = int(stats["n"])
        if n == 0:
            return spark.createDataFrame([], schema)
        lo, hi = float(stats["lo"]), float(stats["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        counted = values.groupBy(bin_index(F.col("x"), lo, width, bins).alias("bin")).agg(
            F.count(F.lit(1)).alias("count")).collect()
    finally:
        values.unpersist()
    counts = {int(r["bin"]): int(r["count"]) for r in counted}
    rows = [(b, lo + b * width, lo + (b + 1) * width, counts.get(b, 0), counts.get(b, 0) / (n * width))
            for b in range(bins)]
    return spark.createDataFrame(rows, schema)


def density_histogram_sql(values_sql: str, bins: int = 30) -> str:
    """The same histogram in SQL over a query returning one column ``x``."""
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS n FROM v),
p AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             (CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END - CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END) / {bins} AS w,
             n FROM s WHERE n > 0),
b0 AS (SELECT x, lo, w, CAST(LEAST(GREATEST(floor((x - lo) / w), 0), {bins - 1}) AS INTEGER) AS b FROM v, p),
b1 AS (SELECT CASE WHEN x < lo + b * w THEN b - 1
                   WHEN b < {bins - 1} AND x >= lo + (b + 1) * w THEN b + 1 ELSE b END AS bin FROM b0),
c AS (SELECT bin, count(*) AS cnt FROM b1 GROUP BY bin),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT bins.bin AS bin, p.lo + bins.bin * p.w AS lower, p.lo + (bins.bin + 1) * p.w AS upper,
       COALESCE(c.cnt, 0) AS count, COALESCE(c.cnt, 0) / (p.n * p.w) AS density
FROM bins CROSS JOIN p LEFT JOIN c ON bins.bin = c.bin
"""
