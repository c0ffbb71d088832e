"""Successive ratios along an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.numbers import round_even, safe_log


def successive_ratio(df: DataFrame, value: str, by: Sequence[str], order: Sequence[Column | str],
                     carry: Sequence[str] = (), previous: Sequence[tuple[str, str]] = (), digits: int = 4) -> DataFrame:
    """Each value over the previous one in its series, that ratio rounded, and its log.

    A series of n rows gives n − 1 rows: ``by`` columns, ``carry`` columns, the
    ``previous`` columns (source, alias) taken from the row before, then
    ``ratio``, ``ratio_<digits>`` (half to even) and ``log_ratio``. The ratio is
    NULL when either value is NULL or the previous one is 0; the log is NULL
    unless the ratio is positive. The window is keyed by ``by``, so each series
    must be bounded (a calendar series per account or country is).
    """
    w = Window.partitionBy(*by).orderBy(*order)
    prev = F.lag(F.col(value)).over(w)
    staged = df.select(
        *by, *carry, F.col(value).alias("_value"),
        *[F.lag(F.col(src)).over(w).alias(alias) for src, alias in previous],
        prev.alias("_prev"), F.row_number().over(w).alias("_pos"),
    )
    out = staged.where(F.col("_pos") > 1)
    return out.select(*by, *carry, *[alias for _, alias in previous], *ratio_columns(F.col("_value"), F.col("_prev"), digits))


def ratio_columns(value: Column, previous: Column, digits: int = 4) -> list[Column]:
    """``ratio``, ``ratio_<digits>`` and ``log_ratio`` of a value and the one before it."""
    ratio = F.when(previous != 0, value.cast("double") / previous.cast("double"))
    return [ratio.alias("ratio"), round_even(ratio, digits).alias(f"ratio_{digits}"), safe_log(ratio).alias("log_ratio")]
