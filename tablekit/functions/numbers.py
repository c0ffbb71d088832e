"""Numeric column expressions: tolerant casts, NumPy-style rounding, storage cost, capacity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price of one stored GB per day, used by the storage-cost metrics.
PRICE_PER_GB = 0.15214


def to_int(text: Column) -> Column:
    """Decimal text truncated toward zero to an integer; NULL for empty or unreadable text.

    '12.7' gives 12 and '1e3' gives 1000; values outside the integer range give NULL.
    """
    # Casting to a decimal rounds, so digits that would not fit are cut off first.
    cut = F.regexp_replace(text, r"^(\s*[+-]?\d*\.\d{20})\d+(\s*)$", "$1$2")
    return cut.try_cast("decimal(38,20)").try_cast("int")


def to_decimal(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Decimal text (plain or exponent form) rounded half up to ``scale`` places; NULL if unreadable."""
    return text.try_cast(f"decimal({precision},{scale})")


def round_even(x: Column, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places the way NumPy does: scale, round to nearest even, unscale."""
    if digits == 0:
        return F.rint(x)
    factor = float(10 ** digits)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def magnitude(x: Column, digits: int = 0) -> Column:
    """Absolute value rounded half to even at ``digits`` places."""
    return round_even(F.abs(x), digits)


def safe_log(x: Column) -> Column:
    """Natural log, NULL for zero, negative or NULL input (instead of infinities)."""
    return F.when(x > 0, F.log(x))


def storage_gb(rows: Column, size_kb: Column) -> Column:
    """Stored volume in whole GB: rows × KB per row / 1024 / 1024, rounded half to even."""
    return F.rint(rows * size_kb / F.lit(1024.0) / F.lit(1024.0))


def storage_cost(gb: Column, price_per_gb: float = PRICE_PER_GB) -> Column:
    """Cost of a rounded GB volume at a price per GB."""
    return gb * F.lit(price_per_gb)


def capacity_demand(signal: Column, scale: float = 2.0) -> Column:
    """Demand from a centred load signal: signal squared, rounded half to even, times ``scale``."""
    return F.rint(signal * signal) * F.lit(float(scale))


def capacity_size(demand: Column) -> Column:
    """Capacity size class for a demand: square root of demand plus one, rounded half to even."""
    return F.rint(F.sqrt(demand) + F.lit(1.0))
