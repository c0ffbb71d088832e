"""Daily series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import with_previous


def fill_days(df: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """One row per ``by`` and calendar day from its first to its last day: by, day, value, value_date.

    A day has the greatest value stored for it, else that of the latest earlier day with one, NULL before the
    first. ``value_date`` is the day the value was stored for. Only days with a value are ordered: each of them
    is laid over the days up to the next one. A series may span many tasks, see ``with_previous``.
    """
    days = df.groupBy(by, day).agg(F.max(value).alias(value))
    ends = days.groupBy(by).agg(F.min(day).alias("first"), F.date_add(F.max(day), 1).alias("end"))
    ends = ends.select(by, F.explode(F.array("first", "end")).alias(day), F.lit(None).cast(df.schema[value].dataType).alias(value))
    points = days.where(F.col(value).isNotNull()).unionByName(ends).groupBy(by, day).agg(F.max(value).alias(value))
    spans = with_previous(points, [by], [day, value]).where("previous is not null")
    known = F.col(f"previous.{value}")
    return spans.select(by, F.explode(F.sequence(F.col(f"previous.{day}"), F.date_sub(day, 1))).alias("day"), known.alias(value),
                        F.when(known.isNotNull(), F.col(f"previous.{day}")).alias("value_date"))
