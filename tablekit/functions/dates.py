"""Date parsing and formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_day(text: Column) -> Column:
    """The date written exactly as ``yyyy-MM-dd``; NULL for anything else.

    Impossible days such as 2019-02-31, other separators, padding and short
    fields all give NULL instead of failing the job.
    """
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def year_of_iso_day(text: Column) -> Column:
    """Calendar year of a ``yyyy-MM-dd`` text, NULL when it is not a real day."""
    return F.year(parse_iso_day(text))
