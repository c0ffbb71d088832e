"""Column-level cleaning: labelled projections, renames, zero fills, cohort filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LabeledColumn:
    """A column read through an expression and published under a label.

    ``expression`` defaults to the column name and ``label`` to the name, so
    ``LabeledColumn("Country")`` passes the column through unchanged.
    """

    name: str
    label: str | None = None
    expression: str | None = None

    def to_column(self) -> Column:
        source = F.expr(self.expression) if self.expression else F.col(self.name)
        return source.alias(self.label or self.name)


def select_labeled(df: DataFrame, specs: Sequence[LabeledColumn]) -> DataFrame:
    """Project each column's read expression under its label; nothing else is read."""
    return df.select(*[s.to_column() for s in specs])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are not in the frame are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fill_missing(df: DataFrame, value=0, subset: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) in numeric columns with ``value``."""
    return df.fillna(value, subset=list(subset) if subset is not None else None)


def cohort(df: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Keep rows that pass every test: a scalar means equality, a list or tuple means IN."""
    condition = F.lit(True)
    for column, wanted in criteria.items():
        if isinstance(wanted, (list, tuple, set, frozenset)):
            test = F.col(column).isin(list(wanted))
        else:
            test = F.col(column) == F.lit(wanted)
        condition = condition & test
    return df.where(condition)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the listed columns."""
    return df.dropna(subset=list(columns))
