"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The ids to filter by; None disables the filter.
Ids = Collection[int] | None


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Filter to rows where ``column`` is in ``ids``; return all rows if ``ids`` is None."""
    return df if ids is None else df.filter(F.col(column).isin(list(ids)))
