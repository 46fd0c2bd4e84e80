"""String helpers that follow the platform's collation, ignoring case and trailing spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column


def text_key(text: ColumnOrName) -> Column:
    """Normalize text into a comparison, join or grouping key: right-trimmed and lowercased."""
    return F.lower(F.rtrim(text))


def non_blank_key(text: ColumnOrName) -> Column:
    """Normalize like :func:`text_key`, but return null for text that is empty or only spaces."""
    return F.when(F.rtrim(text) != "", text_key(text))


def text_equals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two strings are equal after normalization; null if either is null."""
    return text_key(left) == text_key(right)


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the text is in ``values`` after normalization.

    Null text returns null, even if ``values`` is empty.
    """
    keys = [value.rstrip(" ").lower() for value in values]
    return (
        text_key(text).isin(keys)
        if keys
        else F.when(as_column(text).isNotNull(), False)
    )


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring case."""
    return F.lower(text).contains(substring.lower())


def full_name(last_name: ColumnOrName, first_name: ColumnOrName) -> Column:
    """Format a name as ``Last, First``, treating a null part as empty."""
    return F.concat_ws("", last_name, F.lit(", "), first_name)


def file_extension(file_name: ColumnOrName) -> Column:
    """Extract the lowercased extension with its dot; empty if absent, null for a null name."""
    name = as_column(file_name)
    suffix = F.concat(F.lit("."), F.lower(F.substring_index(name, ".", -1)))
    return F.when(name.contains("."), suffix).when(name.isNotNull(), "")
