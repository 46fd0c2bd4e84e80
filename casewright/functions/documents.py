"""Column expressions for document families, dates and Bates labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, is_true
from casewright.functions.text import non_blank_key, text_key

MAX_BATES_DIGITS = 18


def family_key() -> Column:
    """Return the normalized family group, falling back to the control number if null or blank."""
    return F.coalesce(non_blank_key("family_group"), text_key("control_number"))


def is_family_head() -> Column:
    """Check whether the document's control number matches its family key."""
    return is_true(text_key("control_number") == family_key())


def best_date() -> Column:
    """Return the first non-null of the sent, received, modified and created timestamps."""
    return F.coalesce("sent_at", "received_at", "modified_at", "created_at")


def _strip_trailing_digits(label: ColumnOrName) -> Column:
    return F.rtrim(F.rtrim(label), F.lit("0123456789"))


def bates_prefix(label: ColumnOrName) -> Column:
    """Extract the lowercased part of a Bates label before its trailing digits."""
    return F.lower(_strip_trailing_digits(label))


def bates_number(label: ColumnOrName) -> Column:
    """Parse the trailing digits of a Bates label as a long; null if missing or too long."""
    digits = F.substr(F.rtrim(label), F.length(_strip_trailing_digits(label)) + 1)
    return F.when(F.length(digits).between(1, MAX_BATES_DIGITS), digits).cast("long")
