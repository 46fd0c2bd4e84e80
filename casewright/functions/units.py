"""Billing unit conversions. They determine charges, so they use decimals, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column

BYTES_PER_GIB = 2**30
CHARACTERS_PER_TRANSLATION_UNIT = 25_000


def bytes_to_gib(size_bytes: ColumnOrName) -> Column:
    """Convert bytes to GiB, rounded half up to two decimal places.

    A precision of 20 gives the quotient a scale of 11. A wider type would reduce the scale to 6,
    and the resulting double rounding would turn 134,217,727 bytes into 0.13 instead of 0.12.
    """
    return (as_column(size_bytes).cast("decimal(20,0)") / BYTES_PER_GIB).cast(
        "decimal(10,2)"
    )


def translation_unit_count(text: ColumnOrName) -> Column:
    """Compute the billable units for a translated text: at least one, or null for null text.

    The fractional unit count is rounded to two decimal places before taking the ceiling, so the
    second unit starts at 25,125 characters. Trailing spaces are not counted.
    """
    char_count = F.length(F.rtrim(text)).cast("decimal(10,0)")
    units = F.ceil(F.round(char_count / CHARACTERS_PER_TRANSLATION_UNIT, 2)).cast(
        "long"
    )
    return F.when(as_column(text).isNotNull(), F.greatest(units, F.lit(1)))
