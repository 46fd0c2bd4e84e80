"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def format_time(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp as a string.

    ``date_format`` converts through the session time zone, which shifts timestamps that fall in a
    daylight saving gap. ``to_json`` formats ``timestamp_ntz`` values without conversion.
    """
    json_text = F.to_json(F.array(timestamp), {"timestampNTZFormat": pattern})
    return F.when(as_column(timestamp).isNotNull(), F.btrim(json_text, F.lit('["]')))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def seconds_since(origin: datetime, timestamp: ColumnOrName) -> Column:
    """Return the whole seconds from ``origin`` to the timestamp; negative before ``origin``."""
    return (as_column(timestamp) - timestamp_literal(origin)).cast("long")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return a bucket index such that timestamps in one bucket are less than ``width`` apart."""
    seconds = int(width.total_seconds())
    if seconds < 1:
        raise ValueError(f"a time slot must last at least one second, got {width}")
    return F.floor(seconds_since(datetime.min, timestamp) / seconds)
