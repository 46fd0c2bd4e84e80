"""Periods, business rules and platform constants that the jobs take as arguments."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column
from casewright.functions.times import timestamp_literal, month_start

# Action codes in the platform's audit log.
VIEW_ACTION = 1
EDIT_ACTION = 3
MASS_EDIT_ACTION = 4
IMAGING_ACTION = 13

# Platform file type codes.
NATIVE_FILE = 0
PRODUCED_IMAGE = 3

PLATFORM_WORKSPACE_ID = -1
DELETED_STATUS = "Deleted"

# The choice that tags documents for produced-image replacement, and the replacements' path prefix.
REPLACEMENT_TAG = "Replace Images"
REPLACEMENT_PREFIX = "/replacement"

# Suffix for month partition columns, e.g. "ts_month" for a table partitioned by the month of "ts".
MONTH_PARTITION_SUFFIX = "_month"

_ONE_MICROSECOND = timedelta(microseconds=1)
_MAX_CYCLE_LENGTH = timedelta(days=31)


def _next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


@dataclass(frozen=True)
class Period:
    """A timezone-naive time range, inclusive at both ends."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends at {self.last}, before its start {self.first}"
            )

    @classmethod
    def months(cls, first: str, last: str | None = None) -> Period:
        """Create a period of one or more full calendar months, given as ``yyyy-MM``."""
        start = datetime.strptime(first, "%Y-%m")
        return cls(
            start,
            _next_month(datetime.strptime(last or first, "%Y-%m")) - _ONE_MICROSECOND,
        )

    @classmethod
    def before(cls, cutoff: datetime) -> Period:
        """Create a period covering all time strictly before ``cutoff``."""
        return cls(datetime.min, cutoff - _ONE_MICROSECOND)

    def with_past(self) -> Period:
        """Return a copy of this period with no lower bound."""
        return Period(datetime.min, self.last)

    def with_future(self) -> Period:
        """Return a copy of this period with no upper bound."""
        return Period(self.first, datetime.max)

    @property
    def billing_months(self) -> list[date]:
        """The first day of each billing month for this period.

        A period of up to 31 days, such as the 26th to the 25th, is one billing cycle and is
        assigned to the month in which it starts. A longer period is billed by calendar month.
        """
        month_starts = [self.first.date().replace(day=1)]
        if self.last - self.first >= _MAX_CYCLE_LENGTH:
            while _next_month(month_starts[-1]) <= self.last.date():
                month_starts.append(_next_month(month_starts[-1]))
        return month_starts

    @property
    def month(self) -> date:
        """The billing month. Raises ``ValueError`` if the period has more than one."""
        if len(self.billing_months) > 1:
            raise ValueError(
                f"expected a single month, got {self.first} to {self.last}"
            )
        return self.billing_months[0]

    def billing_month_of(self, timestamp: ColumnOrName) -> Column:
        """Return the billing month of a timestamp within the period."""
        return (
            month_start(timestamp)
            if len(self.billing_months) > 1
            else F.lit(self.month)
        )

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return a predicate that is true if the timestamp falls within the period."""
        return as_column(timestamp).between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )

    def restrict(self, df: DataFrame, timestamp: str = "ts") -> DataFrame:
        """Filter rows to the period, with partition pruning if the table is partitioned by month."""
        partition_col = timestamp + MONTH_PARTITION_SUFFIX
        if partition_col in df.columns:
            month_bounds = [
                month_start(timestamp_literal(bound))
                for bound in (self.first, self.last)
            ]
            df = df.filter(F.col(partition_col).between(*month_bounds))
        return df.filter(self.covers(timestamp))


DEFAULT_MONTH = Period.months("2024-06")
DEFAULT_YEAR_TO_DATE = Period.months("2024-01", "2024-06")


@dataclass(frozen=True)
class DirectoryRules:
    """Rules that exclude the firm's internal directory workspaces from billing and the catalog."""

    excluded_matters: tuple[str, ...] = ("TEMPLATE", "INTERNAL")
    excluded_statuses: tuple[str, ...] = ("Processing Only",)


@dataclass(frozen=True)
class BillingRules(DirectoryRules):
    """Users excluded from billing, and the applications and actions that are metered."""

    excluded_groups: tuple[str, ...] = ("System Administrators", "Support Staff")
    excluded_email_parts: tuple[str, ...] = ("previewuser", "vendor.example")
    processing_app: str = "Processing"
    translation_app: str = "Translate"
    imaging_action: int = IMAGING_ACTION


@dataclass(frozen=True)
class CatalogRules(DirectoryRules):
    """Clients excluded from the catalog, and the codes that represent workspace statuses."""

    excluded_clients: tuple[str, ...] = ("TEMPLATE",)
    status_object_type: str = "Workspaces"
    status_code_type: str = "CaseStatus"


@dataclass(frozen=True)
class BatesColumns:
    """Names of the document columns that hold the six Bates fields."""

    begin: str = "begin_bates"
    end: str = "end_bates"
    attachment_begin: str = "begin_attach"
    attachment_end: str = "end_attach"
    parent: str = "parent_bates"
    child: str = "child_bates"
