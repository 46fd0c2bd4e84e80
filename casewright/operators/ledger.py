"""Update and report on the usage ledger, which has one row per workspace and month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.primitives.merge import (
    append_missing,
    flag_members,
    update_where,
    upsert,
)
from casewright.settings import Period
from casewright.sources.schemas import LEDGER_KEY, WORKSPACE

MEASURES = (
    "hosted_gb",
    "published_gb",
    "archive_gb",
    "user_count",
    "user_list",
    "translation_units",
    "page_count",
)


def build_ledger_keys(workspaces: DataFrame, period: Period) -> DataFrame:
    """Return one row per distinct workspace and billing month in the period."""
    months = F.explode(F.lit(period.billing_months)).alias("billing_month")
    return workspaces.select(WORKSPACE).distinct().select(WORKSPACE, months)


def filter_ledger_by_period(ledger: DataFrame, period: Period) -> DataFrame:
    """Return the ledger rows for the period's billing months."""
    return ledger.filter(F.col("billing_month").isin(period.billing_months))


def seed_ledger(ledger: DataFrame, workspaces: DataFrame, period: Period) -> DataFrame:
    """Insert an empty row for each workspace and month missing from the ledger."""
    return append_missing(ledger, build_ledger_keys(workspaces, period), LEDGER_KEY)


def post_to_ledger(
    ledger: DataFrame,
    workspaces: DataFrame,
    period: Period,
    meters: Iterable[DataFrame],
) -> DataFrame:
    """Upsert the meters' measures into the ledger for the given workspaces and period.

    Each meter contains the ledger key and its measures. Missing ledger rows are inserted, and a
    measure without usage is set to null rather than keeping its old value, so posting is
    idempotent.
    """
    postings = build_ledger_keys(workspaces, period)
    for meter in meters:
        postings = postings.join(meter, LEDGER_KEY, "left")
    return upsert(ledger, postings, LEDGER_KEY)


def close_in_ledger(
    ledger: DataFrame, workspaces: DataFrame, month: Period, archive: bool = False
) -> DataFrame:
    """Set the deletion date on the workspaces' ledger rows for the month.

    If ``archive`` is true, a null ``archive_gb`` is set to the hosted size to bill it as archive.
    """
    updates = {"deleted_on": F.lit(month.last.date())}
    if archive:
        updates["archive_gb"] = F.coalesce("archive_gb", "hosted_gb")
    seeded = seed_ledger(ledger, workspaces, month)
    flagged = flag_members(seeded, workspaces, [WORKSPACE], "closing")
    in_month = F.col("billing_month") == month.month
    return update_where(flagged, F.col("closing") & in_month, updates).drop("closing")


def build_closure_report(
    registry: DataFrame, ledger: DataFrame, workspaces: DataFrame, month: Period
) -> DataFrame:
    """Return each registered workspace with its registry and ledger deletion dates.

    ``closed`` is true for those in ``workspaces``.
    """
    ledger_rows = filter_ledger_by_period(ledger, month).select(
        WORKSPACE,
        "hosted_gb",
        "archive_gb",
        F.col("deleted_on").alias("ledger_deleted_on"),
    )
    registry_rows = registry.select(
        WORKSPACE,
        "workspace_name",
        "status",
        "created_on",
        F.col("deleted_on").alias("registry_deleted_on"),
    )
    report = registry_rows.join(ledger_rows, WORKSPACE, "left")
    return flag_members(report, workspaces, [WORKSPACE], "closed")


def pivot_ledger(ledger: DataFrame, period: Period) -> DataFrame:
    """Pivot to one row per workspace, with a ``<measure>_<yyyyMM>`` column per measure and month."""
    measures = F.struct(*MEASURES)
    month_filters = {
        f"{day:%Y%m}": F.col("billing_month") == day for day in period.billing_months
    }
    by_month = ledger.groupBy(WORKSPACE).agg(
        *[
            F.any_value(F.when(cond, measures), True).alias(month)
            for month, cond in month_filters.items()
        ]
    )
    return by_month.select(
        WORKSPACE,
        *[
            F.col(month)[name].alias(f"{name}_{month}")
            for month in month_filters
            for name in MEASURES
        ],
    )


def client_matter_statement(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up monthly totals by matter, by client and for the whole firm."""
    client_matters = registry.select(
        WORKSPACE,
        *[
            F.upper(F.rtrim(name)).alias(name)
            for name in ("client_number", "matter_number")
        ],
    )
    group_cols = ["billing_month", "client_number", "matter_number"]
    total_level = (
        F.when(F.grouping("client_number") == 1, "all")
        .when(F.grouping("matter_number") == 1, "client")
        .otherwise("matter")
    )
    numeric_cols = [name for name in MEASURES if name != "user_list"]
    return (
        ledger.join(client_matters, WORKSPACE, "left")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            total_level.alias("total_level"),
            F.count("*").alias("workspace_count"),
            *[F.sum(name).alias(name) for name in numeric_cols],
        )
        .select(
            "billing_month",
            "total_level",
            *group_cols[1:],
            "workspace_count",
            *numeric_cols,
        )
    )
