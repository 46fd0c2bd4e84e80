"""Pre-invoice checks for usage spikes, unbilled usage and idle accounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.columns import is_true
from casewright.functions.text import is_one_of
from casewright.operators.metering import compute_monthly_peaks
from casewright.primitives.skew import MAX_BROADCAST_KEYS
from casewright.settings import DELETED_STATUS, Period
from casewright.sources.schemas import (
    AUDIT_KEY,
    LEDGER_KEY,
    WORKSPACE,
    WORKSPACE_USER_KEY,
)


def compare_monthly_peaks(
    samples: DataFrame,
    ledger: DataFrame,
    jump_gb: Decimal = Decimal("1.00"),
    jump_factor: Decimal = Decimal("1.25"),
) -> DataFrame:
    """Compare each month's measured peak with the previous month's peak and the posted size.

    ``jumped`` is true if the peak grew by at least ``jump_gb`` and to more than ``jump_factor``
    times the previous peak.
    """
    window = Window.partitionBy(WORKSPACE).orderBy("billing_month")
    is_consecutive = F.lag("billing_month").over(window) == F.add_months(
        "billing_month", -1
    )
    peak = F.col("peak_gb")
    previous_peak = F.col("previous_gb")
    jumped = (peak - previous_peak >= F.lit(jump_gb)) & (
        peak > previous_peak * F.lit(jump_factor)
    )
    return (
        compute_monthly_peaks(samples.filter(F.col("billable_bytes").isNotNull()))
        .withColumn("previous_gb", F.when(is_consecutive, F.lag(peak).over(window)))
        .join(ledger.select(*LEDGER_KEY, "hosted_gb"), LEDGER_KEY, "left")
        .select(
            WORKSPACE,
            F.col("billing_month").alias("usage_month"),
            peak,
            previous_peak,
            (peak - previous_peak).cast("decimal(10,2)").alias("change_gb"),
            is_true(jumped).alias("jumped"),
            F.col("hosted_gb").alias("posted_gb"),
        )
    )


def unbilled_usage(
    samples: DataFrame, audit: DataFrame, registry: DataFrame, month: Period
) -> DataFrame:
    """Find workspaces with usage in the month that are unregistered, closed or marked deleted.

    Nearly all audit rows belong to billed workspaces. If there are few enough of those to
    broadcast, their rows are filtered out during the scan; otherwise after aggregation.
    """
    reason = (
        F.when(F.col("deleted_on") < month.first.date(), "closed")
        .when(is_one_of("status", [DELETED_STATUS]), "marked_deleted")
        .otherwise("billed")
    )
    billing_status = registry.select(WORKSPACE, reason.alias("reason"))
    billed_workspaces = billing_status.filter(F.col("reason") == "billed").select(
        WORKSPACE
    )
    if billed_workspaces.count() <= MAX_BROADCAST_KEYS:
        audit = audit.join(F.broadcast(billed_workspaces), WORKSPACE, "left_anti")
    activity = (
        month.restrict(audit)
        .select(*AUDIT_KEY, "user_id")
        .distinct()
        .groupBy(WORKSPACE)
        .agg(
            F.count("*").alias("audit_count"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )
    return (
        compute_monthly_peaks(samples, month)
        .join(activity, WORKSPACE, "full")
        .join(billing_status, WORKSPACE, "left")
        .select(WORKSPACE, "reason", "peak_gb", "audit_count", "active_users")
        .fillna({"reason": "unregistered", "audit_count": 0, "active_users": 0})
        .filter(F.col("reason") != "billed")
    )


def find_idle_accounts(grants: DataFrame, audit: DataFrame, month: Period) -> DataFrame:
    """Find billed accounts inactive in a workspace during the month, with their last activity."""
    last_activity = (
        month.with_past()
        .restrict(audit)
        .groupBy(*WORKSPACE_USER_KEY)
        .agg(F.max("ts").alias("last_active_at"))
    )
    return (
        grants.select(*WORKSPACE_USER_KEY, "email")
        .distinct()
        .join(last_activity, WORKSPACE_USER_KEY, "left")
        .filter(~is_true(month.covers("last_active_at")))
    )
