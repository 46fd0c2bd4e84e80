"""Reconstruct coding (the choices reviewers set on documents) by replaying the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.operators.artifacts import find_choices_by_name, filter_by_kind
from casewright.operators.audit_log import extract_choice_events, explode_field_nodes
from casewright.operators.productions import get_deliveries
from casewright.operators.tags import CHOICE_KEY
from casewright.primitives.merge import latest_per_key
from casewright.primitives.ordering import with_next_row
from casewright.primitives.skew import id_block, salted_join
from casewright.settings import EDIT_ACTION, MASS_EDIT_ACTION, Period
from casewright.sources.schemas import (
    ARTIFACT_KEY,
    PRODUCTION_KEY,
    WORKSPACE,
    WORKSPACE_USER_KEY,
)
from casewright.sources.scratch import materialize

FIELD_KEY = [*ARTIFACT_KEY, "field_id"]

# Audit ids are not guaranteed to be chronological, so they are only used as a tiebreaker.
CHANGE_ORDER = ["ts", "audit_id", "node_number"]


def _get_nodes_with_field_id(audit: DataFrame) -> DataFrame:
    nodes = explode_field_nodes(audit.filter(F.col("artifact_id").isNotNull()))
    return nodes.filter(F.col("field_id").isNotNull())


def artifact_changes(audit: DataFrame) -> DataFrame:
    """Return one row per artifact field change, with the first choice set and the first unset."""
    choice_ids = [
        F.col(name).try_cast("long").alias(f"{name}_id")
        for name in ("set_choice", "unset_choice")
    ]
    nodes = _get_nodes_with_field_id(audit)
    return nodes.select(
        *FIELD_KEY, *CHANGE_ORDER, "user_id", "action_code", *choice_ids
    )


def get_latest_changes(audit: DataFrame) -> DataFrame:
    """Return the latest :func:`artifact_changes` row for each artifact and field."""
    return latest_per_key(artifact_changes(audit), FIELD_KEY, CHANGE_ORDER)


def coding_as_of(audit: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each artifact's active choices just before ``cutoff``, with who set them and when."""
    key = [*FIELD_KEY, "choice_id"]
    order = [*CHANGE_ORDER, "step_number"]
    events = extract_choice_events(
        _get_nodes_with_field_id(Period.before(cutoff).restrict(audit))
    )
    return (
        latest_per_key(events.select(*key, *order, "is_set", "user_id"), key, order)
        .filter("is_set")
        .select(*key, F.col("ts").alias("set_at"), F.col("user_id").alias("set_by"))
    )


def overturn_rates(audit: DataFrame) -> DataFrame:
    """Compute decision, recheck and overturn counts and the overturn rate per workspace and user.

    A decision is rechecked if another user makes the next decision on the same artifact and field,
    and overturned if that user sets a different choice.
    """
    edits = audit.filter(F.col("action_code").isin(EDIT_ACTION, MASS_EDIT_ACTION))
    decisions = (
        artifact_changes(edits.filter(F.col("user_id").isNotNull()))
        .filter(F.col("set_choice_id").isNotNull())
        .select(*FIELD_KEY, *CHANGE_ORDER, "user_id", "set_choice_id")
        .distinct()
    )
    is_rechecked = F.col("next.user_id") != F.col("user_id")
    is_overturned = is_rechecked & (
        F.col("next.set_choice_id") != F.col("set_choice_id")
    )
    return (
        with_next_row(decisions, FIELD_KEY, CHANGE_ORDER, ["user_id", "set_choice_id"])
        .groupBy(*WORKSPACE_USER_KEY)
        .agg(
            F.count("*").alias("decision_count"),
            F.count_if(is_rechecked).alias("rechecked_count"),
            F.count_if(is_overturned).alias("overturned_count"),
        )
        .withColumn(
            "overturn_rate", F.try_divide("overturned_count", "rechecked_count")
        )
    )


def find_marked_after_production(
    audit: DataFrame, listings: DataFrame, artifacts: DataFrame, choice: str
) -> DataFrame:
    """Find delivered documents on which ``choice`` was set after their production was created."""
    markings = materialize(
        extract_choice_events(explode_field_nodes(audit))
        .filter("is_set")
        .join(find_choices_by_name(artifacts, choice), CHOICE_KEY, "left_semi")
        .select(*ARTIFACT_KEY, "ts", "audit_id", "user_id")
        .distinct(),
        "markings",
    )
    productions = filter_by_kind(artifacts, "production").select(
        WORKSPACE,
        F.col("artifact_id").alias("production_id"),
        F.col("created_on").alias("produced_at"),
    )
    deliveries = get_deliveries(listings).join(productions, PRODUCTION_KEY)
    first_marking = F.min(F.struct("ts", "audit_id", "user_id"))
    return (
        salted_join(markings, deliveries, ARTIFACT_KEY, spread_by=id_block("audit_id"))
        .filter(F.col("ts") > F.col("produced_at"))
        .groupBy(*PRODUCTION_KEY, F.col("artifact_id").alias("doc_id"), "produced_at")
        .agg(
            F.count("*").alias("marking_count"),
            first_marking["ts"].alias("first_marked_at"),
            first_marking["user_id"].alias("first_marked_by"),
        )
    )
