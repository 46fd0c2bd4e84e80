"""Resolve workspace access and identify billable users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import any_of, is_true
from casewright.functions.text import contains_text, full_name, is_one_of, text_key
from casewright.primitives.lists import collect_sorted_list
from casewright.primitives.merge import flag_members
from casewright.settings import EDIT_ACTION, MASS_EDIT_ACTION, BillingRules
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE, WORKSPACE_USER_KEY


def _explode_memberships(users: DataFrame) -> DataFrame:
    name = full_name("last_name", "first_name").alias("user_name")
    return users.select(
        "user_id", "email", name, F.inline(F.array_distinct("memberships"))
    )


def _resolve_grants(directory: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per workspace, user and group that grants the user access."""
    groups = directory.select(
        WORKSPACE, F.explode(F.array_distinct("group_ids")).alias("group_id")
    )
    return groups.join(memberships, "group_id").select(
        *WORKSPACE_USER_KEY, "email", "user_name"
    )


def billable_grants(
    registry: DataFrame, directory: DataFrame, users: DataFrame, rules: BillingRules
) -> DataFrame:
    """Return the access grants of billable accounts on registered workspaces.

    Staff groups have access to nearly every workspace, so they are filtered out before the join
    to avoid fan-out.
    """
    is_vendor = any_of(
        contains_text("email", part) for part in rules.excluded_email_parts
    )
    accounts = users.filter(F.col("enabled") & F.col("email").isNotNull() & ~is_vendor)
    memberships = _explode_memberships(accounts).filter(
        ~is_one_of("group_name", rules.excluded_groups)
    )
    return _resolve_grants(
        directory.join(registry.select(WORKSPACE), WORKSPACE, "left_semi"), memberships
    )


def billable_users(grants: DataFrame) -> DataFrame:
    """Deduplicate grants to one row per workspace and person, by normalized email and name."""
    return (
        grants.groupBy(WORKSPACE, text_key("email"), text_key("user_name"))
        .agg(F.min("email").alias("email"), F.min("user_name").alias("user_name"))
        .select(WORKSPACE, "email", "user_name")
    )


def user_roster(users: DataFrame) -> DataFrame:
    """Count and list each workspace's :func:`billable_users` for its invoice."""
    return users.groupBy(WORKSPACE).agg(
        F.count("*").alias("user_count"),
        collect_sorted_list("user_name", "; ").alias("user_list"),
    )


def find_workspace_users(
    directory: DataFrame, users: DataFrame, search_text: str
) -> DataFrame:
    """Find each workspace's users whose ``Last, First`` name contains ``search_text``."""
    matching_users = users.filter(
        contains_text(full_name("last_name", "first_name"), search_text)
    )
    return (
        _resolve_grants(directory, _explode_memberships(matching_users))
        .select(*WORKSPACE_USER_KEY, F.col("user_name").alias("full_name"))
        .distinct()
    )


def users_without_access(
    audit: DataFrame, directory: DataFrame, users: DataFrame
) -> DataFrame:
    """Find users who appear in a workspace's audit log but currently have no access to it.

    Only workspaces in the directory are checked. ``reason`` is the first that applies of
    ``unknown_user``, ``disabled`` and ``no_group``.
    """
    accounts = users.select(
        "user_id",
        is_true("enabled").alias("enabled"),
        F.col("memberships.group_id").alias("own"),
    )
    reason = (
        F.when(F.isnull("enabled"), "unknown_user")
        .when(~F.col("enabled"), "disabled")
        .when(~is_true(F.arrays_overlap("own", "group_ids")), "no_group")
    )
    return (
        audit.select(*WORKSPACE_USER_KEY)
        .dropna()
        .distinct()
        .join(accounts, "user_id", "left")
        .join(directory.select(WORKSPACE, "group_ids"), WORKSPACE)
        .select(*WORKSPACE_USER_KEY, reason.alias("reason"))
        .dropna()
    )


def activity_per_user(audit: DataFrame, documents: DataFrame) -> DataFrame:
    """Return record, edit and document counts and the time range per workspace and user.

    Duplicate audit records are counted once.
    """
    per_artifact = (
        audit.select(
            *WORKSPACE_USER_KEY, "audit_id", "artifact_id", "action_code", "ts"
        )
        .distinct()
        .groupBy(*WORKSPACE_USER_KEY, "artifact_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("action_code").isin(EDIT_ACTION, MASS_EDIT_ACTION)).alias(
                "edits"
            ),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    flagged = flag_members(per_artifact, documents, ARTIFACT_KEY, "is_document")
    return flagged.groupBy(*WORKSPACE_USER_KEY).agg(
        F.sum("records").alias("record_count"),
        F.sum("edits").alias("edit_count"),
        F.count_if("is_document").alias("doc_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
