"""Sync the billing workspace registry with the directory, and close registry entries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import is_one_of, text_equals
from casewright.operators.directory import is_client_workspace
from casewright.primitives.merge import append_missing, flag_members, update_where
from casewright.settings import DELETED_STATUS, DirectoryRules
from casewright.sources.schemas import WORKSPACE

_MATTER_COLUMNS = ("client_number", "client_name", "matter_number", "matter_name")
_DIRECTORY_COLUMNS = ("workspace_name", *_MATTER_COLUMNS, "status", "created_on")

SyncRule = Callable[[DataFrame], DataFrame]


def _copy_if_differs(
    paired: DataFrame, compare_col: str, copy_cols: Iterable[str]
) -> DataFrame:
    """Copy ``copy_cols`` from the directory row where ``compare_col`` differs.

    A null on either side does not count as a difference, so ``compare_col`` is never filled in or
    cleared.
    """
    directory_row = F.col("listed")
    has_changed = ~text_equals(compare_col, directory_row[compare_col])
    return update_where(
        paired, has_changed, {name: directory_row[name] for name in copy_cols}
    )


def _mark_deleted(registry: DataFrame, condition: Column) -> DataFrame:
    not_deleted = ~is_one_of("status", [DELETED_STATUS])
    return update_where(
        registry, condition & not_deleted, {"status": F.lit(DELETED_STATUS)}
    )


def sync_matter(paired: DataFrame) -> DataFrame:
    """Update the matter and client columns when the matter number changes.

    Renaming a client does not trigger an update on its own.
    """
    return _copy_if_differs(paired, "matter_number", _MATTER_COLUMNS)


def sync_name(paired: DataFrame) -> DataFrame:
    """Update the workspace name from the directory."""
    return _copy_if_differs(paired, "workspace_name", ["workspace_name"])


def sync_status(paired: DataFrame) -> DataFrame:
    """Update the status from the directory, even if billing marked the workspace as deleted."""
    return _copy_if_differs(paired, "status", ["status"])


def mark_vanished(paired: DataFrame) -> DataFrame:
    """Mark workspaces missing from the directory as deleted, unless their status is null."""
    return _mark_deleted(paired, F.col("listed").isNull())


ALL_SYNC_RULES = (sync_matter, sync_name, sync_status, mark_vanished)


def refresh_registry(
    registry: DataFrame,
    directory: DataFrame,
    sync_rules: Iterable[SyncRule] = ALL_SYNC_RULES,
) -> DataFrame:
    """Apply the sync rules to the registry using a single join with the directory.

    Each rule can read the workspace's directory row from the ``listed`` struct column.
    """
    directory_rows = directory.select(
        WORKSPACE, F.struct(*_DIRECTORY_COLUMNS).alias("listed")
    )
    paired = registry.join(directory_rows, WORKSPACE, "left")
    for rule in sync_rules:
        paired = rule(paired)
    return paired.select(registry.columns)


def add_new_workspaces(
    registry: DataFrame, directory: DataFrame, rules: DirectoryRules
) -> DataFrame:
    """Append the directory's client workspaces that are not yet in the registry."""
    billable = directory.filter(is_client_workspace(rules)).select(
        WORKSPACE, *_DIRECTORY_COLUMNS
    )
    return append_missing(registry, billable, [WORKSPACE])


def sync_registry(
    registry: DataFrame, directory: DataFrame, rules: DirectoryRules
) -> DataFrame:
    """Update changed workspaces, mark missing ones as deleted and insert new ones."""
    return add_new_workspaces(refresh_registry(registry, directory), directory, rules)


def registry_changes(registry: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per workspace and column that :func:`refresh_registry` would change."""
    synced_cols = ("workspace_name", *_MATTER_COLUMNS, "status")
    changes = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in synced_cols
    ]
    return (
        refresh_registry(
            registry.withColumn("before", F.struct(*synced_cols)), directory
        )
        .select(WORKSPACE, F.inline(F.array(*changes)))
        .filter(~F.equal_null("old_value", "new_value"))
    )


def close_in_registry(
    registry: DataFrame, workspaces: DataFrame, closed_on: date, archive: bool = False
) -> DataFrame:
    """Set ``deleted_on`` for the workspaces. With ``archive``, also mark them as deleted."""
    is_closing = F.col("closing")
    flagged = flag_members(registry, workspaces, [WORKSPACE], "closing")
    updated = update_where(flagged, is_closing, {"deleted_on": F.lit(closed_on)})
    return (_mark_deleted(updated, is_closing) if archive else updated).drop("closing")
