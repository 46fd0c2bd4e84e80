"""Filters and queries for the workspace directory, the master list of workspaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import is_one_of
from casewright.settings import PLATFORM_WORKSPACE_ID, DirectoryRules
from casewright.sources.schemas import WORKSPACE


def is_client_workspace(rules: DirectoryRules) -> Column:
    """Return a predicate for directory workspaces that are billed and catalogued.

    A workspace with a null matter number or status never matches.
    """
    return ~is_one_of("matter_number", rules.excluded_matters) & ~is_one_of(
        "status", rules.excluded_statuses
    )


def app_workspaces(directory: DataFrame, apps: Sequence[str]) -> DataFrame:
    """Return one row per tenant workspace and installed app in ``apps``, with its database server."""

    def name_if_installed(app: str) -> Column:
        is_installed = F.exists(
            "applications", lambda x: x["installed"] & is_one_of(x["app"], [app])
        )
        return F.when(is_installed, app)

    installed_apps = F.array_compact(
        F.array(*map(name_if_installed, dict.fromkeys(apps)))
    )
    return directory.filter(F.col(WORKSPACE) != PLATFORM_WORKSPACE_ID).select(
        WORKSPACE, F.explode(installed_apps).alias("app"), "db_location"
    )
