"""Workspace handover exports over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.plans.billing.jobs import get_close_requests
from casewright.plans.handover import jobs
from casewright.sources.scratch import new_scratch_path
from casewright.sources.tables import Source
from casewright.sources.warehouse import Warehouse


def workspace_handover_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export each workspace with an archive request and return its verified item counts."""
    warehouse = Warehouse.trial(spark, source)
    archive_requests = get_close_requests(warehouse.source, "archive")
    packages = jobs.hand_over_workspaces(
        warehouse, archive_requests, new_scratch_path(spark, "handover")
    )
    return packages.drop("package")
