"""Filters and lookups for a workspace's non-document objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import is_one_of
from casewright.sources.schemas import WORKSPACE


def filter_by_kind(objects: DataFrame, kind: str) -> DataFrame:
    """Return the artifacts or catalog objects of the given kind."""
    return objects.filter(F.col("kind") == kind)


def build_name_lookup(
    artifacts: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Build an artifact id-to-name lookup, with columns aliased for the caller's join."""
    return artifacts.select(
        WORKSPACE,
        F.col("artifact_id").alias(id_column),
        F.col("artifact_name").alias(name_column),
    )


def find_choices_by_name(artifacts: DataFrame, *names: str) -> DataFrame:
    """Return ``choice_id`` and ``choice_name`` for each workspace's choices matching ``names``."""
    choices = build_name_lookup(
        filter_by_kind(artifacts, "choice"), "choice_id", "choice_name"
    )
    return choices.filter(is_one_of("choice_name", names))
