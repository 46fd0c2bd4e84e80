"""Reconcile the manually maintained management catalog with the workspace directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import is_one_of, text_equals, text_key
from casewright.functions.times import format_time
from casewright.operators.artifacts import filter_by_kind
from casewright.operators.directory import is_client_workspace
from casewright.primitives.merge import update_from
from casewright.settings import DELETED_STATUS, CatalogRules
from casewright.sources.load_files import (
    TIME_FORMAT,
    format_load_file_line,
    format_fields,
)
from casewright.sources.schemas import WORKSPACE

# Maps each synced catalog workspace attribute to its source column in the directory.
ATTRIBUTE_SOURCES = {
    "object_name": "workspace_name",
    "created_by": "created_by",
    "created_on": "created_on",
    "team": "keywords",
    "analyst": "notes",
}
_FILL_NULL_ATTRIBUTES = ("team", "analyst")
_EXACT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _build_catalog_lookup(catalog: DataFrame, kind: str) -> DataFrame:
    """Build a lookup from normalized client or matter number to its catalog ``<kind>_id``."""
    return filter_by_kind(catalog, kind).select(
        text_key("ref_number").alias(f"{kind}_key"),
        F.col("object_id").alias(f"{kind}_id"),
    )


def _number_matches(kind: str) -> Column:
    return text_key(f"{kind}_number") == F.col(f"{kind}_key")


def _find_missing_from_catalog(
    directory: DataFrame,
    catalog: DataFrame,
    kind: str,
    excluded: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    return (
        directory.filter(~is_one_of(f"{kind}_number", excluded))
        .groupBy(*map(text_key, columns))
        .agg(*[F.min(name).alias(name) for name in columns])
        .select(*columns)
        .join(_build_catalog_lookup(catalog, kind), _number_matches(kind), "left_anti")
    )


def new_clients(
    directory: DataFrame, catalog: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Find distinct clients missing from the catalog. A number with two names yields two rows."""
    columns = ["client_number", "client_name"]
    return _find_missing_from_catalog(
        directory, catalog, "client", rules.excluded_clients, columns
    )


def new_matters(
    directory: DataFrame, catalog: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Find distinct matters missing from the catalog and assign each a ``guid`` for import.

    The guid is a hash of the matter's columns, so it is stable across task retries and reruns.
    """
    columns = ["matter_number", "matter_name", "client_number"]
    digest = F.md5(F.to_json(F.array(*map(text_key, columns))))
    guid = F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    matters = _find_missing_from_catalog(
        directory, catalog, "matter", rules.excluded_matters, columns
    )
    return matters.withColumn("guid", guid)


def find_missing_numbers(
    directory: DataFrame, catalog: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Return one object, with no id yet, per client or matter number missing from the catalog.

    The number's spelling and the name come from the workspace with the lowest id. A ``name_count``
    above 1 indicates conflicting names across workspaces.
    """

    def find_missing(kind: str, excluded: Sequence[str]) -> DataFrame:
        number = F.col(f"{kind}_number")
        name = F.col(f"{kind}_name")
        first_row = F.min(
            F.struct(WORKSPACE, number.alias("ref_number"), name.alias("object_name"))
        )
        return (
            directory.filter(~is_one_of(number, excluded))
            .groupBy(text_key(number).alias(f"{kind}_key"))
            .agg(
                first_row.alias("first"),
                F.count_distinct(text_key(name)).alias("name_count"),
            )
            .join(_build_catalog_lookup(catalog, kind), f"{kind}_key", "left_anti")
            .withColumn("kind", F.lit(kind))
            .select("kind", "first.ref_number", "first.object_name", "name_count")
        )

    clients = find_missing("client", rules.excluded_clients)
    return clients.union(find_missing("matter", rules.excluded_matters))


def new_workspaces(
    directory: DataFrame, catalog: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Return :func:`build_workspace_records` rows for client workspaces not in the catalog."""
    existing = filter_by_kind(catalog, "workspace").select(WORKSPACE)
    missing = directory.filter(is_client_workspace(rules)).join(
        existing, WORKSPACE, "left_anti"
    )
    return build_workspace_records(missing, catalog)


def build_workspace_records(directory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build load file records, one per workspace and matching pair of matter and client ids."""
    return (
        directory.join(
            _build_catalog_lookup(catalog, "matter"), _number_matches("matter"), "left"
        )
        .join(
            _build_catalog_lookup(catalog, "client"), _number_matches("client"), "left"
        )
        .select(
            WORKSPACE,
            "created_by",
            "created_on",
            "workspace_name",
            "matter_number",
            "matter_id",
            "client_number",
            "client_id",
            F.col("keywords").alias("team"),
            F.col("notes").alias("analyst"),
            "status",
        )
    )


def format_workspace_load_lines(
    workspaces: DataFrame, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Format :func:`new_workspaces` rows as sorted load file lines.

    The first field is 1 in the header and 2 in a record, which makes the header sort first.
    """
    header = format_load_file_line(map(F.lit, ["1", *workspaces.columns]))
    record = format_load_file_line(
        [F.lit("2"), *format_fields(workspaces, time_format)]
    )
    header_line = workspaces.sparkSession.range(1, numPartitions=1).select(
        header.alias("line")
    )
    return header_line.union(workspaces.select(record)).orderBy("line")


def _with_directory_values(
    objects: DataFrame, directory: DataFrame, how: str
) -> DataFrame:
    values = [F.col(source).alias(name) for name, source in ATTRIBUTE_SOURCES.items()]
    return objects.join(
        directory.select(WORKSPACE, F.struct(*values).alias("new")), WORKSPACE, how
    )


def _is_outdated(attribute: str) -> Column:
    old = F.col(attribute)
    new = F.col("new")[attribute]
    differs = old != new if attribute == "created_on" else ~text_equals(old, new)
    if attribute in _FILL_NULL_ATTRIBUTES:
        return differs | (old.isNull() & (F.rtrim(new) != ""))
    return differs


def find_attribute_changes(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per value that :func:`sync_attributes` would overwrite."""

    def build_change_struct(attribute: str) -> Column:
        values = [F.col(attribute), F.col("new")[attribute]]
        if attribute == "created_on":
            values = [format_time(value, _EXACT_TIME_FORMAT) for value in values]
        return F.struct(
            F.lit(attribute).alias("attribute_name"),
            F.col(WORKSPACE),
            values[0].alias("old_value"),
            values[1].alias("new_value"),
            _is_outdated(attribute).alias("outdated"),
        )

    return (
        _with_directory_values(filter_by_kind(catalog, "workspace"), directory, "inner")
        .select(
            "object_id", F.inline(F.array(*map(build_change_struct, ATTRIBUTE_SOURCES)))
        )
        .filter("outdated")
        .drop("outdated")
    )


def sync_attributes(catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Update all five synced attributes of catalog workspaces from the directory in one join.

    A null never overwrites a value. Existing nulls are backfilled only for team and analyst.
    """
    synced_columns = {
        name: F.when(_is_outdated(name), F.col("new")[name]).otherwise(F.col(name))
        for name in ATTRIBUTE_SOURCES
    }
    workspaces = _with_directory_values(
        filter_by_kind(catalog, "workspace"), directory, "left"
    )
    other_objects = catalog.filter(F.col("kind") != "workspace")
    return other_objects.unionByName(workspaces.withColumns(synced_columns).drop("new"))


def get_status_codes(catalog: DataFrame, rules: CatalogRules) -> DataFrame:
    """Return the code id for each workspace status, using the lowest id for duplicate names."""
    return (
        filter_by_kind(catalog, "code")
        .filter(is_one_of("object_type", [rules.status_object_type]))
        .filter(is_one_of("code_type", [rules.status_code_type]))
        .groupBy(text_key("object_name").alias("status_key"))
        .agg(F.min("object_id").alias("target_code_id"))
    )


def find_status_drift(
    catalog: DataFrame, directory: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Find catalog workspaces whose status differs from the directory, with their target codes.

    A missing directory status defaults to ``DELETED_STATUS``. If the status has no matching code,
    the current code is kept.
    """
    links = filter_by_kind(catalog, "workspace").select(
        "object_id", WORKSPACE, F.nullifzero("status_code_id").alias("code_id")
    )
    code_names = filter_by_kind(catalog, "code").select(
        F.col("object_id").alias("code_id"),
        F.col("object_name").alias("current_status"),
    )
    source_statuses = directory.select(
        WORKSPACE, F.col("status").alias("source_status")
    )
    return (
        links.join(source_statuses, WORKSPACE, "left")
        .join(code_names, "code_id", "left")
        .withColumn(
            "status_key", text_key(F.coalesce("source_status", F.lit(DELETED_STATUS)))
        )
        .filter(~text_key("current_status").eqNullSafe(F.col("status_key")))
        .join(get_status_codes(catalog, rules), "status_key", "left")
        .select(
            *links.columns,
            "current_status",
            "source_status",
            F.coalesce("target_code_id", "code_id").alias("target_code_id"),
        )
    )


def upsert_status_links(catalog: DataFrame, drift: DataFrame) -> DataFrame:
    """Upsert the status link of each workspace returned by :func:`find_status_drift`."""
    links = drift.select(
        "object_id", F.col("target_code_id").alias("status_code_id")
    ).dropna()
    return update_from(catalog, links, ["object_id"])
