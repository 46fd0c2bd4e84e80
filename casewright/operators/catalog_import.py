"""Validate workspace load file records and upsert the valid ones into the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.operators.artifacts import filter_by_kind
from casewright.primitives.merge import flag_members, update_from
from casewright.primitives.ordering import number_rows
from casewright.sources.load_files import UNPARSED
from casewright.sources.schemas import WORKSPACE

IMPORT_FIELDS = {
    "workspace_id": "long",
    "created_by": "string",
    "created_on": "timestamp_ntz",
    "workspace_name": "string",
    "matter_number": "string",
    "matter_id": "long",
    "client_number": "string",
    "client_id": "long",
    "team": "string",
    "analyst": "string",
    "status": "string",
}
# The leading field is only a sort key that places the header before the records.
HEADER = ("1", *IMPORT_FIELDS)
REQUIRED_FIELDS = ("workspace_id", "workspace_name", "created_on", "matter_number")


def validate_and_drop_header(lines: DataFrame) -> DataFrame:
    """Return the data rows, raising ``ValueError`` unless ``HEADER`` is the file's only header."""
    is_header = F.col(HEADER[0]).eqNullSafe(HEADER[0])
    if lines.filter(is_header).distinct().take(2) != [(*HEADER, None)]:
        raise ValueError(f"the load file's header must be: {', '.join(HEADER)}")
    return lines.filter(~is_header)


def validate_import_records(raw_records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cast each record and assign an ``outcome``: rejected, duplicate, updated or inserted.

    Rejected records list all validation errors in ``reason`` and keep their raw values in
    ``as_delivered``. Valid records are ranked per workspace by matter id and client id, with the
    latest creation time as tiebreaker; all but the first are marked as duplicates.
    """
    typed_columns = {
        name: F.col(name).try_cast(dtype) for name, dtype in IMPORT_FIELDS.items()
    }
    errors = [F.when(F.col(UNPARSED).isNotNull(), "wrong number of fields")]
    for name, value in typed_columns.items():
        null_error = f"no {name}" if name in REQUIRED_FIELDS else None
        errors.append(
            F.when(F.isnull(name), null_error).when(value.isNull(), f"invalid {name}")
        )
    reason = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    validated = raw_records.select(
        *[value.alias(name) for name, value in typed_columns.items()],
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.struct(*raw_records.columns)).alias(
            "as_delivered"
        ),
    )
    # Rejected records may all have a null id, so partition them by their raw values as well.
    dedup_window = Window.partitionBy(WORKSPACE, "as_delivered")
    ordered_window = dedup_window.orderBy(
        "matter_id", "client_id", F.desc("created_on"), *IMPORT_FIELDS
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.row_number().over(ordered_window) > 1, "duplicate")
        .when(F.col("catalogued"), "updated")
        .otherwise("inserted")
    )
    flagged = flag_members(
        validated, filter_by_kind(catalog, "workspace"), [WORKSPACE], "catalogued"
    )
    return flagged.withColumn("outcome", outcome).drop("catalogued")


def assign_new_ids(
    objects: DataFrame, catalog: DataFrame, sort_key: Sequence[str]
) -> DataFrame:
    """Assign sequential positive ids above the catalog's maximum id, ordered by ``sort_key``."""
    max_id = F.greatest(catalog.agg(F.max("object_id")).scalar(), F.lit(0))
    numbered = number_rows(objects, group=[], order=sort_key, name="object_id")
    return numbered.withColumn("object_id", F.col("object_id") + max_id)


def upsert_records(catalog: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert the accepted records by workspace id. New objects get the next free object ids."""
    name = F.col("workspace_name").alias("object_name")
    accepted = validated.filter(F.col("outcome").isin("updated", "inserted"))
    records = accepted.select(
        WORKSPACE, name, "created_by", "created_on", "team", "analyst"
    )
    workspaces = filter_by_kind(catalog, "workspace")
    new_records = records.join(workspaces.select(WORKSPACE), WORKSPACE, "left_anti")
    inserted = assign_new_ids(new_records, catalog, [WORKSPACE]).withColumn(
        "kind", F.lit("workspace")
    )
    return (
        catalog.filter(F.col("kind") != "workspace")
        .unionByName(update_from(workspaces, records, [WORKSPACE]))
        .unionByName(inserted, allowMissingColumns=True)
    )
