"""Audit log transformations: time ranges, payload validation and field change extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions import audit_payloads as payloads
from casewright.operators.artifacts import build_name_lookup, filter_by_kind
from casewright.sources.schemas import ARTIFACT_KEY, AUDIT_KEY, WORKSPACE
from casewright.sources.scratch import materialize

UNREADABLE_VERDICTS = ("malformed", "other_root")

# Maximum estimated size of the choice id-to-name lookup for a broadcast join.
MAX_BROADCAST_BYTES = 64 << 20


def time_range(audit: DataFrame) -> DataFrame:
    """Return the earliest and latest timestamp in each workspace's audit log."""
    return audit.groupBy(WORKSPACE).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def validate_records(audit: DataFrame) -> DataFrame:
    """Deduplicate records, adding the payload ``verdict`` and the number of extra ``copies``."""
    records = audit.groupBy(*audit.columns).agg((F.count("*") - 1).alias("copies"))
    return records.withColumn("verdict", payloads.classify_payload(F.col("details")))


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count :func:`validate_records` rows and duplicates per workspace, action and verdict."""
    return validated.groupBy(WORKSPACE, "action_code", "verdict").agg(
        F.count("*").alias("record_count"), F.sum("copies").alias("copy_count")
    )


def require_well_formed(audit: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job with the record's key on reading a malformed payload."""
    details = F.col("details")
    message = F.format_string(
        "malformed payload in workspace %d, audit record %d", *AUDIT_KEY
    )
    failure = F.when(
        payloads.classify_payload(details) == "malformed", F.raise_error(message)
    )
    return audit.withColumn("details", failure.otherwise(details))


def explode_field_nodes(audit: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode payloads to one row per field node, with its ``node_number`` and parsed values.

    The payload column is dropped. With ``keep_empty``, rows without field changes are kept, with
    nulls in the node columns.
    """
    details = F.col("details")
    is_plain = F.col("_plain")
    node_number = F.col("node_number")
    may_have_nodes = details.contains("<field")
    rows = audit if keep_empty else audit.filter(may_have_nodes)
    parsed = rows.withColumn(
        "_plain", F.when(may_have_nodes, payloads.is_plain_payload(details))
    )
    parsed = parsed.withColumns(
        {
            "_pieces": F.when(is_plain, payloads.split_plain_payload(details)),
            "_parsed": F.when(~is_plain, payloads.parse_nodes(details)),
        }
    )
    node_count = F.coalesce(F.array_size("_pieces") - 1, F.array_size("_parsed"))
    node_numbers = F.when(node_count > 0, F.sequence(F.lit(1), node_count))
    node_values = [
        F.coalesce(plain_value, F.get("_parsed", node_number - 1)[name]).alias(name)
        for name, plain_value in payloads.extract_plain_node_values(
            F.get("_pieces", node_number)
        ).items()
    ]
    passthrough_columns = [name for name in audit.columns if name != "details"]
    explode = F.explode_outer if keep_empty else F.explode
    exploded = parsed.withColumn("node_number", explode(node_numbers))
    return exploded.select(*passthrough_columns, node_number.cast("long"), *node_values)


def extract_choice_events(nodes: DataFrame) -> DataFrame:
    """Return one row per integer ``choice_id`` set or unset in :func:`explode_field_nodes` rows."""
    step = F.col("step")
    return (
        nodes.select("*", F.posexplode_outer("steps").alias("step_number", "step"))
        .withColumns(
            {
                "is_set": step.startswith("set"),
                "choice_id": F.substr(step, F.instr(step, ">") + 1).try_cast("long"),
            }
        )
        .filter(F.col("choice_id").isNotNull())
        .drop("steps", "step")
    )


def field_changes(audit: DataFrame, documents: DataFrame) -> DataFrame:
    """Flatten document audit records to one row per changed field.

    A record without field changes yields one row with nulls in the field columns.
    """
    return (
        explode_field_nodes(audit, keep_empty=True)
        .join(documents.select(*ARTIFACT_KEY, "control_number"), ARTIFACT_KEY)
        .select(
            *AUDIT_KEY,
            "artifact_id",
            "control_number",
            "user_id",
            "ts",
            "node_number",
            "field_id",
            "field_name",
            "set_choice",
            "unset_choice",
        )
    )


def _with_choice_names(changes: DataFrame, choices: DataFrame) -> DataFrame:
    """Add ``set_name`` and ``unset_name``, using a broadcast join if the lookup is small enough.

    Otherwise only rows with a non-null choice id go through the shuffle join. The input and result
    are then materialized to avoid recomputation when the rows are split and later sorted.
    """
    lookup_bytes = choices.agg(
        F.sum(F.zeroifnull(F.octet_length("artifact_name")) + 32)
    ).first()[0]
    can_broadcast = (lookup_bytes or 0) <= MAX_BROADCAST_BYTES
    enriched = changes if can_broadcast else materialize(changes, "changes")
    for prefix in ("set", "unset"):
        id_column = f"{prefix}_id"
        keyed = enriched.withColumn(
            id_column, F.col(f"{prefix}_choice").try_cast("long")
        )
        lookup = build_name_lookup(choices, id_column, f"{prefix}_name")
        if can_broadcast:
            enriched = keyed.join(F.broadcast(lookup), [WORKSPACE, id_column], "left")
        else:
            joined = keyed.filter(F.isnotnull(id_column)).join(
                lookup, [WORKSPACE, id_column], "left"
            )
            enriched = joined.unionByName(
                keyed.filter(F.isnull(id_column)), allowMissingColumns=True
            )
    return enriched if can_broadcast else materialize(enriched, "named-changes")


def choice_history(changes: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Add choice names to :func:`field_changes` and sort by user, then newest first."""
    enriched = _with_choice_names(changes, filter_by_kind(artifacts, "choice"))
    return enriched.orderBy("user_id", F.desc("ts"), *AUDIT_KEY, "node_number").select(
        *AUDIT_KEY,
        "user_id",
        "ts",
        "control_number",
        "field_name",
        "set_name",
        "unset_name",
    )
