"""Jobs that validate the audit log and transform it into a readable change history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import Ids, filter_by_ids
from casewright.operators import access, audit_log
from casewright.primitives.skew import id_block, filter_by_keys
from casewright.settings import Period
from casewright.sources.schemas import WORKSPACE_USER_KEY
from casewright.sources.tables import Tables, open_tables
from casewright.sources.warehouse import Snapshot, Warehouse

ACCEPTED = "accepted_audit"
QUARANTINED = "quarantined_audit"
UNAUTHORIZED_USERS = "unauthorized_users"
UNAUTHORIZED_RECORDS = "unauthorized_records"
UNAUTHORIZED_ACTIVITY = "unauthorized_activity"
UNAUTHORIZED_CHANGES = "unauthorized_changes"


def validate_audit_payloads(
    warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Deduplicate audit records and split them into ``ACCEPTED`` and ``QUARANTINED``.

    Records with an unreadable payload are quarantined. Returns the number of records and copies
    per workspace, action and verdict.
    """
    run = warehouse.begin(run_id)
    is_unreadable = F.col("verdict").isin(*audit_log.UNREADABLE_VERDICTS)
    saved = run.save_split(
        audit_log.validate_records(run.base["audit_records"]),
        F.when(is_unreadable, QUARANTINED).otherwise(ACCEPTED),
        [ACCEPTED, QUARANTINED],
    )
    run.publish()
    return audit_log.count_verdicts(saved)


def get_user_field_changes(
    tables: Tables,
    user_ids: Ids = None,
    strict: bool = False,
    period: Period | None = None,
) -> DataFrame:
    """Return document field changes, optionally filtered by user and period.

    Only the payloads of the selected records are parsed. A malformed payload produces a row with
    no field or choices, or fails the job if ``strict`` is set.
    """
    audit = filter_by_ids(tables["audit_records"], "user_id", user_ids)
    if period is not None:
        audit = period.restrict(audit)
    if strict:
        audit = audit_log.require_well_formed(audit)
    return audit_log.field_changes(audit, tables["case_documents"])


def get_user_choice_history(
    tables: Tables,
    user_ids: Ids = None,
    strict: bool = False,
    period: Period | None = None,
) -> DataFrame:
    """Return :func:`get_user_field_changes` with choice names, newest first for each user."""
    changes = get_user_field_changes(tables, user_ids, strict, period)
    return audit_log.choice_history(changes, tables["case_artifacts"])


def review_unauthorized_activity(
    warehouse: Warehouse,
    period: Period,
    workspace_ids: Ids = None,
    user_ids: Ids = None,
    run_id: str | None = None,
) -> Snapshot:
    """Find users who were active in a workspace during the period but have no current access.

    Saves their activity to ``UNAUTHORIZED_ACTIVITY`` and the choices they set and unset there,
    newest first, to ``UNAUTHORIZED_CHANGES``. Both are derived from the audit rows saved as
    evidence in ``UNAUTHORIZED_RECORDS``, so they stay consistent after a restart. Only the
    payloads of those rows are parsed.
    """
    run = warehouse.begin(
        run_id, period=period, workspace_ids=workspace_ids, user_ids=user_ids
    )
    tables = open_tables(warehouse.spark, run.base, workspace_ids)
    audit = period.restrict(filter_by_ids(tables["audit_records"], "user_id", user_ids))
    directory = tables["workspace_directory"]
    documents = tables["case_documents"]
    users = run.save(
        UNAUTHORIZED_USERS,
        access.users_without_access(audit, directory, tables["platform_users"]),
    )
    user_records = filter_by_keys(
        audit, users.select(*WORKSPACE_USER_KEY), id_block("audit_id")
    )
    evidence = run.save(UNAUTHORIZED_RECORDS, user_records)
    activity = access.activity_per_user(evidence, documents)
    changes = audit_log.field_changes(evidence, documents)
    run.save_all(
        {
            UNAUTHORIZED_ACTIVITY: users.join(activity, WORKSPACE_USER_KEY),
            UNAUTHORIZED_CHANGES: audit_log.choice_history(
                changes, tables["case_artifacts"]
            ),
        }
    )
    return run.publish()
