"""Jobs that fill missing document dates, roll back a fill and read documents across servers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.operators import dates
from casewright.operators.dates import SavedSearch
from casewright.sources.schemas import SCHEMAS
from casewright.sources.servers import SERVER, get_workspace_servers
from casewright.sources.shards import scan_shards
from casewright.sources.warehouse import Snapshot, Warehouse

DOCUMENTS = "case_documents"
DATE_BACKUPS = "document_date_backups"


def fill_document_dates(
    warehouse: Warehouse, search: SavedSearch, run_id: str
) -> Snapshot:
    """Back up the selected documents' dates under ``run_id``, then fill the null dates.

    A previously used run id is rejected. The fill is computed only from the backup, and a restart
    reuses the backup already written, so no document is modified without being backed up.
    """
    run = warehouse.begin(run_id, search=search)
    date_sources = dates.date_sources(run.base[DOCUMENTS], search)
    backup = run.append(
        DATE_BACKUPS, date_sources.withColumn("run_id", F.lit(run.run_id)), run.run_id
    )
    run.edit(DOCUMENTS, dates.build_date_fill_edits(backup))
    return run.publish()


def restore_document_dates(
    warehouse: Warehouse, backup_id: str, run_id: str | None = None
) -> Snapshot:
    """Restore the dates backed up by run ``backup_id``, keeping later changes to other columns."""
    run = warehouse.begin(run_id, backup_id=backup_id)
    if backup_id not in run.base.partition_labels(DATE_BACKUPS):
        raise ValueError(f"there is no date backup {backup_id!r} in {warehouse.root}")
    backup = run.base.partitions(DATE_BACKUPS, [backup_id])
    run.edit(DOCUMENTS, dates.build_date_restore_edits(run.base[DOCUMENTS], backup))
    return run.publish()


def read_documents_across_servers(
    root: str, directory: DataFrame, app: str
) -> DataFrame:
    """Read the documents of workspaces that have ``app``, from one shard per database server.

    Each row is tagged with its server. Servers with no matching workspace are skipped.
    """
    return scan_shards(
        root, SCHEMAS[DOCUMENTS], get_workspace_servers(directory, [app]), SERVER
    )
