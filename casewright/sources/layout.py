"""Storage layout that enables partition pruning on the large tables.

Spark cannot use Parquet statistics to skip data on TIMESTAMP_NTZ columns, so a monthly job scans
the full history of an unpartitioned log. With a partition column named ``<timestamp>_month``,
which ``Period.restrict`` detects, it scans only the relevant month. Results are the same either way.
"""

from __future__ import annotations

from casewright.functions.times import month_start
from casewright.settings import MONTH_PARTITION_SUFFIX
from casewright.sources.schemas import SCHEMAS
from casewright.sources.shards import write_shards
from casewright.sources.tables import FolderTables, Tables

PARTITION_COLUMNS = {
    "audit_records": ["ts_month", "action_code"],
    "storage_stats": ["ts_month"],
    "case_artifacts": ["kind"],
}


def write_partitioned(source: Tables, target: FolderTables) -> None:
    """Copy every input table to a new directory, partitioning the large ones."""
    for name in SCHEMAS:
        df = source[name]
        partition_cols = PARTITION_COLUMNS.get(name, [])
        for column in partition_cols:
            if column.endswith(MONTH_PARTITION_SUFFIX):
                timestamp_col = column.removesuffix(MONTH_PARTITION_SUFFIX)
                df = df.withColumn(column, month_start(timestamp_col))
        if partition_cols:
            write_shards(df, target.path(name), *partition_cols)
        else:
            df.write.parquet(target.path(name))
