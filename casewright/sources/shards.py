"""Read and write tables stored as one folder per shard, e.g. per database server."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewright.sources.schemas import WORKSPACE


def write_shards(df: DataFrame, root: str, *shard_columns: str) -> None:
    """Write one folder per shard, rebalancing so that only large shards are split across tasks."""
    df.hint("rebalance", *shard_columns).write.partitionBy(*shard_columns).parquet(root)


def get_shard_folders(selection_df: DataFrame, shard_column: str) -> dict[str, str]:
    """Map each shard in ``selection_df`` to its partition folder name.

    Only one name per folder is collected to the driver, which holds them in its file index anyway.
    """
    utils_class = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    get_partition_path = getattr(
        selection_df.sparkSession._jvm, utils_class
    ).getPartitionPathString
    shards = (
        selection_df.select(_normalize_shard_name(shard_column)).distinct().collect()
    )
    return {shard: get_partition_path(shard_column, shard) for (shard,) in shards}


def _normalize_shard_name(shard_column: str) -> Column:
    """Cast to string and replace null with "", since partition paths can't distinguish the two."""
    return F.coalesce(F.col(shard_column).cast("string"), F.lit(""))


def scan_shards(
    root: str,
    schema: str,
    selection_df: DataFrame,
    shard_column: str,
    join_keys: Sequence[str] = (WORKSPACE,),
) -> DataFrame:
    """Read the rows that match ``selection_df`` on ``join_keys``, tagged with their source shard.

    ``selection_df`` must also contain ``shard_column``; shards it does not list are pruned.
    """
    shard_type = selection_df.schema[shard_column].dataType
    shard_name = _normalize_shard_name(shard_column)
    selected_shards = list(get_shard_folders(selection_df, shard_column))
    read_schema = StructType.fromDDL(schema)
    if shard_column not in read_schema.fieldNames():
        read_schema = read_schema.add(shard_column, shard_type)
    if not selected_shards:
        return selection_df.sparkSession.createDataFrame([], read_schema).limit(0)
    return (
        selection_df.sparkSession.read.schema(read_schema)
        .parquet(root)
        .filter(shard_name.isin(selected_shards))
        .withColumn(shard_column, shard_name.try_cast(shard_type))
        .join(selection_df.select(*join_keys), list(join_keys), "left_semi")
    )
