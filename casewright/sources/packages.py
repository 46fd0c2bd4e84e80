"""Write and verify packages: self-contained export folders, one per workspace.

::

    <root>/workspace=<id>/item=<name>/      Parquet files; none if the item is empty
    <root>/workspace=<id>/item=manifest/    row counts per item; written last to mark completion

Each item is a single Spark write covering all workspaces, with large workspaces split across tasks.
On a mounted filesystem the tasks do their own file I/O; other storage uses Spark's writer and
reader. In both cases, verification shares one file listing across all items.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casewright.sources import mounted_packages
from casewright.sources.filesystem import FileSystem
from casewright.sources.schemas import WORKSPACE
from casewright.sources.scratch import materialize

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "workspace_id long, item_name string, row_count long, distinct_count long"
)

_ITEM_KEY = [WORKSPACE, "item_name"]
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class PackageVerificationError(RuntimeError):
    """Raised when the rows read back from a package do not match the source."""


def _write_item(root: str, name: str, rows: DataFrame) -> None:
    spark = rows.sparkSession
    fs = FileSystem(spark, root)
    # All items share the root, so only write _SUCCESS with the last item, the manifest.
    is_manifest = name == MANIFEST
    if is_manifest:
        # Rebalancing is size-based and would assign thousands of these tiny files to one task.
        repartitioned_df = rows.repartition(
            spark.sparkContext.defaultParallelism, WORKSPACE
        )
    else:
        repartitioned_df = rows.hint("rebalance", WORKSPACE)
    if mounted_root := fs.mounted_path(root):
        mounted_packages.write_item(mounted_root, name, repartitioned_df)
        if is_manifest:
            fs.create_text(f"{root}/_SUCCESS", "")
        return
    (
        repartitioned_df.withColumns(
            {"workspace": F.col(WORKSPACE), "item": F.lit(name)}
        )
        .write.mode("append")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", is_manifest)
        .partitionBy("workspace", "item")
        .parquet(root)
    )


def _read_items(
    spark: SparkSession, root: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Read the given items from all packages, including the ``workspace`` partition column."""
    if mounted_root := FileSystem(spark, root).mounted_path(root):
        return mounted_packages.read_items(spark, mounted_root, schemas)

    # Each read lists every package, so items share a cached read unless their schemas conflict.
    @cache
    def read_packages(*fields: StructField) -> DataFrame:
        read_schema = (
            StructType([*fields]).add("workspace", "long").add("item", "string")
        )
        return spark.read.schema(read_schema).parquet(root)

    def merge_fields(item_schema: StructType) -> Iterable[StructField]:
        all_fields = [
            field
            for schema in [*schemas.values(), item_schema]
            for field in schema.toNullable()
        ]
        return {field.name.lower(): field for field in all_fields}.values()

    return {
        name: read_packages(*merge_fields(schema))
        .filter(F.col("item") == name)
        .select(*schema.names, "workspace")
        for name, schema in schemas.items()
    }


def _hash_source_and_package_rows(
    name: str, rows: DataFrame, package_df: DataFrame
) -> DataFrame:
    """Hash each source and package row of an item. Null and empty values hash differently."""
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*rows.columns), _TIMESTAMP_OPTIONS), 256)
    )
    return (
        rows.select(WORKSPACE, F.lit(name), digest, F.lit(False))
        .union(package_df.select("workspace", F.lit(name), digest, F.lit(True)))
        .toDF(*_ITEM_KEY, "digest", "packed")
    )


def compare_packages(root: str, items: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows read back and the missing or extra rows (``faults``) per workspace and item."""
    found = F.col("found")
    expected = F.col("expected")
    spark = next(iter(items.values())).sparkSession
    package_dfs = _read_items(
        spark, root, {name: df.schema for name, df in items.items()}
    )
    return (
        reduce(
            DataFrame.union,
            [
                _hash_source_and_package_rows(name, items[name], package_dfs[name])
                for name in items
            ],
        )
        .groupBy(*_ITEM_KEY, "digest")
        .agg(
            F.count_if("packed").alias("found"),
            F.count_if(~F.col("packed")).alias("expected"),
        )
        .groupBy(*_ITEM_KEY)
        .agg(
            F.sum(found).alias("row_count"),
            F.count_if(found > 0).alias("distinct_count"),
            F.sum(F.abs(found - expected)).alias("faults"),
        )
    )


def write_packages(
    workspaces: DataFrame, items: Mapping[str, DataFrame], root: str
) -> None:
    """Write the items to a new folder, then add the manifests once read-back verification passes."""
    for name, df in items.items():
        _write_item(root, name, df)
    comparison_df = materialize(compare_packages(root, items), "compared")
    if mismatch := comparison_df.filter("faults > 0").first():
        path = f"{root}/workspace={mismatch[WORKSPACE]}/item={mismatch.item_name}"
        raise PackageVerificationError(
            f"{mismatch.faults} rows are missing or in excess in {path}"
        )
    item_keys_df = workspaces.select(
        WORKSPACE, F.explode(F.lit(list(items))).alias("item_name")
    )
    manifest_df = item_keys_df.join(comparison_df.drop("faults"), _ITEM_KEY, "left")
    _write_item(root, MANIFEST, manifest_df.fillna(0, ["row_count", "distinct_count"]))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifests of completed packages, adding each package's path as ``package``."""
    schema = StructType.fromDDL(MANIFEST_SCHEMA)
    package_path = F.concat(F.lit(f"{root}/workspace="), "workspace").alias("package")
    return _read_items(spark, root, {MANIFEST: schema})[MANIFEST].select(
        *schema.names, package_path
    )
