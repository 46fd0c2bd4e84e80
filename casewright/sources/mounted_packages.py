"""Read and write package files on a filesystem that is mounted on every node.

Most packages consist of a few tiny files, so per-file overhead dominates export time. Without its
native library, Hadoop spawns a process for each file it creates or lists on a mounted filesystem.
To avoid that, Spark only distributes the rows and paths, and the tasks do the I/O with Arrow.

Task functions are nested so they are pickled by value and executors don't need this Python package.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from tempfile import TemporaryDirectory
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewright.sources.schemas import WORKSPACE
from casewright.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Spark reads this value in a partition folder name as null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROWS_PER_BATCH = 1024


def write_item(root: str, name: str, df: DataFrame) -> None:
    """Write one Parquet file per workspace for each partition of ``df``.

    Each file is written atomically, and a retried task overwrites its previous attempt's files.
    """
    write_id = uuid4().hex

    def split_by_workspace(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[WORKSPACE])
            ends = runs.run_ends.to_pylist()
            for workspace, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                label = _NULL_PARTITION if workspace is None else workspace
                yield f"{root}/workspace={label}/item={name}", batch.slice(
                    start, end - start
                )

    def write_partition(batches: Batches) -> Batches:
        file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.parquet"
        with TemporaryDirectory(prefix="_drafts-", dir=root) as staging_dir:
            staging_path = f"{staging_dir}/{file_name}"
            for folder, group in groupby(split_by_workspace(batches), itemgetter(0)):
                _, first_batch = next(group)
                with (
                    pa.OSFile(staging_path, "wb") as file,
                    pq.ParquetWriter(
                        file, first_batch.schema, write_page_checksum=True
                    ) as writer,
                ):
                    writer.write_batch(first_batch)
                    for _, batch in group:
                        writer.write_batch(batch)
                os.makedirs(folder, exist_ok=True)
                os.replace(staging_path, f"{folder}/{file_name}")
        return iter(())

    os.makedirs(root, exist_ok=True)
    df.sortWithinPartitions(WORKSPACE).mapInArrow(
        write_partition, "nothing int"
    ).collect()


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``workspace``, ``item`` and ``path`` of every file, in parallel across packages."""

    def list_partition_values(folder: str, prefix: str) -> list[str]:
        return [
            name.removeprefix(prefix)
            for name in os.listdir(folder)
            if name.startswith(prefix)
        ]

    def list_packages(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch(
                {
                    "workspace": pa.array(
                        list_partition_values(root, "workspace="), pa.string()
                    )
                }
            )

    def scan_package(workspace: str) -> Iterator[dict[str, str]]:
        package_dir = f"{root}/workspace={workspace}"
        for item in list_partition_values(package_dir, "item="):
            for file in os.scandir(f"{package_dir}/item={item}"):
                if not file.name.startswith((".", "_")):
                    yield {"workspace": workspace, "item": item, "path": file.path}

    def list_files(batches: Batches) -> Batches:
        for batch in batches:
            if files := [
                file
                for ws in batch["workspace"].to_pylist()
                for file in scan_package(ws)
            ]:
                yield pa.RecordBatch.from_pylist(files)

    return materialize(
        spark.range(1, numPartitions=1)
        .mapInArrow(list_packages, "workspace string")
        .repartition(spark.sparkContext.defaultParallelism, "workspace")
        .mapInArrow(list_files, "workspace string, item string, path string")
        .withColumn("workspace", F.col("workspace").try_cast("long")),
        "package-files",
    )


def _read_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read the listed files, tagging each row with its file's ``workspace``."""
    columns = schema.names

    def read_partition(batches: Batches) -> Batches:
        for file_batch in batches:
            for workspace, path in zip(
                file_batch["workspace"], file_batch["path"].to_pylist()
            ):
                with pa.OSFile(path) as file:
                    reader = pq.ParquetFile(file, page_checksum_verification=True)
                    for batch in reader.iter_batches(
                        _ROWS_PER_BATCH, use_threads=False
                    ):
                        workspace_ids = pa.repeat(workspace, len(batch))
                        yield batch.select(columns).append_column(
                            "workspace", workspace_ids
                        )

    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        read_partition, schema.toNullable().add("workspace", "long")
    )


def read_items(
    spark: SparkSession, root: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Read the given items from all packages, including the ``workspace`` partition column."""
    files_df = _list_files(spark, root)
    return {
        name: _read_files(files_df.filter(F.col("item") == name), schema)
        for name, schema in schemas.items()
    }
