"""Streaming file sources that use a table's declared schema."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewright.sources.filesystem import FileSystem
from casewright.sources.tables import FolderTables, Tables

_MIN_ROWS_PER_TASK = 20_000


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read a folder's existing and newly arriving Parquet files as a stream."""
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def replay_table(
    tables: Tables, name: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a new stream.

    Batches consist of whole files. A table folder with enough files is read in place. Any other
    table is first split into files under ``staging_dir``, which are reused after a restart.
    """
    table_df = tables[name]
    spark, files = table_df.sparkSession, table_df.inputFiles()

    def write_staging_files(path: str) -> None:
        rows_per_batch = table_df.count() / num_batches
        num_tasks = min(
            rows_per_batch // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(rows_per_batch / max(num_tasks, 1))
        table_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)

    if isinstance(tables, FolderTables) and len(files) >= max(num_batches, 2):
        folder = tables.path(name)
    else:
        staging_fs = FileSystem(spark, staging_dir)
        folder = staging_fs.write_once(f"{staging_dir}/{name}", write_staging_files)
        files = [
            file for file in staging_fs.names_in(folder) if file.endswith(".parquet")
        ]
        # Spark reads the oldest files first. Preserve storage order so that each batch of a log
        # table spans only a few months.
        staging_fs.date_in_order(f"{folder}/{file}" for file in files)
    return read_folder_stream(
        spark, folder, table_df.schema, math.ceil(len(files) / num_batches)
    )
