"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from casewright.sources.filesystem import FileSystem


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewright-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A new folder under ``<spark.checkpoint.dir>/casewright/<application id>``.

    It is removed when the application ends, or sooner by ``remove``.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        app_id = spark.sparkContext.applicationId
        checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
        self.path = f"{checkpoint_dir}/casewright/{app_id}/{purpose}-{uuid4().hex}"
        self.remove = FileSystem(spark, self.path).make_temporary_folder(self.path)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application ends."""
    return f"{ScratchFolder(spark, purpose).path}/{purpose}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to scratch storage, kept until the application ends, and read them back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
