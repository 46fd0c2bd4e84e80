"""Input table sources, backed by a folder of Parquet tables or a Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewright.functions.columns import Ids, filter_by_ids
from casewright.settings import MONTH_PARTITION_SUFFIX
from casewright.sources.schemas import SCHEMAS, WORKSPACE


class Tables(Protocol):
    """Interface for looking up a DataFrame by table name."""

    def __getitem__(self, name: str) -> DataFrame: ...


class FolderTables:
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files.

    Pass ``schemas`` to declare columns beyond the standard ones, such as custom Bates fields.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] = SCHEMAS
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schemas = {**SCHEMAS, **schemas}

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))


class CatalogTables:
    """Tables in one namespace of a Spark catalog, such as a metastore or a JDBC catalog."""

    def __init__(
        self, spark: SparkSession, namespace: str, schemas: Mapping[str, str] = SCHEMAS
    ):
        self.spark = spark
        self.namespace = namespace
        self.schemas = {**SCHEMAS, **schemas}

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(self.schemas[name])
        df = self.spark.table(f"{self.namespace}.{name}")
        partition_columns = {
            field.name + MONTH_PARTITION_SUFFIX for field in schema
        } & set(df.columns)
        typed_columns = [F.col(field.name).cast(field.dataType) for field in schema]
        return df.select(*typed_columns, *sorted(partition_columns))


class WorkspaceTables:
    """A table source filtered to the given workspaces, with the filter pushed down to the scans."""

    def __init__(self, tables: Tables, workspace_ids: Collection[int]):
        self.tables = tables
        self.workspace_ids = list(workspace_ids)

    def __getitem__(self, name: str) -> DataFrame:
        df = self.tables[name]
        # Don't filter catalog_objects: its clients, matters and codes belong to no workspace.
        is_shared = WORKSPACE not in df.columns or name == "catalog_objects"
        return df if is_shared else filter_by_ids(df, WORKSPACE, self.workspace_ids)


Source = str | PathLike | Tables


def open_tables(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> Tables:
    """Open a folder path or an existing ``Tables``, such as a warehouse's current snapshot.

    If ``workspace_ids`` is given, only rows from those workspaces are read.
    """
    tables = (
        FolderTables(spark, source) if isinstance(source, str | PathLike) else source
    )
    return tables if workspace_ids is None else WorkspaceTables(tables, workspace_ids)
