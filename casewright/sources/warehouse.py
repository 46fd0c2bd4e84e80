"""Versioned snapshots that let a job commit changes to multiple tables atomically.

Parquet supports neither updates nor transactions, so a *run* writes each table's new state to a
separate folder and publishes them all at once by creating a small manifest::

    <root>/runs/<run id>/<version>/<table>/attempt-<n>/    immutable data files
    <root>/arguments/<run id>.txt                          the arguments of a named run
    <root>/versions/<version>.json                         manifest listing each table's folders

Readers use the latest version. Nothing is overwritten or deleted, so earlier versions stay readable
and a run can be safely interrupted. Only one job or stream may write to a warehouse at a time.

Documents and files keep arriving in the source, so jobs never copy those tables. Instead, they save
cell-level changes to ``<table>_edits``, which are applied to the live rows at read time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casewright.primitives.edits import apply_edits, combine_edits
from casewright.sources.filesystem import FileSystem
from casewright.sources.scratch import new_scratch_path
from casewright.sources.tables import Source, Tables, open_tables

_RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_PARTITION_COLUMN = "partition_label"
_UNPARTITIONED = ""
_COMPACTED = ".compacted"

# A column that gives each row's partition, or a single label for all rows.
PartitionLabel = Column | str


def edits_of(name: str) -> str:
    """Return the name of the table that stores the cell edits for ``name``."""
    return f"{name}_edits"


class RunAlreadyPublished(RuntimeError):
    """Raised when the run id belongs to a run that has already been published."""


class ConcurrentRun(RuntimeError):
    """Raised when another run published first, making this run's base snapshot stale."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its folders (relative to the root), keyed by partition label."""

    schema: dict
    folders: dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables after a run. Tables that were never saved fall back to the source."""

    warehouse: Warehouse
    version: int
    run_id: str | None
    tables: dict[str, StoredTable]
    exports: dict[str, str]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self.unedited(name)
        return apply_edits(df, self[edits_of(name)]) if edits_of(name) in self else df

    def unedited(self, name: str) -> DataFrame:
        """Read a table without applying its cell edits."""
        if name in self:
            return self.warehouse.read(self.tables[name])
        return self.warehouse.source[name]

    def wrote(self, name: str) -> bool:
        """Return whether this snapshot's run wrote to the table rather than inheriting it."""
        folder_lists = self.tables[name].folders.values() if name in self else []
        return any(
            path.startswith(f"runs/{self.run_id}/")
            for paths in folder_lists
            for path in paths
        )

    def partition_labels(self, name: str) -> list[str]:
        """Return a table's sorted partition labels, or an empty list if it was never saved."""
        return sorted(self.tables[name].folders) if name in self else []

    def partitions(self, name: str, labels: Collection[str]) -> DataFrame:
        """Read the given partitions of a saved table without listing files in the others."""
        return self.warehouse.read(self.tables[name], labels)

    def export_path(self, name: str) -> str:
        """Return the path of an export's folder."""
        return f"{self.warehouse.root}/{self.exports[name]}"


class Warehouse:
    """Versioned tables stored under ``root``, layered over read-only ``source`` tables."""

    def __init__(self, spark: SparkSession, root: str, source: Tables | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.source = {} if source is None else source
        self.files = FileSystem(spark, self.root)

    @classmethod
    def trial(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Create a temporary warehouse in scratch storage for a dry run.

        It is deleted when the application ends.
        """
        return cls(
            spark, new_scratch_path(spark, "warehouse"), open_tables(spark, source)
        )

    def current(self) -> Snapshot:
        """Return the latest published snapshot."""

        def is_unpublished(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        limit = next(2**power for power in count() if is_unpublished(2**power))
        return self._load(
            bisect_left(range(limit), True, lo=limit // 2 + 1, key=is_unpublished) - 1
        )

    def published_by(self, run_id: str) -> Snapshot | None:
        """Return the snapshot a run published, or None if the run never started or finished."""
        for version in map(int, self.files.names_in(f"{self.root}/runs/{run_id}")):
            if self.files.exists(self.manifest_path(version)):
                snapshot = self._load(version)
                if snapshot.run_id == run_id:
                    return snapshot
        return None

    def begin(self, run_id: str | None = None, **arguments: object) -> Run:
        """Start a new run, or resume the interrupted run with this id.

        A resumed run reuses the tables it already wrote, so ``arguments`` must match the original
        ones. DataFrame arguments are compared by schema only, so a job should save its scope first
        and derive all other tables from the saved copy.
        """
        if run_id is None:
            return Run(self.current(), uuid4().hex)
        if not _RUN_ID.fullmatch(run_id):
            raise ValueError(
                f"a run id holds only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        if self.published_by(run_id):
            raise RunAlreadyPublished(
                f"run {run_id!r} is already published in {self.root}"
            )
        args_path = f"{self.root}/arguments/{run_id}.txt"
        if self.files.exists(args_path):
            if (saved_args := self.files.read_text(args_path)) != repr(arguments):
                raise ValueError(
                    f"run {run_id!r} began with other arguments: {saved_args}"
                )
        elif arguments:
            self.files.create_text(args_path, repr(arguments))
        return Run(self.current(), run_id)

    def publish(
        self, tables: Mapping[str, DataFrame], run_id: str | None = None
    ) -> Snapshot:
        """Replace several tables atomically, resuming ``run_id`` if it was interrupted."""
        run = self.begin(run_id)
        run.save_all(tables)
        return run.publish()

    def read(
        self, table: StoredTable, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Read a stored table, optionally limited to the partitions in ``labels``."""
        schema = StructType.fromJson(table.schema)
        paths = [
            f"{self.root}/{folder}"
            for label, folders in table.folders.items()
            if labels is None or label in labels
            for folder in folders
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def manifest_path(self, version: int) -> str:
        """Return a version's manifest path. The version is published once this file exists."""
        return f"{self.root}/versions/{version:012d}.json"

    def _load(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, None, {}, {})
        manifest = json.loads(self.files.read_text(self.manifest_path(version)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, manifest["run_id"], tables, manifest["exports"])


class Run:
    """Staged changes to the ``base`` snapshot, visible to readers only after :meth:`publish`.

    A run can write each table only once. The save, append and replace methods return the rows read
    back from storage, so downstream steps can reuse them without recomputation.
    """

    def __init__(self, base: Snapshot, run_id: str):
        self.base = base
        self.run_id = run_id
        self.version = base.version + 1
        self._warehouse = base.warehouse
        self._folder = f"{base.warehouse.root}/runs/{run_id}/{self.version}"
        self._tables: dict[str, StoredTable] = {}
        self._exports: dict[str, str] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an entire table."""
        self._tables[name] = self._write_partitions(name, df, _UNPARTITIONED)
        return self._warehouse.read(self._tables[name])

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables using concurrent Spark jobs."""
        steps = [partial(self.save, name, df) for name, df in tables.items()]
        return dict(zip(tables, self.side_by_side(*steps)))

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results in order."""
        spark = self._warehouse.spark
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(step)) for step in steps
            ]
        return [future.result() for future in futures]

    def edit(self, name: str, edits_df: DataFrame) -> None:
        """Save cell-level edits (see ``build_cell_edits``) without rewriting the table."""
        if edits_of(name) in self.base:
            edits_df = combine_edits(
                self.base.unedited(name), self.base[edits_of(name)], edits_df
            )
        self.save(edits_of(name), edits_df)

    def save_split(
        self, df: DataFrame, table_name: Column, names: Collection[str]
    ) -> DataFrame:
        """Replace the tables in ``names`` in one pass, routing each row by ``table_name``."""
        written = self._write_partitions("-".join(names), df, table_name)
        for name in names:
            folders = {_UNPARTITIONED: written.folders.get(name, [])}
            self._tables[name] = StoredTable(written.schema, folders)
        return self._warehouse.read(written)

    def append(self, name: str, df: DataFrame, label: PartitionLabel) -> DataFrame:
        """Append rows to a partitioned table."""
        written = self._write_partitions(name, df, label)
        folders = self._folders_before(name)
        for partition, new_folders in written.folders.items():
            folders[partition] = folders.get(partition, []) + new_folders
        self._tables[name] = StoredTable(written.schema, folders)
        return self._warehouse.read(written)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        label: PartitionLabel,
        dropping: Collection[str] = (),
    ) -> DataFrame:
        """Replace the partitions present in ``df`` and drop any others listed in ``dropping``."""
        written = self._write_partitions(name, df, label)
        existing = self._folders_before(name)
        retained = {
            partition: existing[partition]
            for partition in existing
            if partition not in dropping
        }
        self._tables[name] = StoredTable(written.schema, retained | written.folders)
        return self._warehouse.read(written)

    def compact(self, name: str, max_folders: int) -> None:
        """Compact each partition's appended folders into one if there are more than ``max_folders``.

        Compacted folders are never compacted again, so each row is rewritten at most once.
        """
        table = self._tables[name]
        for label, folders in table.folders.items():
            uncompacted = [
                folder for folder in folders if f"/{name}{_COMPACTED}/" not in folder
            ]
            if len(uncompacted) > max_folders:
                df = self._warehouse.read(
                    StoredTable(table.schema, {label: uncompacted})
                )
                write_fn = df.hint("rebalance").write.parquet
                compacted = self._write_once(f"{name}{_COMPACTED}/{label}", write_fn)
                table.folders[label] = [
                    path for path in folders if path not in uncompacted
                ] + [compacted]

    def export(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Add non-table files to the run. ``write_fn`` is called with the output path to create."""
        self._exports[name] = self._write_once(name, write_fn)

    def publish(self) -> Snapshot:
        """Atomically commit everything this run wrote and return the new snapshot."""
        stale_edits = set(map(edits_of, self._tables))
        inherited = {
            name: table
            for name, table in self.base.tables.items()
            if name not in stale_edits
        }
        tables = {**inherited, **self._tables}
        exports = {**self.base.exports, **self._exports}
        manifest = {
            "run_id": self.run_id,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "exports": exports,
        }
        # Runs are looked up by folder, so create it even if this run wrote nothing.
        self._warehouse.files.make_folder(self._folder)
        path = self._warehouse.manifest_path(self.version)
        try:
            self._warehouse.files.create_text(path, json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentRun(
                f"version {self.version} is taken; run again"
            ) from error
        return Snapshot(self._warehouse, self.version, self.run_id, tables, exports)

    def _write_once(self, name: str, write_fn: Callable[[str], None]) -> str:
        if name in self._tables or name in self._exports:
            raise ValueError(f"run {self.run_id!r} has already written {name!r}")
        path = self._warehouse.files.write_once(f"{self._folder}/{name}", write_fn)
        return path.removeprefix(f"{self._warehouse.root}/")

    def _folders_before(self, name: str) -> dict[str, list[str]]:
        return dict(self.base.tables[name].folders) if name in self.base else {}

    def _write_partitions(
        self, name: str, df: DataFrame, label: PartitionLabel
    ) -> StoredTable:
        if isinstance(label, str):
            folder = self._write_once(name, df.write.parquet)
            return StoredTable(df.schema.jsonValue(), {label: [folder]})
        labelled_df = df.withColumn(_PARTITION_COLUMN, label.cast("string"))
        folder = self._write_once(
            name, labelled_df.write.partitionBy(_PARTITION_COLUMN).parquet
        )
        prefix = f"{_PARTITION_COLUMN}="
        folders = {
            subfolder.removeprefix(prefix): [f"{folder}/{subfolder}"]
            for subfolder in self._warehouse.files.names_in(
                f"{self._warehouse.root}/{folder}"
            )
            if subfolder.startswith(prefix)
        }
        return StoredTable(df.schema.jsonValue(), folders)
