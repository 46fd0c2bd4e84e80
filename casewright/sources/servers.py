"""Workspace tables sharded by database server, matching the platform's storage layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casewright.operators.directory import app_workspaces
from casewright.sources.filesystem import FileSystem
from casewright.sources.schemas import SCHEMAS, WORKSPACE
from casewright.sources.shards import scan_shards, get_shard_folders, write_shards
from casewright.sources.tables import Tables

SERVER = "db_location"
UNKNOWN_SERVER = "unknown"

WORKSPACE_TABLES = (
    "case_artifacts",
    "case_documents",
    "case_files",
    "production_files",
    "term_links",
    "audit_records",
)


def get_workspace_servers(
    directory_df: DataFrame, apps: Sequence[str] | None = None
) -> DataFrame:
    """Return each workspace's server, optionally only for workspaces with any of ``apps``."""
    workspaces_df = directory_df if apps is None else app_workspaces(directory_df, apps)
    return workspaces_df.select(WORKSPACE, SERVER).fillna(UNKNOWN_SERVER, [SERVER])


def find_missing_folders(root: str, name: str, servers_df: DataFrame) -> dict[str, str]:
    """Map each server in ``servers_df`` whose table shard is missing to its expected folder name."""
    existing = set(FileSystem(servers_df.sparkSession, root).names_in(f"{root}/{name}"))
    folders = get_shard_folders(servers_df, SERVER)
    return {
        server: folder for server, folder in folders.items() if folder not in existing
    }


class ServerTables:
    """The ``WORKSPACE_TABLES`` from ``<root>/<table>/db_location=<server>``, the rest ``central``.

    The workspaces of the central directory are read. With ``apps`` only those that have one are,
    which is all that billing needs, and a server without any is not touched. A server whose folder
    is missing is an error, so that it is never billed as if it had no usage.
    """

    def __init__(self, central: Tables, root: str, apps: Sequence[str] | None = None):
        self.central = central
        self.root = str(root)
        self.apps = apps

    def __getitem__(self, name: str) -> DataFrame:
        if name not in WORKSPACE_TABLES:
            return self.central[name]
        servers_df = get_workspace_servers(
            self.central["workspace_directory"], self.apps
        )
        table_path = f"{self.root}/{name}"
        if missing := sorted(
            find_missing_folders(self.root, name, servers_df).values()
        ):
            raise ValueError(f"{table_path} lacks {', '.join(missing)}")
        return scan_shards(table_path, SCHEMAS[name], servers_df, SERVER).drop(SERVER)


def write_by_server(
    tables: Tables, root: str, names: Sequence[str] = WORKSPACE_TABLES
) -> None:
    """Write unsharded tables partitioned by server, in the layout :class:`ServerTables` reads."""
    servers_df = get_workspace_servers(tables["workspace_directory"])
    fs = FileSystem(servers_df.sparkSession, root)
    folders = get_shard_folders(servers_df, SERVER).values()
    for name in names:
        joined_df = (
            tables[name]
            .join(servers_df, WORKSPACE, "left")
            .fillna(UNKNOWN_SERVER, [SERVER])
        )
        write_shards(joined_df, f"{root}/{name}", SERVER)
        for folder in folders:
            fs.make_folder(f"{root}/{name}/{folder}")
