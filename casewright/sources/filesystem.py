"""File and metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from contextlib import closing
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path's scheme is not ``file``."""
        uri = self._hadoop.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> Callable[[], object]:
        """Create a new directory that is deleted when the application exits.

        Returns a cleanup function that deletes it immediately.
        """
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))
        return lambda: self._hadoop.delete(self._path(path), True)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def change_extension(self, directory: str, old_ext: str, new_ext: str) -> None:
        """Rename a directory's files that end in ``old_ext`` to end in ``new_ext``."""
        for name in self.names_in(directory):
            if name.endswith(old_ext):
                paths = (
                    f"{directory}/{filename}"
                    for filename in (name, name.removesuffix(old_ext) + new_ext)
                )
                if not self._hadoop.rename(*map(self._path, paths)):
                    raise OSError(f"could not rename {directory}/{name}")

    def date_in_order(self, paths: Iterable[str]) -> None:
        """Set increasing modification times on the files, in the order given."""
        for mtime_ms, path in enumerate(paths, start=int(time.time() * 1000)):
            self._hadoop.setTimes(self._path(path), mtime_ms, -1)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def write_once(self, directory: str, write: Callable[[str], None]) -> str:
        """Return the path of a complete Spark output in ``directory``, calling ``write`` if needed.

        Partial output from an interrupted attempt is ignored; each retry uses a new subdirectory.
        """
        for attempt in count(1):
            path = f"{directory}/attempt-{attempt}"
            if not self.exists(path):
                write(path)
                return path
            if self.exists(f"{path}/_SUCCESS"):
                return path
