"""Folder operations for any file system that Spark can write to.

A folder is complete only once it contains a `_SUCCESS` marker. Output is never overwritten: partial
output from an interrupted job is moved to a hidden folder that readers ignore.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path or URI, such as `/data/results`, `hdfs://...` or `s3a://...`."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def partition(self, column: str, value: object) -> Folder:
        """Return the `column=value` partition folder, URL-encoding the value to be path-safe."""
        return self / f"{column}={quote(str(value), safe='')}"

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._location.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[Folder]:
        """Return the direct children whose names match a glob pattern."""
        return [self / name for name in self.names() if fnmatchcase(name, pattern)]

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def is_finished(self) -> bool:
        return self._file_system.exists((self / _SUCCESS_MARKER)._location)

    def mark_finished(self) -> None:
        self._file_system.createNewFile((self / _SUCCESS_MARKER)._location)

    def set_aside(self) -> None:
        """Rename the folder, if it exists, to a hidden sibling so that its path can be reused."""
        if self.exists():
            parent = Folder(self.spark, self._location.getParent().toString() or ".")
            backup = parent / f".{self.name}.unfinished-{uuid4().hex}"
            _log.warning(
                "%s was left unfinished and is kept as %s", self.path, backup.name
            )
            self.move_to(backup)

    def write_once(self, write_fn: Callable[[Folder], None]) -> None:
        """Write the folder and mark it complete, unless a previous attempt already completed it."""
        if not self.is_finished():
            self.set_aside()
            write_fn(self)
            self.mark_finished()


class ManagedFolder:
    """A new folder that its owner will create. These are the only folders the library deletes."""

    def __init__(self, folder: Folder) -> None:
        if folder.exists():
            raise FileExistsError(folder.path)
        self.folder = folder

    def discard(self) -> None:
        self.folder._file_system.delete(self.folder._location, True)


class TemporaryFolder(ManagedFolder):
    """A uniquely named subfolder that is deleted on application exit or by `discard`."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent / f"{prefix}-{uuid4().hex}")
        self.folder.create()
        self.folder._file_system.deleteOnExit(self.folder._location)

    def discard(self) -> None:
        super().discard()
        self.folder._file_system.cancelDeleteOnExit(self.folder._location)
