"""A Parquet table that supports atomic, idempotent merges by key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from snapledger.sources.files import write_parquet
from snapledger.sources.folders import Folder

FULL, FOLDED, EDITS = "full", "folded", "edits"

_COMMIT_NAME = re.compile(
    r"(?P<number>[0-9]{10})\.(?P<kind>full|folded|edits)\.(?P<label>.+)"
)
_NUMBER, _REMOVED = "_commit", "_removed"
_COMPACTION_EDIT_RATIO = 0.1


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: Folder


class KeyedTable:
    """A merge-on-read table stored as numbered, immutable folders: a full snapshot, then deltas.

    A merge writes only the changed rows and becomes visible once its folder is marked complete.
    Accumulated deltas are compacted into a single delta, or into a new snapshot once they reach
    10% of the snapshot's row count.
    Every commit has a label, such as a batch number or an extract date. Each label is applied at
    most once, so restarting a job is idempotent.
    Only one writer is allowed at a time, and key columns must not be null.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], compact_after: int = 16
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self._compact_after = compact_after
        self._schema: StructType | None = None

    def is_started(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._needed_commits())

    def has_applied(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        matches = filter(None, map(_COMMIT_NAME.fullmatch, self.folder.names()))
        names = [
            match.string for match in matches if match["label"] == quote(label, safe="")
        ]
        return any((self.folder / name).is_finished() for name in names)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally filtering on the key columns.

        Later commits do not affect the returned DataFrame.
        """
        key_filter = lit(True) if key_filter is None else key_filter
        commits = self._needed_commits()
        if not commits:
            raise FileNotFoundError(f"no finished commit under {self.folder.path}")
        base_path, *delta_paths = (commit.folder.path for commit in commits)
        spark = self.folder.spark
        self._schema = self._schema or spark.read.parquet(base_path).schema
        rows = spark.read.schema(self._schema).parquet(base_path).filter(key_filter)
        if not delta_paths:
            return rows
        deltas = self._read_edits(delta_paths).filter(key_filter)
        unchanged_rows = rows.join(deltas.select(*self.keys), self.keys, "left_anti")
        if len(delta_paths) > 1:
            deltas = self._newest_per_key(deltas)
        return (
            deltas.filter(~col(_REMOVED))
            .select(*rows.columns)
            .unionByName(unchanged_rows)
        )

    def replace(self, rows: DataFrame, label: str) -> None:
        """Replace the table's entire contents with `rows`."""
        if not self.has_applied(label):
            self._commit(rows, FULL, label)
            self._schema = rows.schema

    def merge(
        self, rows: DataFrame, label: str, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and delete the keys in `removed`. Keys must be unique across both."""
        if self.has_applied(label):
            return
        n_commits = len(self._needed_commits())
        if n_commits == 0:
            self.replace(rows, label)
            return
        delta = rows.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(_REMOVED))
            delta = delta.unionByName(tombstones, allowMissingColumns=True)
        self._commit(delta, EDITS, label)
        if n_commits >= self._compact_after:
            self._compact(label)

    def superseded(self) -> list[Folder]:
        """Return the folders superseded by a newer commit, which a retention policy may delete.

        Deleting a folder also loses its label, so retain those whose jobs might be rerun.
        """
        active = {commit.folder.name for commit in self._needed_commits()}
        names = set(filter(_COMMIT_NAME.fullmatch, self.folder.names())) - active
        return [
            self.folder / name
            for name in sorted(names)
            if name < max(active, default="")
        ]

    def _compact(self, label: str) -> None:
        snapshot = self.read()
        base_path, *delta_paths = (
            commit.folder.path for commit in self._needed_commits()
        )
        deltas = self._read_edits(delta_paths)
        n_base_rows = self.folder.spark.read.parquet(base_path).count()
        if deltas.count() < _COMPACTION_EDIT_RATIO * n_base_rows:
            self._commit(self._newest_per_key(deltas), FOLDED, label)
        else:
            self._commit(snapshot, FULL, label)

    def _read_edits(self, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema)).add(_NUMBER, "long").add(_REMOVED, "boolean")
        )
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _newest_per_key(self, deltas: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._schema.names, _REMOVED), _NUMBER).alias(
            "_newest"
        )
        return deltas.groupBy(*self.keys).agg(latest_row).select("_newest.*")

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        commit_number = (
            max((commit.number for commit in self._needed_commits()), default=0) + 1
        )
        if kind != FULL:
            rows = rows.withColumn(_NUMBER, lit(commit_number).cast("long"))
        target = self.folder / f"{commit_number:010d}.{kind}.{quote(label, safe='')}"
        target.write_once(lambda folder: self._write(rows, kind, folder))

    def _write(self, rows: DataFrame, kind: str, target: Folder) -> None:
        write_parquet(rows, target)

    def _needed_commits(self) -> list[_Commit]:
        """Return the completed commits needed to read the table, oldest first.

        These are the latest full snapshot, its latest compacted delta if any, and all later deltas.
        """
        commits: list[_Commit] = []
        for match in filter(
            None, map(_COMMIT_NAME.fullmatch, reversed(self.folder.names()))
        ):
            folder = self.folder / match.string
            is_superseded = (
                bool(commits) and commits[0].kind == FOLDED and match["kind"] != FULL
            )
            if not is_superseded and folder.is_finished():
                commits.insert(0, _Commit(int(match["number"]), match["kind"], folder))
                if match["kind"] == FULL:
                    break
        return commits
