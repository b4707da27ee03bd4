"""A keyed table for long-running streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapledger.sources.folders import Folder, ManagedFolder
from snapledger.sources.keyed_table import EDITS, FULL, KeyedTable
from snapledger.sources.ordered import (
    ColumnStats,
    materialize_with_stats,
    near_values,
    write_ordered,
)


class StreamTable(KeyedTable):
    """A keyed table with per-batch key lookups and automatic cleanup of superseded commits.

    Each time commits are superseded, it deletes the previously superseded set, but only those this
    instance wrote. Commits from earlier runs are left to a retention policy; see `superseded`.

    Args:
        lookup_by: the leading key column or struct field, if batches perform lookups. When set,
            the table is stored sorted by key.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        lookup_by: str | None = None,
        compact_after: int = 16,
    ) -> None:
        super().__init__(folder, keys, compact_after)
        self._lookup_by = lookup_by
        self._written: dict[str, ManagedFolder] = {}
        self._retiring: set[str] = set()

    def prepare(self, batch_df: DataFrame) -> tuple[DataFrame, ColumnStats]:
        """Materialize a batch to a scratch table and collect its `lookup_by` column statistics."""
        return materialize_with_stats(batch_df, self._lookup_by)

    def read_near(
        self, batch_df: DataFrame, stats: ColumnStats | None = None
    ) -> DataFrame:
        """Read a superset of the rows whose `lookup_by` value appears in the batch."""
        return self.read(near_values(batch_df, self._lookup_by, stats))

    def _write(self, rows: DataFrame, kind: str, target: Folder) -> None:
        managed_folder = ManagedFolder(target)
        if self._lookup_by:
            write_ordered(rows, self.keys, target, globally=kind == FULL)
        else:
            super()._write(rows, kind, target)
        self._written[target.name] = managed_folder

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        super()._commit(rows, kind, label)
        if kind != EDITS:
            while self._retiring:
                self._written.pop(self._retiring.pop()).discard()
            self._retiring = self._written.keys() & {
                folder.name for folder in self.superseded()
            }
