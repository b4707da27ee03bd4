"""An append-only log that deduplicates by ID, however often or late a row is redelivered."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from snapledger.sources.folders import Folder, ManagedFolder
from snapledger.sources.ordered import write_ordered

_SEGMENT_NAME = re.compile(
    r"(?P<last>[^.]+)\.ids_(?P<low>-?[0-9]+)_(?P<high>-?[0-9]+)"
    r"(?:\.(?P<n_batches>[0-9]+)_since_(?P<first>[^.]+))?"
)


class _Segment(NamedTuple):
    """Metadata for a log segment: its batch label range, batch count and ID range."""

    first: str
    last: str
    n_batches: int
    low: int
    high: int

    @classmethod
    def named(cls, match: re.Match) -> _Segment:
        numeric_fields = map(
            int, (match["n_batches"] or 1, match["low"], match["high"])
        )
        return cls(match["first"] or match["last"], match["last"], *numeric_fields)

    @classmethod
    def spanning(cls, segments: Sequence[_Segment]) -> _Segment:
        first_labels, last_labels, batch_counts, min_ids, max_ids = zip(*segments)
        return cls(
            min(first_labels),
            max(last_labels),
            sum(batch_counts),
            min(min_ids),
            max(max_ids),
        )

    @property
    def name(self) -> str:
        compaction_suffix = (
            f".{self.n_batches}_since_{self.first}" if self.n_batches > 1 else ""
        )
        return f"{self.last}.ids_{self.low}_{self.high}{compaction_suffix}"


class DeduplicatedLog:
    """A log stored as segment folders, each named after its batches and its integer ID range.

    Redeliveries are detected against the log itself, which avoids unbounded streaming state, and
    duplicates within a batch are dropped before the shuffle. A batch reads only the segments whose
    ID range overlaps its own, which are few when IDs are assigned sequentially. The log assumes a
    single writer, which lists the segments once and caches the result.

    Every `fold_after` segments with the same batch count are compacted into one, so both the
    segment count and write amplification grow logarithmically with the number of batches. A
    superseded segment is deleted at the next compaction if this run wrote it; those from earlier
    runs are left in place and ignored.
    """

    def __init__(self, folder: Folder, id_column: str, fold_after: int = 16) -> None:
        if fold_after < 2:
            raise ValueError("a fold takes at least two folders")
        self.folder = folder
        self._row_id = id_column
        self._fold_after = fold_after
        self._known: list[_Segment] | None = None
        self._written: dict[_Segment, ManagedFolder] = {}

    def append(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Append and return the rows whose IDs are not in any batch with a lower label.

        Labels must be increasing, except that the latest batch may be replayed.
        """
        id_column = self._row_id
        min_id, max_id = batch_df.agg(
            zeroifnull(F.min(id_column)), zeroifnull(F.max(id_column))
        ).first()
        # Invalidate the cache until the batch is written, so a failure forces a new listing.
        segments, self._known = self._known or self._segments(), None
        prior_segments = self._folded(
            [segment for segment in segments if segment.last < label], batch_df.schema
        )
        new_df = batch_df.dropDuplicates([id_column])
        if overlapping := [
            segment
            for segment in prior_segments
            if segment.low <= max_id and min_id <= segment.high
        ]:
            existing_df = self._rows(overlapping, batch_df.schema).filter(
                col(id_column).between(min_id, max_id)
            )
            new_df = new_df.join(existing_df, id_column, "left_anti").select(
                *batch_df.columns
            )
        new_segment = _Segment(label, label, 1, min_id, max_id)
        self._write(new_df, new_segment)
        self._known = [*prior_segments, new_segment]
        return self._rows([new_segment], batch_df.schema)

    def read(self) -> DataFrame:
        """Read all rows from committed batches."""
        return self.folder.spark.read.parquet(*self._paths(self._segments()))

    def _folded(self, segments: list[_Segment], schema: StructType) -> list[_Segment]:
        n = self._fold_after

        def needs_compaction() -> bool:
            return (
                len(segments) >= n and segments[-n].n_batches <= segments[-1].n_batches
            )

        if needs_compaction():
            for superseded in self._written.keys() - segments:
                self._written.pop(superseded).discard()
        while needs_compaction():
            compacted = _Segment.spanning(segments[-n:])
            self._write(self._rows(segments[-n:], schema), compacted)
            segments = [*segments[:-n], compacted]
        return segments

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        def write_segment(target: Folder) -> None:
            self._written[segment] = ManagedFolder(target)
            write_ordered(df, [self._row_id], target, globally=False)

        (self.folder / segment.name).write_once(write_segment)

    def _rows(self, segments: Sequence[_Segment], schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(*self._paths(segments))

    def _paths(self, segments: Sequence[_Segment]) -> list[str]:
        return [(self.folder / segment.name).path for segment in segments]

    def _segments(self) -> list[_Segment]:
        """List the committed segments not superseded by a committed compaction, oldest first."""
        all_segments = map(
            _Segment.named,
            filter(None, map(_SEGMENT_NAME.fullmatch, self.folder.names())),
        )
        active_segments: list[_Segment] = []
        for segment in sorted(
            all_segments, key=lambda s: (s.last, s.n_batches), reverse=True
        ):
            is_superseded = (
                bool(active_segments) and segment.last >= active_segments[0].first
            )
            if not is_superseded and (self.folder / segment.name).is_finished():
                active_segments.insert(0, segment)
        return active_segments
