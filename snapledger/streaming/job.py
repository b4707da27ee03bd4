"""Shared lifecycle management and exactly-once sinks for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from snapledger.contract import Contract
from snapledger.functions.columns import all_of
from snapledger.operators.skew import lookup
from snapledger.session import get_broadcast_threshold
from snapledger.sources.folders import Folder
from snapledger.sources.ordered import ColumnStats
from snapledger.sources.scratch import scratch_scope
from snapledger.streaming.table import StreamTable

AS_STORED = "_as_stored"

# Minimum size of a single-column Spark row: 8 bytes for the null bitmap and 8 for the value.
_MIN_KEY_BYTES = 16


def read_parquet_stream(
    input_folder: Folder, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = input_folder.spark.readStream.schema(schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_folder.path)


def read_text_stream(input_folder: Folder) -> DataFrame:
    """Stream headerless text files under a folder as (file_name, arrived_at, line)."""
    reader = input_folder.spark.readStream.option("recursiveFileLookup", True)
    arrived_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return reader.text(input_folder.path).select(
        "_metadata.file_name",
        arrived_at.alias("arrived_at"),
        col("value").alias("line"),
    )


class StreamJob(ABC):
    """Base class for resumable jobs that store tables and checkpoints in a job folder (`site`)."""

    def __init__(self, job_folder: Folder, contract: Contract) -> None:
        self.site = job_folder
        self.contract = contract
        self._schemas: dict[str, StructType] = {}

    @abstractmethod
    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far. Requires at least one completed batch."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> list[StreamingQuery]:
        """Start or resume the job, passing `trigger_options` to `DataStreamWriter.trigger`."""
        return [
            sink.option("checkpointLocation", (self.site / "checkpoints" / name).path)
            .trigger(**(trigger_options or {"processingTime": "0 seconds"}))
            .start()
            for name, sink in self._sinks(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _appending(self, rows: DataFrame, name: str) -> DataStreamWriter:
        self._schemas[name] = rows.schema
        return rows.writeStream.format("parquet").option(
            "path", (self.site / name).path
        )

    def appended(self, name: str) -> DataFrame:
        """Read the committed rows from one of the job's append-only sinks, such as `quarantine`."""
        path = (self.site / name).path
        return self.site.spark.read.load(path, "parquet", self._schemas.get(name))


def each_batch(
    rows: DataFrame, apply: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Create a sink that calls `apply` with each batch and a label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply(batch_df, f"batch-{batch_id:010d}")

    return rows.writeStream.foreachBatch(process_batch)


def create_upsert_writer(
    aggregated_df: DataFrame, table: StreamTable
) -> DataStreamWriter:
    """Create a sink that upserts the updated rows of a streaming aggregation into a table."""

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        if table.has_applied(label):
            # A replayed batch must still be evaluated to advance the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.merge(updates_df, label)

    return each_batch(aggregated_df, upsert_batch).outputMode("update")


@dataclass(frozen=True)
class IncrementalGroupUpdater:
    """Incrementally maintains a table whose rows depend on adjacent rows in the same group.

    Groups affected by a batch are recomputed from their existing and new rows, and only changed
    rows are written. A late row therefore also corrects its adjacent rows. The rest of the table is
    not rewritten, and for a small batch is not read either.

    Attributes:
        rebuild: recomputes a group's rows, carrying over `AS_STORED` from each source row.
        derived: the columns that `rebuild` may change on an existing row.
        unbounded: whether a group can grow too large for one task.
    """

    table: StreamTable
    group: Sequence[str]
    rebuild: Callable[[DataFrame], DataFrame]
    derived: Sequence[str]
    unbounded: bool = False

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply a batch to the table, evaluating the batch only once."""
        stats = None
        # Materialize only if a table lookup or hot key detection reads the batch before the rebuild.
        if self.unbounded or self.table.is_started():
            batch_df, stats = self.table.prepare(batch_df)
        self.apply_stored(batch_df, label, stats)

    def apply_stored(
        self, batch_df: DataFrame, label: str, stats: ColumnStats | None = None
    ) -> None:
        if self.table.has_applied(label):
            return
        input_df = batch_df.withColumn(AS_STORED, lit(None))
        derived_struct = struct(*self.derived)
        if self.table.is_started():
            candidates_df = self.table.read_near(batch_df, stats)
            columns = [*batch_df.columns, derived_struct.alias(AS_STORED)]
            broadcast_threshold = get_broadcast_threshold(batch_df.sparkSession)
            if (
                stats
                and stats.n_values * _MIN_KEY_BYTES > broadcast_threshold
                and not self.unbounded
            ):
                input_df = self._touched_groups(
                    candidates_df.select(*columns), input_df
                )
            else:
                join_fn = lookup if self.unbounded else DataFrame.join
                affected_keys_df = batch_df.select(*self.group).distinct()
                existing_df = join_fn(
                    candidates_df, affected_keys_df, list(self.group), "left_semi"
                )
                input_df = existing_df.select(*columns).unionByName(input_df)
        changed_df = self.rebuild(input_df).filter(
            ~derived_struct.eqNullSafe(col(AS_STORED))
        )
        self.table.merge(changed_df.drop(AS_STORED), label)

    def _touched_groups(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the new rows and the existing rows in the same groups.

        Used when there are too many group keys to broadcast, where a join would rescan the batch
        and add a shuffle. A window in the table's key order shares its shuffle and sort with the
        rebuild.
        """
        group_window = (
            Window.partitionBy(*self.group)
            .orderBy(*(key for key in self.table.keys if key not in self.group))
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        # As in an equi-join, a null key never matches an existing group.
        combined_df = existing_df.filter(
            all_of(map(isnotnull, self.group))
        ).unionByName(new_df)
        has_new_rows = bool_or(isnull(AS_STORED)).over(group_window)
        return (
            combined_df.withColumn("_touched", has_new_rows)
            .filter("_touched")
            .drop("_touched")
        )
