"""Jobs that consume an at-least-once CDC stream of insert, update and delete records."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from snapledger.contract import Contract
from snapledger.operators.change_records import (
    CHANGE_ORDER,
    is_usable,
    filter_usable_changes,
    with_version_ends,
)
from snapledger.operators.dedup import last_per_key
from snapledger.operators.history import is_deleted
from snapledger.sources.folders import Folder
from snapledger.streaming.job import (
    IncrementalGroupUpdater,
    StreamJob,
    each_batch,
    create_upsert_writer,
)
from snapledger.streaming.once_log import DeduplicatedLog
from snapledger.streaming.table import StreamTable


class _RecordJob(StreamJob):
    """Base class that routes unusable records to `quarantine`; subclasses process the rest."""

    @abstractmethod
    def _main_sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the job's main output table."""

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        unusable_df = stream_df.filter(~is_usable(self.contract))
        return {
            "records": self._main_sink(stream_df),
            "quarantine": self._appending(unusable_df, "quarantine"),
        }


class ChangeLogJob(_RecordJob):
    """Logs each usable record exactly once, no matter how late its duplicates arrive."""

    def __init__(self, job_folder: Folder, contract: Contract) -> None:
        super().__init__(job_folder, contract)
        self._log = DeduplicatedLog(job_folder / "log", "change_id")

    def _main_sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return each_batch(stream_df.filter(is_usable(self.contract)), self._log.append)

    def result(self) -> DataFrame:
        return self._log.read()


class CurrentTableJob(_RecordJob):
    """Maintains the latest record for each key, by effective time.

    The latest records are held in Spark's state store, so a batch's cost depends only on the keys
    it affects. Deletes stay in the state as tombstones, so an older record cannot restore a key.
    """

    def __init__(self, job_folder: Folder, contract: Contract) -> None:
        super().__init__(job_folder, contract)
        self._table = StreamTable(job_folder / "current", contract.keys)

    def _main_sink(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_df = last_per_key(
            filter_usable_changes(stream_df, self.contract),
            self.contract.keys,
            CHANGE_ORDER,
        )
        return create_upsert_writer(latest_df, self._table)

    def result(self) -> DataFrame:
        return self._table.read().filter(~is_deleted()).drop("op")


class HistoryJob(_RecordJob):
    """Maintains an SCD Type 2 history, splitting validity intervals for backdated records.

    Records that repeat the previous one are also stored, with a null `valid_to`, because a
    late-arriving record that falls between the two turns the repeat into a new version.
    """

    def __init__(self, job_folder: Folder, contract: Contract) -> None:
        super().__init__(job_folder, contract)
        keys = [*contract.keys, "effective_at"]
        self._table = StreamTable(job_folder / "history", keys, lookup_by=keys[0])

    def _main_sink(self, stream_df: DataFrame) -> DataStreamWriter:
        rebuild_fn = partial(with_version_ends, contract=self.contract)
        updater = IncrementalGroupUpdater(
            self._table,
            self.contract.keys,
            rebuild_fn,
            derived=["valid_to"],
            unbounded=True,
        )
        return each_batch(
            filter_usable_changes(stream_df, self.contract), updater.apply
        )

    def result(self) -> DataFrame:
        versions_df = self._table.read().filter(col("valid_to").isNotNull())
        return versions_df.withColumnRenamed("effective_at", "valid_from")
