"""Streaming jobs over raw extract lines, with the input columns `line` and `arrived_at`."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lag,
    lead,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from snapledger.contract import Contract
from snapledger.functions.times import (
    timestamp_literal,
    open_end,
    seconds_between,
    start_of_hour,
)
from snapledger.operators.calendar import DATE
from snapledger.operators.changelog import INSERT, UPDATE
from snapledger.operators.dedup import first_per_key
from snapledger.operators.validation import (
    check_lines,
    is_valid_row,
    valid_rows,
    with_typed_columns,
)
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import materialize
from snapledger.streaming.job import (
    AS_STORED,
    IncrementalGroupUpdater,
    StreamJob,
    each_batch,
    create_upsert_writer,
)
from snapledger.streaming.table import StreamTable

_OUTCOME = "outcome"


def _get_invalid_lines(stream_df: DataFrame, contract: Contract) -> DataFrame:
    return (
        check_lines(stream_df, contract, for_typing=True)
        .filter(~is_valid_row())
        .drop("fields")
    )


class ValidationJob(StreamJob):
    """Routes each line exactly once to typed staging, or to rejects with its failure reasons.

    The outputs are the partitions `outcome=staging` and `outcome=rejects` under `lines`. One query
    writes both, so each file is read and validated once, and its valid and invalid lines are
    committed atomically.
    """

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if _OUTCOME in map(str.lower, [*stream_df.columns, *self.contract.names]):
            raise ValueError(
                f"the column name {_OUTCOME!r} is reserved for the folders"
            )
        validated_df = check_lines(stream_df, self.contract, for_typing=True)
        routed_df = with_typed_columns(validated_df, self.contract).withColumns(
            {
                "line": when(~is_valid_row(), col("line")),
                _OUTCOME: when(is_valid_row(), "staging").otherwise("rejects"),
            }
        )
        return {
            "lines": self._appending(routed_df.drop("fields"), "lines").partitionBy(
                _OUTCOME
            )
        }

    def staged(self) -> DataFrame:
        """Return the valid lines, parsed into the contract's typed columns."""
        return self._with_outcome("staging").drop("line", "reasons")

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their `reasons`."""
        return self._with_outcome("rejects").drop(*self.contract.names)

    def result(self) -> DataFrame:
        return self.appended("lines").drop(_OUTCOME)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.appended("lines").filter(col(_OUTCOME) == outcome).drop(_OUTCOME)


class RejectRateJob(StreamJob):
    """Counts lines and rejects per arrival hour, and sets `alert` above a reject rate threshold."""

    def __init__(
        self, job_folder: Folder, contract: Contract, alert_percent: int = 10
    ) -> None:
        super().__init__(job_folder, contract)
        self._alert_percent = alert_percent
        self._hours = StreamTable(job_folder / "hours", ["hour_start"])

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_counts_df = (
            check_lines(stream_df, self.contract)
            .groupBy(start_of_hour(col("arrived_at")).alias("hour_start"))
            .agg(count("*").alias("n_lines"), count("reasons").alias("n_rejected"))
            .withColumn(
                "alert", col("n_rejected") * 100 > col("n_lines") * self._alert_percent
            )
        )
        return {"hours": create_upsert_writer(hourly_counts_df, self._hours)}

    def result(self) -> DataFrame:
        return self._hours.read()


class ChangeCaptureJob(StreamJob):
    """Detects inserts and value changes without waiting for a day's extract to be complete.

    The input also needs an `extract_date` column and a `line_id` column for ordering. The table
    keeps the first valid line per key and date. Unchanged rows are retained with a null `op`,
    because a late-arriving file can turn them into changes.
    """

    def __init__(self, job_folder: Folder, contract: Contract) -> None:
        super().__init__(job_folder, contract)
        self._sightings = StreamTable(
            job_folder / "sightings", [*contract.keys, DATE], contract.keys[0]
        )

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = valid_rows(stream_df, self.contract).select(
            *self.contract.names, DATE, "line_id"
        )
        return {
            "sightings": each_batch(valid_df, self._merge),
            "quarantine": self._appending(
                _get_invalid_lines(stream_df, self.contract), "quarantine"
            ),
        }

    def _merge(self, batch_df: DataFrame, label: str) -> None:
        updater = IncrementalGroupUpdater(
            self._sightings, self.contract.keys, self._compared, ["old", "op"]
        )
        # Deduplicate first to limit skew: a hot key then sends only one row per date to its task.
        updater.apply(self._first_lines(batch_df), label)

    def _first_lines(self, lines: DataFrame) -> DataFrame:
        return first_per_key(lines, self._sightings.keys, ["line_id"])

    def _compared(self, lines: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.contract.keys).orderBy(DATE)
        old_values = col("old")
        new_values = struct(*self.contract.value_names)
        # The table's first commit is sorted by key, so range partitioning saves a shuffle.
        repartition_fn = (
            lines.repartition
            if self._sightings.is_started()
            else lines.repartitionByRange
        )
        return (
            self._first_lines(repartition_fn(*self.contract.keys))
            .withColumn("old", lag(new_values).over(key_window))
            .withColumn(
                "op",
                when(old_values.isNull(), INSERT).when(
                    old_values != new_values, UPDATE
                ),
            )
            .withColumn("old", when(old_values != new_values, old_values))
        )

    def result(self) -> DataFrame:
        """Return the changes, each with its previous values in the `old` struct."""
        return self._sightings.read().filter(col("op").isNotNull())


class StaleKeyJob(StreamJob):
    """Reports keys that received no valid line for longer than `stale_after`.

    Time is bucketed into periods of that length. A reportable gap cannot fit within one period, so
    only the first and last arrival per key and period are stored, however often the key is sent.
    Invalid lines are stored under an all-null key, because they also advance the latest arrival
    time, which the job uses as the current time.

    The first batch after each start recomputes all gaps. Later batches update only the gaps for
    their own keys, and add any open gaps that have just exceeded the threshold.
    """

    def __init__(
        self, job_folder: Folder, contract: Contract, stale_after: timedelta
    ) -> None:
        super().__init__(job_folder, contract)
        self._seconds = int(stale_after.total_seconds())
        leading_key = contract.keys[0]
        self._activity = StreamTable(
            job_folder / "activity", ["key", "period"], f"key.{leading_key}"
        )
        self._silences = StreamTable(
            job_folder / "silences", [*contract.keys, "last_seen_at"], leading_key
        )
        self._clock: datetime | None = None

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        arrived_at = col("arrived_at")
        activity_df = with_typed_columns(
            check_lines(stream_df, self.contract), self.contract
        ).select(
            struct(*self.contract.keys).alias("key"),
            floor(seconds_between(open_end(), arrived_at) / self._seconds).alias(
                "period"
            ),
            arrived_at.alias("first_seen_at"),
            arrived_at.alias("last_seen_at"),
        )
        return {"silences": each_batch(activity_df, self._merge)}

    def _merge(self, batch_df: DataFrame, label: str) -> None:
        if self._silences.has_applied(label):
            return
        batch_df = materialize(self._by_period(batch_df))
        time_columns = ["first_seen_at", "last_seen_at", "back_at"]
        IncrementalGroupUpdater(
            self._activity, ["key"], self._linked, time_columns
        ).apply_stored(batch_df, label)
        before, self._clock = self._clock, None
        if before is None:
            activity_df = self._activity.read()
            now = activity_df.agg(F.max("last_seen_at")).first()[0]
            self._silences.replace(
                self._silent(activity_df, now or datetime.min), label
            )
        else:
            now = max(before, batch_df.agg(F.max("last_seen_at")).first()[0] or before)
            self._revise(batch_df.select("key").distinct(), before, now, label)
        self._clock = now

    def _revise(
        self, batch_keys_df: DataFrame, before: datetime, now: datetime, label: str
    ) -> None:
        cutoffs = (
            timestamp_literal(as_of - timedelta(seconds=self._seconds))
            for as_of in (before, now)
        )
        is_newly_stale = isnull("back_at") & col("last_seen_at").between(*cutoffs)
        matched_df = self._activity.read_near(batch_keys_df).join(
            batch_keys_df, "key", "left_semi"
        )
        affected_df = matched_df.unionByName(
            self._activity.read().filter(is_newly_stale)
        ).distinct()
        current_gaps_df = materialize(self._silent(affected_df, now))
        keys_df = batch_keys_df.select("key.*")
        stored_gaps_df = self._silences.read_near(keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
        obsolete_gaps_df = stored_gaps_df.join(
            current_gaps_df, self._silences.keys, "left_anti"
        )
        self._silences.merge(
            current_gaps_df.subtract(stored_gaps_df), label, removed=obsolete_gaps_df
        )

    def _silent(self, activity_df: DataFrame, now: datetime) -> DataFrame:
        gap_seconds = seconds_between(
            col("last_seen_at"), coalesce("back_at", timestamp_literal(now))
        )
        gaps_df = activity_df.filter(gap_seconds > self._seconds).select(
            "key.*", "last_seen_at", "back_at"
        )
        return gaps_df.dropna(subset=self.contract.keys)

    @staticmethod
    def _by_period(activity_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        first_seen = F.min("first_seen_at")
        last_seen = F.max("last_seen_at")
        grouped = activity_df.groupBy("key", "period")
        return grouped.agg(
            first_seen.alias("first_seen_at"),
            last_seen.alias("last_seen_at"),
            *extra_aggs,
        )

    def _linked(self, activity_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("key").orderBy("period")
        periods_df = self._by_period(activity_df, F.max(AS_STORED).alias(AS_STORED))
        return periods_df.withColumn("back_at", lead("first_seen_at").over(key_window))

    def result(self) -> DataFrame:
        return self._silences.read()
