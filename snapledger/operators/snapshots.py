"""Change data capture over a series of daily snapshots.

All dates are processed in one pass with two shuffles: one deduplicates by date and key, and the
other orders each key's rows. The second sees at most one row per key and date, regardless of how
many duplicates were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from snapledger.contract import Contract
from snapledger.functions.columns import is_true
from snapledger.functions.numbers import is_finite
from snapledger.functions.times import open_end
from snapledger.operators.calendar import Calendar
from snapledger.operators.changelog import DELETE, INSERT, UPDATE
from snapledger.operators.dedup import first_per_key


@dataclass(frozen=True)
class Snapshots:
    """A snapshot series in which `rows` has at most one row per calendar date and key."""

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    calendar: Calendar

    @classmethod
    def of(
        cls,
        valid_df: DataFrame,
        contract: Contract,
        calendar: Calendar,
        order: str = "line_id",
    ) -> Snapshots:
        """Build snapshots from valid, typed rows, keeping the first by `order` per date and key."""
        contract.require_free_names()
        projected_df = valid_df.select(calendar.column, *contract.names, order)
        deduped_df = first_per_key(
            projected_df, [*contract.keys, calendar.column], [order]
        ).drop(order)
        return cls(deduped_df, contract.keys, contract.value_names, calendar)

    def only(self, date_slice: slice) -> Snapshots:
        """Restrict both the rows and the calendar to the dates in `date_slice`."""
        filtered_df = self.rows.filter(self.calendar.is_among(date_slice))
        calendar = replace(self.calendar, dates=self.calendar.dates[date_slice])
        return replace(self, rows=filtered_df, calendar=calendar)

    def appearances(self) -> DataFrame:
        """Add columns that compare each row with its key's previous and next appearances.

        Added columns:
            _place: the index of the row's date in the calendar.
            old: the values at the key's previous appearance; null at its first.
            _differs: whether previous values exist and differ from this row's.
            _missed_before: snapshots missed since the previous appearance; null at the first.
            _missed_after: snapshots missed until the next appearance or the end of the calendar.
        """
        key_window = Window.partitionBy(*self.keys).orderBy("_place")
        date_index = col("_place")
        values = struct(*self.values)
        window_cols = {
            "old": lag(values).over(key_window),
            "_missed_before": date_index - lag(date_index).over(key_window) - 1,
            "_missed_after": lead(date_index, default=len(self.calendar)).over(
                key_window
            )
            - date_index
            - 1,
        }
        return (
            self.rows.withColumn("_place", self.calendar.place())
            .withColumns(window_cols)
            .withColumn("_differs", is_true(col("old") != values))
        )

    def changes(self, grace: int = 0) -> DataFrame:
        """Return inserts, deletes, and updates that change a value, as (date, keys, op, values).

        A key may be missing from up to `grace` consecutive snapshots without counting as deleted.
        A delete carries the key's last known values.
        """
        date_col = self.calendar.column
        is_existing_key = is_true(col("_missed_before") <= grace)
        upsert_event = struct(
            col(date_col),
            when(~is_existing_key, INSERT).when(col("_differs"), UPDATE).alias("op"),
        )
        delete_event = struct(
            self.calendar.date_at(col("_place") + grace + 1).alias(date_col),
            when(col("_missed_after") > grace, DELETE).alias("op"),
        )
        return (
            self.appearances()
            .select(*self.keys, *self.values, inline(array(upsert_event, delete_event)))
            .filter(col("op").isNotNull())
            .select(date_col, *self.keys, "op", *self.values)
        )


def get_latest_snapshot(
    valid_df: DataFrame, contract: Contract, calendar: Calendar, order: str = "line_id"
) -> DataFrame:
    """Return the latest date's deduplicated snapshot. A join on the key reuses its partitioning."""
    latest_df = valid_df.filter(calendar.is_latest()).select(*contract.names, order)
    return first_per_key(latest_df, contract.keys, [order]).select(*contract.names)


def build_scd2_history(snapshots: Snapshots) -> DataFrame:
    """Build an SCD2 history with tombstones: one version per change, valid until the key's next."""
    date_col = snapshots.calendar.column
    key_window = Window.partitionBy(*snapshots.keys).orderBy(date_col)
    valid_from = col(date_col).cast("timestamp_ntz")
    return snapshots.changes().select(
        *snapshots.keys,
        row_number().over(key_window).alias("version_no"),
        *snapshots.values,
        valid_from.alias("valid_from"),
        coalesce(lead(valid_from).over(key_window), open_end()).alias("valid_to"),
        "op",
    )


def find_stable_periods(snapshots: Snapshots) -> DataFrame:
    """Return one row per key and maximal run of consecutive snapshots with unchanged values.

    `since` is the run's first date, `until` is the date after its last (null if there is none),
    and `n_dates` is its length.
    """
    key_window = Window.partitionBy(*snapshots.keys).orderBy("_place")
    is_run_start = col("_differs") | ~is_true(col("_missed_before") == 0)
    run_start_index = F.max(when(is_run_start, col("_place"))).over(key_window)
    return (
        snapshots.appearances()
        .withColumn("_first_place", run_start_index)
        .groupBy(*snapshots.keys, "_first_place", *snapshots.values)
        .agg(
            snapshots.calendar.date_at(col("_first_place")).alias("since"),
            snapshots.calendar.date_at(F.max("_place") + 1).alias("until"),
            count("*").alias("n_dates"),
        )
        .drop("_first_place")
    )


def summarize_key_lifecycles(snapshots: Snapshots) -> DataFrame:
    """Summarize each key's date range and its counts of appearances, reappearances and changes."""
    calendar = snapshots.calendar
    return (
        snapshots.appearances()
        .groupBy(*snapshots.keys)
        .agg(
            F.min(calendar.column).alias("first_date"),
            F.max(calendar.column).alias("last_date"),
            count("*").alias("n_dates"),
            count_if(col("_missed_before") > 0).alias("n_returns"),
            count_if("_differs").alias("n_changes"),
            bool_or(calendar.is_latest()).alias("listed"),
        )
    )


def find_reverted_updates(snapshots: Snapshots) -> DataFrame:
    """Return updates reverted by the next snapshot, with the `old` values and `changed` columns."""
    key_window = Window.partitionBy(*snapshots.keys).orderBy("_place")
    changed_cols = [
        when(~col(name).eqNullSafe(col("old")[name]), name) for name in snapshots.values
    ]
    return (
        snapshots.appearances()
        .withColumn("_next", lead(struct(*snapshots.values)).over(key_window))
        .filter("_differs AND _missed_before = 0 AND _missed_after = 0 AND old = _next")
        .select(
            *snapshots.rows.columns,
            "old",
            array_compact(array(*changed_cols)).alias("changed"),
        )
    )


def find_largest_relative_changes(
    snapshots: Snapshots, column: str, top_n: int
) -> DataFrame:
    """Return each date's `top_n` relative changes in a positive value, regardless of direction."""
    date_col = snapshots.calendar.column
    old, new = col("old")[column], col(column)
    smaller = least(old, new)
    larger = greatest(old, new)
    changes_df = (
        replace(snapshots, values=[column])
        .appearances()
        .filter((col("_missed_before") == 0) & col("_differs"))
        .filter((smaller > 0) & is_finite(larger))
        .select(
            date_col,
            *snapshots.keys,
            old.alias(f"old_{column}"),
            new.alias(f"new_{column}"),
            (larger / smaller).alias("factor"),
        )
    )
    # Spark applies the rank limit within each task before shuffling by date.
    rank_window = Window.partitionBy(date_col).orderBy(desc("factor"), *snapshots.keys)
    ranked_df = changes_df.select(
        date_col, row_number().over(rank_window).alias("place"), *changes_df.columns[1:]
    )
    return ranked_df.filter(col("place") <= top_n)


def _build_late_row_comparison(
    valid_df: DataFrame,
    contract: Contract,
    calendar: Calendar,
    late_condition: Column,
    order: str,
) -> DataFrame:
    """Return each key's values without (`_retract`) and with (`_add`) its late-arriving rows.

    Only a late row's date and the two adjacent dates are affected; the adjacent ones are flagged
    by marker rows with null values. All other dates are excluded from both views.
    """
    is_late = col("_late")
    is_source_row = col("_step") == 0
    date_offsets = explode(when(is_late, lit([-1, 0, 1])).otherwise(lit([0])))
    adjacent_date = calendar.date_at(calendar.place() + col("_step"))
    exploded_df = valid_df.withColumn("_late", ~is_true(~late_condition)).withColumn(
        "_step", date_offsets
    )
    flagged_df = exploded_df.select(
        *contract.keys,
        when(is_source_row, col(calendar.column))
        .otherwise(adjacent_date)
        .alias(calendar.column),
        when(is_source_row, col(order)).alias("_order"),
        *(when(is_source_row, col(name)).alias(name) for name in contract.value_names),
        "_late",
    )
    values = struct(*contract.value_names)
    return (
        flagged_df.groupBy(*contract.keys, calendar.column)
        .agg(
            min_by(values, when(~is_late, col("_order"))).alias("_retract"),
            # Null if the first row was on time, to avoid shuffling its values twice.
            min_by(when(is_late, values), "_order").alias("_late_winner"),
            bool_or(is_late).alias("_matters"),
        )
        .filter("_matters")
        .withColumn("_add", coalesce("_late_winner", "_retract"))
    )


def compute_late_corrections(
    valid_df: DataFrame,
    contract: Contract,
    calendar: Calendar,
    late_condition: Column,
    order: str = "line_id",
) -> DataFrame:
    """Return the change rows to `retract` or `add` to account for late-arriving rows.

    A change depends only on its date and the previous one. If neither has a late row for the key,
    both views produce the same change and it cancels out, even if one of those dates was excluded.
    """
    comparison_df = _build_late_row_comparison(
        valid_df, contract, calendar, late_condition, order
    )
    unpivoted_df = (
        comparison_df.unpivot(
            [*contract.keys, calendar.column],
            ["_retract", "_add"],
            "correction",
            "_kept",
        )
        .filter(col("_kept").isNotNull())
        .select(calendar.column, *contract.keys, "correction", "_kept.*")
    )
    snapshots = Snapshots(
        unpivoted_df, [*contract.keys, "correction"], contract.value_names, calendar
    )
    return (
        snapshots.changes()
        .groupBy(calendar.column, *contract.keys, "op", *contract.value_names)
        .agg(
            F.sum(when(col("correction") == "_add", 1).otherwise(-1)).alias("_balance")
        )
        .filter("_balance != 0")
        .select(
            calendar.column,
            *contract.keys,
            when(col("_balance") > 0, "add").otherwise("retract").alias("correction"),
            "op",
            *contract.value_names,
        )
    )
