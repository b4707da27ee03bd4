"""Reconciliation of extract lines and keys: control totals, delete causes and rejection streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from snapledger.contract import Contract
from snapledger.functions.columns import all_of, is_true
from snapledger.operators.calendar import DATE, Calendar
from snapledger.operators.skew import lookup
from snapledger.operators.validation import (
    get_field_text,
    is_valid_row,
    with_typed_columns,
)
from snapledger.sources.scratch import materialize


def summarize_keys_by_day(
    validated_df: DataFrame, contract: Contract, *value_columns: str
) -> DataFrame:
    """Aggregate valid and invalid lines to one row per extract date and key.

    Key fields that fail their type check are grouped as null. `n_valid` and `n_invalid` count the
    lines, and `reject_line_id` identifies the first invalid one. The struct `kept` holds
    `value_columns` from the first valid line, or is null if there is none.
    """

    def parse_key(key: str) -> Column:
        field_type = contract[key].type
        text = get_field_text(contract[key])
        return when(field_type.accepts(text), field_type.parse(text))

    first_valid = min_by(struct(*value_columns), when(is_valid_row(), col("line_id")))
    return (
        with_typed_columns(validated_df, contract)
        .withColumns({key: parse_key(key) for key in contract.keys})
        .groupBy(*contract.keys, DATE)
        .agg(
            count_if(is_valid_row()).alias("n_valid"),
            count("reasons").alias("n_invalid"),
            F.min(when(~is_valid_row(), col("line_id"))).alias("reject_line_id"),
            first_valid.alias("kept"),
        )
    )


def _with_adjacent_days(
    daily_df: DataFrame, contract: Contract, calendar: Calendar
) -> DataFrame:
    """Add `day_before` and `day_after`: the key's rows in the adjacent extracts, or null."""
    key_window = Window.partitionBy(*contract.keys).orderBy("_place")
    day_struct = struct(
        *(name for name in daily_df.columns if name not in contract.keys)
    )
    adjacent_columns = {
        name: when(
            lead("_place", offset).over(key_window) == col("_place") + offset,
            lead(day_struct, offset).over(key_window),
        )
        for name, offset in (("day_before", -1), ("day_after", 1))
    }
    return daily_df.withColumn("_place", calendar.place()).withColumns(adjacent_columns)


def compute_control_totals(
    validated_df: DataFrame, contract: Contract, calendar: Calendar
) -> DataFrame:
    """Count lines rejected, dropped and kept, and keys inserted, changed and deleted, per extract."""
    daily_df = summarize_keys_by_day(validated_df, contract, *contract.value_names)
    current_values = col("kept")
    previous_values = col("day_before.kept")
    next_values = col("day_after.kept")
    daily_counts = struct(
        F.sum(col("n_valid") + col("n_invalid")).alias("n_lines"),
        F.sum("n_invalid").alias("n_rejected"),
        (F.sum("n_valid") - count(current_values)).alias("n_dropped"),
        count(current_values).alias("n_kept"),
        count_if(current_values.isNotNull() & previous_values.isNull()).alias(
            "n_inserted"
        ),
        count_if(current_values != previous_values).alias("n_changed"),
        count_if(current_values == previous_values).alias("n_unchanged"),
    )
    n_deleted_next = count_if(current_values.isNotNull() & next_values.isNull())
    # Keys missing from the next extract count as deletes on that date, so each row feeds both dates.
    return (
        _with_adjacent_days(daily_df, contract, calendar)
        .groupBy("_place")
        .agg(daily_counts.alias("counts"), n_deleted_next.alias("n_leaving"))
        .withColumn("days_on", explode(lit([0, 1])))
        .groupBy(calendar.date_at(col("_place") + col("days_on")).alias(DATE))
        .agg(
            min_by("counts", "days_on").alias("counts"),
            F.sum(col("n_leaving") * col("days_on")).alias("n_deleted"),
        )
        .filter(col(DATE).isNotNull())
        .select(DATE, "counts.*", "n_deleted")
    )


def classify_deletes(
    validated_df: DataFrame, contract: Contract, calendar: Calendar
) -> DataFrame:
    """Return each deleted key with its cause: `rejected`, `sender_failed` or `removed`."""
    daily_df = summarize_keys_by_day(validated_df, contract, "sender")
    is_deleted_next = (
        col("kept").isNotNull() & col("day_after.kept").isNull() & ~calendar.is_latest()
    )
    deleted_df = (
        _with_adjacent_days(daily_df, contract, calendar)
        .filter(is_deleted_next)
        .select(
            calendar.date_at(col("_place") + 1).alias(DATE),
            *contract.keys,
            "kept.sender",
            "day_after.reject_line_id",
        )
    )
    valid_dates = collect_set(DATE).alias("good_dates")
    senders_df = validated_df.filter(is_valid_row()).groupBy("sender").agg(valid_dates)
    cause = (
        when(col("reject_line_id").isNotNull(), "rejected")
        .when(is_true(array_contains("good_dates", col(DATE))), "removed")
        .otherwise("sender_failed")
    )
    return lookup(materialize(deleted_df), senders_df, ["sender"]).select(
        DATE, *contract.keys, "sender", cause.alias("cause"), "reject_line_id"
    )


def find_rejection_streaks(
    validated_df: DataFrame, contract: Contract, calendar: Calendar, min_dates: int
) -> DataFrame:
    """Find runs of at least `min_dates` consecutive extracts where a key has only invalid lines."""
    has_key = all_of(col(key).isNotNull() for key in contract.keys)
    key_window = Window.partitionBy(*contract.keys).orderBy(DATE)
    return (
        summarize_keys_by_day(validated_df, contract)
        .filter(has_key & (col("n_valid") == 0))
        .withColumn("streak", calendar.place() - row_number().over(key_window))
        .groupBy(*contract.keys, "streak")
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            count("*").alias("n_dates"),
            F.sum("n_invalid").alias("n_lines"),
        )
        .filter(col("n_dates") >= min_dates)
        .drop("streak")
    )
