"""Query an SCD Type 2 history: current and point-in-time views, aggregates and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from snapledger.contract import Contract
from snapledger.functions.columns import all_of, any_of
from snapledger.functions.numbers import is_finite
from snapledger.functions.times import is_open, timestamp_literal, seconds_between
from snapledger.operators.changelog import DELETE, INSERT, UPDATE
from snapledger.operators.history import VERSION_ORDER, is_deleted
from snapledger.operators.skew import lookup
from snapledger.operators.spans import build_effective_spans
from snapledger.operators.timeline import Timeline, last_non_null


def _is_valid_at(at: Column) -> Column:
    return (col("valid_from") <= at) & (at < col("valid_to"))


def build_current_view(
    history: DataFrame, contract: Contract, tracked_col: str
) -> DataFrame:
    """Return each active key's current version, `first_listed` time and previous tracked value.

    `previous_<tracked_col>` is the latest earlier non-null value that differs from the current one.
    """
    keys = list(contract.keys)
    sort_key = struct(*VERSION_ORDER)
    version = struct(*VERSION_ORDER, "op", *contract.value_names)
    current = (
        history.groupBy(*keys)
        .agg(
            F.max(when(is_open(), version)).alias("now"),
            F.min("valid_from").alias("first_listed"),
        )
        .filter(col("now.op") != DELETE)
    )
    is_candidate = (
        (sort_key < struct("now.valid_from", "now.version_id"))
        & col(tracked_col).isNotNull()
        & ~col(tracked_col).eqNullSafe(col("now")[tracked_col])
    )
    non_deleted = history.filter(~is_deleted()).select(
        *keys, *VERSION_ORDER, tracked_col
    )
    return (
        lookup(non_deleted, current, keys, "inner")
        .groupBy(*keys)
        .agg(
            first("now").alias("now"),
            max_by(tracked_col, when(is_candidate, sort_key)).alias(
                f"previous_{tracked_col}"
            ),
            first("first_listed").alias("first_listed"),
        )
        .select(*keys, "now.*", f"previous_{tracked_col}", "first_listed")
        .drop("op")
    )


def get_active_versions_as_of(
    history: DataFrame, keys: Sequence[str], times: Sequence[datetime]
) -> DataFrame:
    """Return the effective version of every active key at each given time, labeled `as_of`."""
    timestamps = [timestamp_literal(at) for at in times]
    other_columns = [
        name for name in history.columns if name not in (*keys, *VERSION_ORDER)
    ]
    return (
        history.filter(any_of(map(_is_valid_at, timestamps)))
        .withColumn("as_of", explode(array(*timestamps)))
        .filter(_is_valid_at(col("as_of")))
        .groupBy(*keys, "as_of")
        .agg(F.max(struct(*VERSION_ORDER, *other_columns)).alias("version"))
        .select("as_of", *keys, "version.*")
        .filter(~is_deleted())
    )


def compute_net_changes(
    history: DataFrame, contract: Contract, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the keys that differ between two times, with `old_` and `new_` value columns."""
    timestamps = {
        "old": timestamp_literal(old_time),
        "new": timestamp_literal(new_time),
    }
    active_values = when(~is_deleted(), struct(*contract.value_names))
    effective_values = [
        max_by(active_values, when(_is_valid_at(at), struct(*VERSION_ORDER))).alias(
            side
        )
        for side, at in timestamps.items()
    ]
    old, new = col("old"), col("new")
    return (
        history.filter(any_of(map(_is_valid_at, timestamps.values())))
        .groupBy(*contract.keys)
        .agg(*effective_values)
        .filter(~old.eqNullSafe(new))
        .select(
            *contract.keys,
            when(old.isNull(), INSERT)
            .when(new.isNull(), DELETE)
            .otherwise(UPDATE)
            .alias("op"),
            *(
                col(s)[name].alias(f"{s}_{name}")
                for s in timestamps
                for name in contract.value_names
            ),
        )
    )


def _split_active_spans_by_month(
    spans: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Clip the spans of active keys to a date range and split them at month boundaries."""
    start = timestamp_literal(first_day)
    end = timestamp_literal(last_day + timedelta(days=1))
    clipped_to_range = {"since": greatest("since", start), "until": least("until", end)}
    first_month, last_month = (
        trunc(col(c).cast("date"), "month") for c in ("since", "until")
    )
    months = sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
    month_start = col("month_start")
    clipped_to_month = {
        "since": greatest("since", month_start.cast("timestamp_ntz")),
        "until": least("until", add_months(month_start, 1).cast("timestamp_ntz")),
    }
    return (
        spans.withColumns(clipped_to_range)
        .filter((col("since") < col("until")) & (col("version.op") != DELETE))
        .withColumn("month_start", explode(months))
        .withColumns(clipped_to_month)
        .filter("since < until")
    )


def compute_monthly_weighted_means(
    history: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the time-weighted `mean` of finite values per key and month.

    `n_seconds` is the total duration for which the value was finite.
    """
    value = col("version")[measure_col]
    seconds = seconds_between(col("since"), col("until"))
    spans = build_effective_spans(history, keys, measure_col).filter(is_finite(value))
    return (
        _split_active_spans_by_month(spans, first_day, last_day)
        .groupBy(*keys, "month_start")
        .agg(
            F.sum(seconds).alias("n_seconds"),
            (F.sum(value * seconds) / F.sum(seconds)).alias("mean"),
        )
    )


def compute_daily_totals(
    history: DataFrame,
    keys: Sequence[str],
    group_col: str,
    measure_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count active keys and average their finite values per group, as of each midnight.

    Spans are pre-aggregated by the date range they cover within a month before being exploded
    into days, so the number of daily rows does not grow with the history.
    """

    def ceil_to_date(column: str) -> Column:
        day = col(column).cast("date")
        return when(col(column) == day.cast("timestamp_ntz"), day).otherwise(day + 1)

    value = when(is_finite(col("version")[measure_col]), col("version")[measure_col])
    return (
        _split_active_spans_by_month(
            build_effective_spans(history, keys, group_col, measure_col),
            first_day,
            last_day,
        )
        .groupBy(
            col("version")[group_col].alias(group_col),
            ceil_to_date("since").alias("first_day"),
            (ceil_to_date("until") - 1).alias("last_day"),
        )
        .agg(
            count("*").alias("n"),
            count(value).alias("n_values"),
            F.sum(value).alias("total"),
        )
        .filter("first_day <= last_day")
        .withColumn("as_of", explode(sequence("first_day", "last_day")))
        .groupBy("as_of", group_col)
        .agg(
            F.sum("n").alias("n_keys"),
            try_divide(F.sum("total"), F.sum("n_values")).alias("mean"),
        )
    )


def join_as_of(
    facts: DataFrame,
    keys: Sequence[str],
    at: str,
    fact_id_col: str,
    series: Sequence[DataFrame],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest value of every series at or before the fact's timestamp.

    Each series has the join keys, one value column, which names the output column, and `since`,
    which is unique within a key. Without `since`, its single value per key applies at all times.
    Facts and series are unioned, sorted and forward-filled, which avoids join fan-out.
    Facts with a null key or timestamp are kept, with null series values.
    """
    value_columns = [
        name for df in series for name in df.columns if name not in (*keys, "since")
    ]
    is_joinable = all_of(col(name).isNotNull() for name in (*keys, at))
    timed_facts = facts.withColumn("since", col(at))
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), series, timed_facts
    )
    # Series rows have a null fact id, so they sort before facts with the same timestamp.
    timeline = Timeline.of(unioned, keys, ["since", fact_id_col], skewed_like)
    forward_filled = timeline.add(
        **{f"latest_{name}": last_non_null(col(name)) for name in value_columns}
    ).rows
    return forward_filled.filter(col(fact_id_col).isNotNull()).select(
        *facts.columns,
        *(
            when(is_joinable, col(f"latest_{name}")).alias(name)
            for name in value_columns
        ),
    )


def build_span_series(
    history: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Build the `span` series of effective versions, to be read with `get_effective_version`."""
    spans = build_effective_spans(history, keys, *columns)
    return spans.select(*keys, "since", struct("until", "version").alias("span"))


def get_effective_version(at: str) -> Column:
    """Return the version effective at the fact's timestamp, or null if there is none.

    Requires a prior as-of join with the output of `build_span_series`.
    """
    return when(col(at) < col("span.until"), col("span.version"))
