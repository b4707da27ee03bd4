"""Resolve a history with overlapping versions into disjoint spans of the effective version.

The effective version at time t is the one covering t with the latest start, with ties broken by
highest id. Each version is therefore effective from its start until it ends or the next one
starts, which a window function computes. If a version ends while an older one is still valid, the
older one becomes effective again. That case needs a stack, so only the affected versions go
through a sweep-line pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from snapledger.functions.columns import is_true
from snapledger.operators.history import VERSION_ORDER
from snapledger.operators.skew import (
    SliceBoundaries,
    HotKeys,
    find_slice_boundaries,
    find_hot_keys,
)


def build_effective_spans(
    history_df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return (keys, since, until, version) spans that never overlap within a key.

    The `version` struct holds `valid_from`, `version_id`, `op` and the given columns. A version's
    continuous effective period may be split into several adjacent spans.
    """
    versions_df = history_df.filter("valid_from < valid_to").select(
        *keys,
        col("valid_from").alias("since"),
        col("valid_to").alias("until"),
        struct(*VERSION_ORDER, "op", *columns).alias("version"),
    )
    hot_keys = find_hot_keys(versions_df, keys)
    if hot_keys is None:
        return _resolve_overlaps(versions_df, keys)
    sliced_df = _slice_hot_keys(versions_df.filter(hot_keys.matches), keys, hot_keys)
    non_hot_df = versions_df.filter(~hot_keys.matches).withColumn("slice", lit(0))
    return _resolve_overlaps(non_hot_df.unionByName(sliced_df), [*keys, "slice"]).drop(
        "slice"
    )


def _slice_hot_keys(
    versions_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Split the versions of hot keys into time slices that can be resolved independently.

    Each version is assigned to the slices in which it starts and ends. Among versions that span
    an entire slice, only the one with the highest precedence matters. Finding it is the same
    overlap problem on slice numbers, with at most one row per pair of first and last slice.
    """
    endpoints_df = versions_df.select(
        *keys, explode(array("since", "until")).alias("at")
    )
    boundaries = find_slice_boundaries(endpoints_df, keys, ["at"], hot_keys)
    assigned_df = boundaries.assign(
        boundaries.assign(versions_df, "first", "since"), "last", "until"
    )
    edge_slices_df = assigned_df.withColumn(
        "slice", explode(array_distinct(array("first", "last")))
    )
    slice_start, slice_end = _slice_bounds(boundaries)
    edge_spans_df = edge_slices_df.select(
        *keys,
        "slice",
        when(expr("slice = first"), col("since")).otherwise(slice_start).alias("since"),
        when(expr("slice = last"), col("until")).otherwise(slice_end).alias("until"),
        "version",
    )
    interior_ranges_df = (
        assigned_df.filter("first + 1 < last")
        .groupBy((col("first") + 1).alias("since"), col("last").alias("until"), *keys)
        .agg(F.max("version").alias("version"))
    )
    interior_spans_df = (
        _resolve_overlaps(interior_ranges_df, keys)
        .withColumn("slice", explode(sequence("since", col("until") - 1)))
        .select(
            *keys,
            "slice",
            slice_start.alias("since"),
            slice_end.alias("until"),
            "version",
        )
    )
    return (
        edge_spans_df.unionByName(interior_spans_df)
        .groupBy("since", "until", "slice", *keys)
        .agg(F.max("version").alias("version"))
    )


def _slice_bounds(boundaries: SliceBoundaries) -> tuple[Column, Column]:
    return (
        boundaries.start_of(col("slice"))["at"],
        boundaries.start_of(col("slice") + 1)["at"],
    )


def _resolve_overlaps(versions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return disjoint spans per group. `since` must be non-decreasing in `version` order."""
    since, until = col("since"), col("until")
    version_window = Window.partitionBy(*group_cols).orderBy(*VERSION_ORDER)
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    with_order_df = versions_df.withColumns(
        {name: col("version")[name] for name in VERSION_ORDER}
    )
    windowed_df = with_order_df.withColumns(
        {
            "next_since": lead(since).over(version_window),
            "outlives_next": is_true(until > lead(until).over(version_window)),
            "older_until": F.max(until).over(preceding_window),
        }
    )
    initial_spans_df = windowed_df.withColumn(
        "until", least(until, "next_since")
    ).select(*versions_df.columns)
    overlapping_df = (
        windowed_df.withColumn(
            "hole_until", least(greatest(until, "older_until"), "next_since")
        )
        .filter(col("outlives_next") | (until < col("hole_until")))
        .sortWithinPartitions(*group_cols, *VERSION_ORDER)
        .withColumn("outlives_older", ~is_true(col("older_until") > until))
        .select(*versions_df.columns, "hole_until", "outlives_older")
    )
    gap_spans_df = _fill_gaps_from_older_versions(overlapping_df, versions_df.columns)
    return initial_spans_df.filter(since < until).unionByName(gap_spans_df)


def _fill_gaps_from_older_versions(
    overlapping_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Fill the gap after each version, up to `hole_until`, from a stack of older versions."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*carryover_batches, batch])
            version_ends, gap_ends = (
                table[c].cast(pa.int64()).to_numpy() for c in ("until", "hole_until")
            )
            clears_stack = table["outlives_older"].to_numpy()
            stack = list(range(len(table) - len(batch)))
            effective_indices = []
            span_starts = []
            span_ends = []
            for index in range(len(stack), len(table)):
                while stack and (
                    clears_stack[index]
                    or version_ends[stack[-1]] <= version_ends[index]
                ):
                    stack.pop()
                stack.append(index)
                cursor = version_ends[index]
                while cursor < gap_ends[index]:
                    stack.pop()
                    effective_indices.append(stack[-1])
                    span_starts.append(cursor)
                    cursor = min(version_ends[stack[-1]], gap_ends[index])
                    span_ends.append(cursor)
            carryover_batches = table.take(pa.array(stack, pa.int64())).to_batches()
            spans = table.select(columns).take(pa.array(effective_indices, pa.int64()))
            for name, bounds in (("since", span_starts), ("until", span_ends)):
                values = pa.array(bounds, pa.int64()).cast(spans[name].type)
                spans = spans.set_column(columns.index(name), name, values)
            yield from spans.to_batches()

    return overlapping_df.mapInArrow(sweep, overlapping_df.select(*columns).schema)
