"""Ordered per-key window functions that stay parallel under heavy key skew.

Without hot keys, this uses a regular window. Otherwise, hot keys are range-partitioned into slices
by their sort order. Each slice is its own window partition, and cross-slice state comes from a
broadcast table with one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from snapledger.operators.skew import HotKeys, find_slice_boundaries, find_hot_keys
from snapledger.sources.scratch import materialize

_SLICE = "_slice"
_GROUP = "_group"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic for merging its results across slices.

    Attributes:
        within: evaluates the window function within one slice.
        summary: aggregates a slice to a single value, given each row's sort key.
        across: computes a slice's carryover value from the slice summaries of the same key.
        combine: merges the `within` and `across` results into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_value(value: Column) -> WindowMeasure:
    """Get the previous row's value. It must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def lead_value(value: Column) -> WindowMeasure:
    """Get the next row's value. It must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Forward fill the last non-null value, up to and including the current row."""
    return WindowMeasure(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum, including the current row. `value` must be non-null."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda slice_sum, preceding_sum: slice_sum
        + coalesce(preceding_sum, lit(0)),
    )


def key_total(value: Column) -> WindowMeasure:
    """Sum a value over all rows of the key."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda slice_sum, total_sum: coalesce(total_sum, slice_sum),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows that are strictly ordered within each key. All added measures share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: HotKeys | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        skew_source_df: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline. `order_cols` must uniquely identify each row within a key.

        If `df` is expensive to compute, pass its source table as `skew_source_df`. That table is
        sampled instead, and if it has hot keys, `df` is materialized to avoid recomputation.
        """
        hot_keys = find_hot_keys(df if skew_source_df is None else skew_source_df, keys)
        if hot_keys is not None and skew_source_df is not None:
            return cls.of(materialize(df), keys, order_cols)
        if hot_keys is not None:
            df = find_slice_boundaries(df, keys, order_cols, hot_keys).assign(
                df, _SLICE, *order_cols
            )
        return cls(df, keys, order_cols, hot_keys)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def add(self, **measures: WindowMeasure) -> Timeline:
        """Add one new column for each measure."""
        partition_cols = [*self._keys] if self._hot is None else [*self._keys, _SLICE]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        if self._hot is not None:
            carryover_df = broadcast(self._carried(measures))
            joined_df = df.join(
                carryover_df, struct(*partition_cols) == col(_GROUP), "left"
            )
            combined_cols = {
                name: measure.combine(col(name), col(f"_carried_{name}"))
                for name, measure in measures.items()
            }
            df = joined_df.withColumns(combined_cols).select(*df.columns)
        return replace(self, _rows=df)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one row of carryover values per hot-key slice.

        The row count is at most the number of slice boundaries plus the number of hot keys.
        """
        sort_key = struct(*self._order)
        slices = self._rows.filter(self._hot.matches).groupBy(_SLICE, *self._keys)
        summaries_df = slices.agg(
            *(m.summary(sort_key).alias(name) for name, m in measures.items())
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carryover_cols = [
            measure.across(col(name), window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return summaries_df.select(
            struct(*self._keys, _SLICE).alias(_GROUP), *carryover_cols
        )
