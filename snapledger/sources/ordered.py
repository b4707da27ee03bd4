"""Parquet files sorted by key, so that point lookups can avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from snapledger.sources.files import write_parquet
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import materialize

_ROWS_PER_PAGE = 1_000
_MAX_PROBES = 128


def write_ordered(
    rows: DataFrame, keys: Sequence[str], folder: Folder, globally: bool
) -> None:
    """Write Parquet with small pages, sorted by key within each file or `globally` across files."""
    sorted_df = rows.orderBy(*keys) if globally else rows.sortWithinPartitions(*keys)
    write_parquet(
        sorted_df, folder, **{"parquet.page.row.count.limit": str(_ROWS_PER_PAGE)}
    )


class ColumnStats(NamedTuple):
    """A column's min and max as strings, and its approximate distinct count."""

    low: str | None
    high: str | None
    n_values: int


def materialize_with_stats(
    batch: DataFrame, name: str
) -> tuple[DataFrame, ColumnStats]:
    """Materialize a batch and collect statistics for one column in the same pass."""
    observation = Observation()
    observed_df = batch.observe(
        observation,
        F.min(name).cast("string").alias("low"),
        F.max(name).cast("string").alias("high"),
        approx_count_distinct(name).alias("n_values"),
    )
    return materialize(observed_df), ColumnStats(**observation.get)


def near_values(
    batch: DataFrame, name: str, extent: ColumnStats | None = None
) -> Column:
    """Build a pushdown predicate that matches at least the batch's values in a column.

    Low-cardinality batches get equality predicates, so only the matching pages are read; others get
    a min/max range. If the statistics in `extent` already show high cardinality, the batch is not
    scanned.
    """
    column = col(name)
    values_df = batch.select(column.alias("value"))
    data_type = values_df.schema[0].dataType

    def build_range_filter(*bounds: str | None) -> Column:
        return column.isNull() | column.between(
            *(lit(bound).cast(data_type) for bound in bounds)
        )

    if extent and extent.n_values > _MAX_PROBES:
        return build_range_filter(extent.low, extent.high)
    distinct_rows = (
        values_df.distinct().select(col("value").cast("string")).take(_MAX_PROBES + 1)
    )
    if len(distinct_rows) > _MAX_PROBES:
        bounds = values_df.select(
            *(agg_fn("value").cast("string") for agg_fn in (F.min, F.max))
        ).first()
        return build_range_filter(*bounds)
    predicates = [
        column.eqNullSafe(lit(value).cast(data_type)) for (value,) in distinct_rows
    ] or [lit(False)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]
