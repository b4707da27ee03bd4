"""Join helpers that avoid shuffling wide rows when the lookup table is small."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, log2, xxhash64

from snapledger.llm.batches import unique_column_name
from snapledger.operators.skew import lookup

MAX_SMALL_ROWS_SETTING = "spark.snapledger.llm.maxSmallRows"

_DEFAULT_MAX_SMALL_ROWS = 1_000_000
_LEVELS_PER_DOUBLING = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table has few enough rows to broadcast."""
    max_rows = df.sparkSession.conf.get(
        MAX_SMALL_ROWS_SETTING, str(_DEFAULT_MAX_SMALL_ROWS)
    )
    return df.count() <= int(max_rows)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: Column, how: str = "left"
) -> DataFrame:
    """Join `df` on an integer `join_key` to the first column of a materialized lookup table.

    A small lookup table is broadcast. A large one uses a shuffle join that handles hot keys
    separately.
    """
    key_col = unique_column_name(df, "join_key")
    lookup_key_col, *value_cols = lookup_df.columns
    lookup_df = lookup_df.select(
        col(lookup_key_col).cast("long").alias(key_col), *value_cols
    )
    keyed_df = df.withColumn(key_col, join_key.cast("long"))
    if is_broadcastable(lookup_df):
        return keyed_df.join(broadcast(lookup_df), key_col, how).drop(key_col)
    return lookup(keyed_df, lookup_df, [key_col], how).drop(key_col)


def most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return all rows of a materialized table above a count cutoff that keeps at most `max_rows`.

    The cutoff comes from a small histogram, because a top-k query would send rows from every task
    to a single one.
    """
    level = floor(log2(count_col) * _LEVELS_PER_DOUBLING)
    histogram = sorted(counts.groupBy(level).count().collect(), reverse=True)
    cumulative_rows = accumulate(n_rows for _, n_rows in histogram)
    cutoff = next(
        (
            bin_level
            for (bin_level, _), n_rows in zip(histogram, cumulative_rows)
            if n_rows > max_rows
        ),
        -1,
    )
    return counts.filter(level > cutoff)


def group_key(column: str) -> Column:
    """Hash a source or stratum column to a fixed-width key, treating null as its own group."""
    return xxhash64(col(column).cast("string"))
