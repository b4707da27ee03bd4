"""Detect hot keys and mitigate data skew with broadcast joins, salting and range slicing.

Adaptive query execution (AQE) does not split skewed partitions for full outer joins, joins whose
other side was just aggregated, or windows, and change data capture relies on all three. Sampling
in this module only affects partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from snapledger.functions.columns import all_of, nested_literal, with_pushdown_barrier
from snapledger.session import get_shuffle_partitions
from snapledger.sources.scratch import materialize

MIN_HOT_ROWS_SETTING = "spark.snapledger.minHotRows"
MAX_SLICES = 4_096

_DEFAULT_MIN_HOT_ROWS = 100_000
_SAMPLES_PER_SLICE = 40
_SLICES_PER_PARTITION = 4
_SEED = 7
_MAX_TILE_ROWS = 1_000


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """A predicate that matches hot-key rows, and the estimated number of those rows."""

    matches: Column
    n_rows: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that each fill at least half an average shuffle partition, or None.

    There can be at most two such keys per shuffle partition, so the collection limit drops none.
    A key with fewer rows than `spark.snapledger.minHotRows` is never hot.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_min_hot_rows(spark))
    # Two independent hashes form a 96-bit digest that identifies a key of any width and type.
    hash64, hash32 = xxhash64(*keys), F.hash(*keys)
    sample_df = df.sample(fraction, _SEED).select(
        struct(hash64, hash32).alias("digest")
    )
    counts_df = sample_df.rollup("digest").agg((count("*") / fraction).alias("n_rows"))
    candidates_df = counts_df.filter(col("n_rows") >= get_min_hot_rows(spark))
    top_counts = candidates_df.orderBy(desc("n_rows"), "digest").take(
        2 * get_shuffle_partitions(spark) + 1
    )
    if not top_counts:
        return None
    grand_total, *key_counts = top_counts
    threshold = grand_total.n_rows / (2 * get_shuffle_partitions(spark))
    hot_keys = [key for key in key_counts if key.n_rows >= threshold]
    if not hot_keys:
        return None
    hash64_values, hash32_values = zip(*(key.digest for key in hot_keys))
    is_hot = hash64.isin(*hash64_values) & hash32.isin(*hash32_values)
    return HotKeys(is_hot, int(sum(key.n_rows for key in hot_keys)))


def lookup(
    many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key.

    Hot keys use a broadcast join to avoid a shuffle; the broadcast side has at most two rows per
    shuffle partition. All other keys use a regular join.

    Args:
        keys: the join keys. Types must match on both sides, as hot keys are identified by hash.
        how: `inner`, `left`, `full`, `left_semi` or `left_anti`.
    """
    keys = list(keys)
    if mismatched_keys := [
        key for key in keys if many.schema[key].dataType != one.schema[key].dataType
    ]:
        raise ValueError(
            f"key columns {mismatched_keys} have different types on the two sides"
        )
    hot_keys = find_hot_keys(many, keys)
    if hot_keys is None:
        return many.join(one, keys, how)
    should_broadcast = hot_keys.matches & all_of(col(key).isNotNull() for key in keys)
    broadcast_df = broadcast(one.filter(should_broadcast))
    hot_joined_df = many.filter(hot_keys.matches).join(
        broadcast_df, keys, "left" if how == "full" else how
    )
    return (
        many.filter(~hot_keys.matches)
        .join(one.filter(~should_broadcast), keys, how)
        .unionByName(hot_joined_df)
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables whose keys may be skewed on both sides.

    Each side's rows for a key are salted into tiles, and each tile pair is joined independently.
    """
    keys, spark = list(keys), left_df.sparkSession
    rows_per_tile = min(_MAX_TILE_ROWS, get_min_hot_rows(spark))
    keys_df = left_df.select(*keys, lit(True).alias("_is_left"))
    keys_df = keys_df.union(right_df.select(*keys, lit(False)))
    n_tiles = [
        ceil(count_if(col("_is_left") == side) / rows_per_tile)
        for side in (True, False)
    ]
    grids_df = keys_df.groupBy(*keys).agg(array(*n_tiles).alias("_grid"))
    skewed_keys_df = materialize(grids_df.filter(col("_grid")[0] * col("_grid")[1] > 1))
    if skewed_keys_df.isEmpty():
        return left_df.join(right_df, keys)
    salted_keys = [*keys, "_tile_0", "_tile_1"]

    def add_salt(df: DataFrame, side: int) -> DataFrame:
        n_side_tiles, n_other_tiles = (
            coalesce(col("_grid")[i], lit(1)) for i in (side, 1 - side)
        )
        salt = pmod(xxhash64(*df.columns), n_side_tiles).alias(f"_tile_{side}")
        other_salt = explode(sequence(lit(0), n_other_tiles - 1)).alias(
            f"_tile_{1 - side}"
        )
        salted_df = lookup(df, skewed_keys_df, keys).select(
            *df.columns, salt, other_salt
        )
        # Set the partition count explicitly, or AQE would coalesce the small input partitions.
        return salted_df.repartition(get_shuffle_partitions(spark), *salted_keys)

    return (
        add_salt(left_df, 0)
        .join(add_salt(right_df, 1), salted_keys)
        .drop("_tile_0", "_tile_1")
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundaries (keys..., order...) that split hot-key rows into slices of similar size."""

    hot: HotKeys
    keys: Sequence[str]
    order: Sequence[str]
    points: Column
    n_points: int

    def assign(self, df: DataFrame, output_col: str, *order_cols: str) -> DataFrame:
        """Add each row's slice number as `output_col`, based on its keys and `order_cols`.

        The slice number is the count of boundaries at or before the row, found by binary search.
        Rows of non-hot keys get slice 0.
        """
        order_fields = [
            col(column).alias(name) for column, name in zip(order_cols, self.order)
        ]
        strides = [1 << power for power in reversed(range(self.n_points.bit_length()))]

        def advance(slice_no: Column, stride: Column) -> Column:
            reaches_boundary = struct(*self.keys, *order_fields) >= self.start_of(
                slice_no + stride
            )
            return when(reaches_boundary, slice_no + stride).otherwise(slice_no)

        slice_expr = aggregate(nested_literal(strides, "array<int>"), lit(0), advance)
        return df.withColumn(
            output_col,
            with_pushdown_barrier(when(self.hot.matches, slice_expr).otherwise(0)),
        )

    def start_of(self, slice_no: Column) -> Column:
        """Return a slice's lower boundary, which is also the previous slice's upper boundary."""
        return get(self.points, slice_no - 1)


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], hot_keys: HotKeys
) -> SliceBoundaries:
    """Sample the hot-key rows to compute boundaries for up to roughly `MAX_SLICES` slices."""
    spark = df.sparkSession
    n_slices = min(MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / hot_keys.n_rows)
    sample_df = (
        df.filter(hot_keys.matches).select(*keys, *order_cols).sample(fraction, _SEED)
    )
    sorted_df = sample_df.agg(sort_array(collect_list(struct("*"))).alias("points"))
    stride = ceil(size("points") / n_slices)
    boundaries = array_distinct(
        F.filter("points", lambda _, index: index % stride == 0)
    )
    boundaries_json, n_points = sorted_df.select(
        to_json(boundaries), size(boundaries)
    ).first()
    points = sort_array(from_json(lit(boundaries_json), ArrayType(sample_df.schema)))
    return SliceBoundaries(hot_keys, keys, order_cols, points, n_points)
