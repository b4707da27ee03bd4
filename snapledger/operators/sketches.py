"""Profile extracts with compact, mergeable sketches that are built before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
    zeroifnull,
)

from snapledger.contract import Contract
from snapledger.operators.calendar import DATE, Calendar

# Sketches of 2**14 entries have a standard error of 0.8%.
_LG_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 1_000
_WORD_BITS = 6


def estimate_distinct_keys(
    valid_df: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Count lines and estimate distinct keys per group and date, and per group across all dates.

    Each group's total row has a null date and is merged from the daily HyperLogLog sketches.
    """
    daily_df = valid_df.groupBy(group_col, DATE).agg(
        count("*").alias("n"),
        hll_sketch_agg(xxhash64(*keys), _LG_SKETCH_SIZE).alias("keys"),
    )
    return daily_df.groupingSets([[group_col, DATE], [group_col]], group_col, DATE).agg(
        F.sum("n").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("n_keys"),
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's row count and named quantiles, with a rank error of at most 0.1%."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def estimate_extract_overlaps(
    valid_df: DataFrame, contract: Contract, calendar: Calendar
) -> DataFrame:
    """Estimate the Jaccard similarity of keys and of full rows for every pair of dates.

    Each date is aggregated into two bounded-size theta sketches, and only those are compared.
    """
    sketch_inputs = {"key": contract.keys, "row": contract.names}
    sketches_df = valid_df.groupBy(DATE).agg(
        *(
            theta_sketch_agg(xxhash64(*columns), _LG_SKETCH_SIZE).alias(name)
            for name, columns in sketch_inputs.items()
        )
    )
    dates = calendar.as_array()
    later_dates = F.slice(dates, col("id") + 2, len(calendar))
    pairs_df = valid_df.sparkSession.range(len(calendar)).select(
        dates[col("id")].alias("old_date"), explode(later_dates).alias("new_date")
    )
    for side in ("old", "new"):
        side_df = sketches_df.toDF(
            *(f"{side}_{name}" for name in ("date", *sketch_inputs))
        )
        pairs_df = pairs_df.join(side_df, f"{side}_date", "left")
    overlap_cols = [
        _estimate_jaccard(col(f"old_{name}"), col(f"new_{name}")).alias(
            f"{name}_overlap"
        )
        for name in sketch_inputs
    ]
    return pairs_df.select("old_date", "new_date", *overlap_cols)


def _estimate_jaccard(old: Column, new: Column) -> Column:
    """Estimate Jaccard similarity. A null sketch is an empty set, and two empty sets score 1."""
    intersection_size = theta_sketch_estimate(theta_intersection(old, new))
    union_size = theta_sketch_estimate(theta_union(old, new, _LG_SKETCH_SIZE + 2))
    return (
        when(old.isNull() & new.isNull(), 1.0)
        .when(old.isNull() | new.isNull(), 0.0)
        .otherwise(least(intersection_size / union_size, lit(1.0)))
    )


def find_heavy_hitters(valid_df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return every key with at least `min_share` of a date's lines, and none below half of that.

    The frequent-items sketch is sized to keep its error below a tenth of `min_share`.
    """
    n_reported = int(2 / min_share)
    n_tracked = int(40 / min_share)
    top_k = call_function("approx_top_k", col(key), lit(n_reported), lit(n_tracked))
    return (
        valid_df.groupBy(DATE)
        .agg(top_k.alias("top"), count("*").alias("n_valid"))
        .select(DATE, inline("top").alias(key, "n_lines"), "n_valid")
        .filter(col("n_lines") >= 0.75 * min_share * col("n_valid"))
    )


def _word_index(key: str) -> Column:
    return shiftright(key, _WORD_BITS).alias("word")


def _bit_mask(key: str) -> Column:
    offset = pmod(key, lit(1 << _WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def build_key_bitmap(
    df: DataFrame, key: str, extending: DataFrame | None = None
) -> DataFrame:
    """Build a (word, bits) bitmap of an integer key's values, with 64 consecutive keys per row.

    Unlike a Bloom filter, it is exact, needs no upfront sizing, and can be extended incrementally.
    """
    masks_df = df.select(_word_index(key), _bit_mask(key).alias("bits"))
    if extending is not None:
        masks_df = masks_df.unionByName(extending)
    return masks_df.groupBy("word").agg(bit_or("bits").alias("bits"))


def anti_join_bitmap(
    snapshot_df: DataFrame, key: str, bitmap_df: DataFrame
) -> DataFrame:
    """Return the rows of a deduplicated extract whose key is not in the bitmap."""
    return (
        snapshot_df.select("*", _word_index(key))
        .join(bitmap_df, "word", "left")
        .filter(zeroifnull("bits").bitwiseAND(_bit_mask(key)) == 0)
        .select(*snapshot_df.columns)
    )
