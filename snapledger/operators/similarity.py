"""Jaccard similarity join between two tables of word sets, without an all-pairs comparison.

A set of n words shares at least threshold * n of them with any match, which limits how many can
go unmatched (`spare`). With words sorted by ascending frequency, two matching sets therefore share
k words within their prefixes of length `spare + k` (prefix filtering; Wang, Li and Feng, SIGMOD
2012). Short sets are joined only on these three-word combinations, which stay selective even when
every individual word is common and produce no false negatives. Long sets would generate too many
combinations, so they use MinHash LSH, with enough bands for a 0.1% false negative rate at the
threshold. Every candidate pair is verified against its exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_union,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapledger.functions.columns import nested_literal
from snapledger.operators.skew import lookup, tiled_join
from snapledger.sources.scratch import materialize

_SIDES = ("old", "new")

_GROUP_SIZE = 3
_MAX_SPARE_FOR_GROUPS = 6
_MAX_BAND_DEPTH = 12
_BAND_MATCH_PROBABILITY = 0.1
_FALSE_NEGATIVE_RATE = 0.001
# Ensures floating-point rounding can only add candidates, never drop them.
_EPSILON = 1e-9


def find_similar_pairs(
    df: DataFrame, block_cols: Sequence[str], key: str, threshold: float, min_words: int
) -> DataFrame:
    """Return the old/new row pairs in each block whose `similarity` is at least `threshold`.

    Args:
        df: the blocking columns, a `key` that is unique per block, `side` (`old` or `new`), and an
            array of distinct `words`. Rows with fewer than `min_words` words are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    df = materialize(
        df.filter(size("words") >= min_words).withColumn("words", sort_array("words"))
    )
    # Deduplicate identical word sets so each is compared once, identified by its lowest key.
    sets_df = materialize(
        df.groupBy(*block_cols, "side", "words").agg(F.min(key).alias("set_id"))
    )
    pairs_df = _candidates(sets_df, block_cols, threshold, min_words)
    for side in _SIDES:
        pairs_df = pairs_df.join(
            _select_side(sets_df, side, block_cols, "set_id", "words"),
            [*block_cols, f"{side}_set_id"],
        )
    word_cols = ("old_words", "new_words")
    similarity = size(array_intersect(*word_cols)) / size(array_union(*word_cols))
    pairs_df = pairs_df.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
    for side in _SIDES:
        side_df = _select_side(df, side, block_cols, "words", key)
        pairs_df = tiled_join(
            materialize(pairs_df), side_df, [*block_cols, f"{side}_words"]
        )
    return pairs_df.select(*block_cols, f"old_{key}", f"new_{key}", "similarity")


def _candidates(
    sets_df: DataFrame, block_cols: Sequence[str], threshold: float, min_words: int
) -> DataFrame:
    signature = explode(_build_signatures(threshold, min_words)).alias("signature")
    signatures_df = materialize(
        _with_shared_words(sets_df, block_cols)
        .withColumn("needed", ceil(col("size") * threshold - _EPSILON).cast("int"))
        .withColumn("spare", size("shared") - col("needed"))
        .filter("spare >= 0")
        .select(*block_cols, "side", "set_id", "size", signature)
    )
    join_keys = [*block_cols, "signature"]
    size_cols = ("old_size", "new_size")
    old_df, new_df = (
        _select_side(signatures_df, side, join_keys, "set_id", "size")
        for side in _SIDES
    )
    return (
        tiled_join(old_df, new_df, join_keys)
        .filter(least(*size_cols) >= greatest(*size_cols) * threshold - _EPSILON)
        .select(*block_cols, "old_set_id", "new_set_id")
        .distinct()
    )


def _with_shared_words(sets_df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return each set's `size` and its words that occur on both sides (`shared`), rarest first."""
    set_cols = ["set_id", *block_cols, "side", "size"]
    words_df = sets_df.withColumn("size", size("words")).select(
        *set_cols, explode("words").alias("word")
    )
    n_old, n_new = (count_if(col("side") == side).cast("double") for side in _SIDES)
    counts_df = words_df.groupBy("word", *block_cols).agg(
        (n_old * n_new).alias("n_pairs")
    )
    rarest_first = sort_array(collect_list(struct("n_pairs", "word")))["word"]
    shared_df = lookup(
        words_df, counts_df.filter("n_pairs > 0"), ["word", *block_cols], "inner"
    )
    return shared_df.groupBy(*set_cols).agg(rarest_first.alias("shared"))


def _build_signatures(threshold: float, min_words: int) -> Column:
    """Build a set's join signatures: hashed prefix combinations, MinHash bands, or both."""
    k = min(_GROUP_SIZE, math.ceil(max(min_words, 1) * threshold - _EPSILON))
    prefix_indices = [
        list(combinations(range(spare + k), k))
        for spare in range(_MAX_SPARE_FOR_GROUPS + 1)
    ]
    shared_words = col("shared")
    spare = col("spare")
    prefix_hashes = transform(
        nested_literal(prefix_indices, "array<array<array<int>>>")[spare],
        lambda indices: xxhash64(*(shared_words[indices[i]] for i in range(k))),
    )
    band_hashes = _minhash_bands(shared_words, threshold)

    def fits_prefix_filter(size_col: str) -> Column:
        """Check that every match of a set of this size is within the `spare` limit for prefixes."""
        return col(size_col) * (1 - threshold) <= _MAX_SPARE_FOR_GROUPS * threshold

    return (
        when(fits_prefix_filter("size"), prefix_hashes)
        .when(fits_prefix_filter("needed"), concat(prefix_hashes, band_hashes))
        .otherwise(band_hashes)
    )


def _minhash_bands(shared_words: Column, threshold: float) -> Column:
    """Compute LSH band hashes of the shared words. Omitting the rest can only raise similarity."""
    rows_per_band = max(
        n
        for n in range(1, _MAX_BAND_DEPTH + 1)
        if n == 1 or threshold**n >= _BAND_MATCH_PROBABILITY
    )
    n_bands = next(
        n
        for n in count(1)
        if (1 - threshold**rows_per_band) ** n <= _FALSE_NEGATIVE_RATE
    )

    def hash_band(band_index: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            return array_min(
                transform(
                    shared_words,
                    lambda w: xxhash64(w, band_index * rows_per_band + row),
                )
            )

        return xxhash64(*map(compute_minhash, range(rows_per_band)))

    return transform(sequence(lit(1), lit(n_bands)), hash_band)


def _select_side(
    df: DataFrame, side: str, common_cols: Sequence[str], *side_cols: str
) -> DataFrame:
    """Filter to one side and prefix `side_cols` with that side's name."""
    prefixed_cols = [col(name).alias(f"{side}_{name}") for name in side_cols]
    return df.filter(col("side") == side).select(*common_cols, *prefixed_cols)
