"""Score cases against blocks of codes without materializing a row per (case, code) pair.

Codes are hash-partitioned into blocks, and each block's candidate cases into tiles. A tile is
joined only with that block's weights for its words, and produces one row per case. Task memory
therefore depends on the block and tile sizes, not on the total number of cases, words or codes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from snapledger.operators.skew import get_min_hot_rows
from snapledger.sources.scratch import materialize

BaseScore = Callable[[Column], Column]

_MAX_BLOCK_CODES = 256
_MAX_TILE_WORDS = 100_000
_CASES_PER_BATCH = 256
# Scores are summed as fixed-point integers so that ties stay exact.
_WEIGHT_SCALE = 10**5
_SCORE_SCALE = 10**12


class CodeBlocks:
    """A model's codes and weights, grouped by block. `base_score` scores a code given `size`."""

    def __init__(
        self, codes: DataFrame, weights: DataFrame, base_score: BaseScore
    ) -> None:
        codes = codes.dropna(subset="code")
        codes_per_block = min(_MAX_BLOCK_CODES, get_min_hot_rows(codes.sparkSession))
        self.n_blocks = max(1, math.ceil(codes.count() / codes_per_block))
        self._base = base_score
        members = sort_array(collect_list(struct("code", "n_rows", "centre")))
        self._members = materialize(
            codes.groupBy(self.of("code")).agg(members.alias("members"))
        )
        self._slots = self._members.select(
            "block", posexplode("members.code").alias("slot", "code")
        )
        scaled_weight = (col("weight") * _WEIGHT_SCALE).cast("long").alias("points")
        entries = collect_list(struct("slot", scaled_weight)).alias("entries")
        by_block = weights.join(self._slots, "code").groupBy("word", "block")
        self._weights = materialize(
            by_block.agg(F.max("weight").alias("weight"), entries)
        )

    def of(self, code_col: str) -> Column:
        """Hash the code in `code_col` to its `block` id."""
        return pmod(xxhash64(code_col), lit(self.n_blocks)).alias("block")

    def top_weights(self) -> DataFrame:
        """Return the maximum `weight` of each `word` in each `block` that contains it."""
        return self._weights.select("word", "block", "weight")

    def best_of(self, candidates: DataFrame) -> DataFrame:
        """Return the `best` score and code per case and `block`, among codes with a matching word.

        Args:
            candidates: a materialized table with the columns `_case`, `size`, `words` and `block`.
        """
        keys = ["block", "tile"]
        n_tiles = ceil(F.sum(size("words")) / _MAX_TILE_WORDS).alias("n_tiles")
        tile_counts = materialize(candidates.groupBy("block").agg(n_tiles))
        tiled = candidates.join(broadcast(tile_counts), "block").withColumns(
            {
                "tile": pmod("_case", "n_tiles"),
                "size_word": concat_ws("", lit("@"), "size"),
            }
        )
        tile_words = tiled.select(*keys, explode("words").alias("word")).distinct()
        weights = tile_words.join(self._weights, ["word", "block"]).select(
            *keys, "word", "entries"
        )

        # Encode each size as a pseudo-word holding the base score of every code in the block.
        def build_entry(code: Column, slot: Column) -> Column:
            scaled_score = (self._base(code) * _SCORE_SCALE).cast("long")
            return struct(slot.alias("slot"), scaled_score.alias("points"))

        sizes = (
            tiled.select(*keys, "size_word", "size")
            .distinct()
            .join(self._members, "block")
        )
        base_scores = sizes.select(
            *keys, "size_word", transform("members", build_entry)
        )
        model = weights.union(base_scores).toDF(
            "of_block", "of_tile", "word", "entries"
        )
        best_slots = _find_best_slots(
            tiled.select(*keys, "_case", "size_word", "words"), model
        )
        base, votes = (col(name).cast("decimal(19,0)") for name in ("base", "votes"))
        score = (base / _SCORE_SCALE + votes / _WEIGHT_SCALE).cast("decimal(26,12)")
        best = struct(score.alias("score"), "code").alias("best")
        return best_slots.join(self._slots, ["block", "slot"]).select("_case", best)


def _find_best_slots(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Return the best `slot`, `base` and `votes` per case and block. Ties go to the last slot."""

    def score_tile(tile: pa.Table, tile_model: pa.Table) -> pa.Table:
        entries = tile_model["entries"].combine_chunks()
        words = tile["words"].combine_chunks()
        size_idx = pc.index_in(tile["size_word"], tile_model["word"]).to_numpy()
        word_idx = pc.index_in(words.flatten(), tile_model["word"])
        case_idx = pc.list_parent_indices(words).filter(word_idx.is_valid()).to_numpy()
        word_idx = word_idx.drop_null().to_numpy()
        output = {
            name: np.empty(len(tile), np.int64) for name in ("slot", "base", "votes")
        }
        for start in range(0, len(tile), _CASES_PER_BATCH):
            stop = min(start + _CASES_PER_BATCH, len(tile))
            base = (
                entries.take(size_idx[start:stop]).flatten().field("points").to_numpy()
            )
            base = base.reshape(stop - start, -1)
            batch_slice = slice(*np.searchsorted(case_idx, [start, stop]))
            batch = entries.take(word_idx[batch_slice])
            slots, weights = (field.to_numpy() for field in batch.flatten().flatten())
            flat_idx = (
                np.repeat(case_idx[batch_slice] - start, batch.value_lengths())
                * base.shape[1]
                + slots
            )
            has_match = (
                np.bincount(flat_idx, minlength=base.size).reshape(base.shape) > 0
            )
            votes = np.bincount(flat_idx, weights, base.size).reshape(base.shape)
            # Subtract the maximum votes so any score that could rank first is exact as a double.
            deltas = (votes - votes.max(axis=1, keepdims=True)) * (
                _SCORE_SCALE // _WEIGHT_SCALE
            )
            scores = np.where(has_match, base + deltas, -np.inf)
            best_slots = base.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)
            best_idx = np.arange(stop - start), best_slots
            for name, values in zip(
                output, (best_slots, base[best_idx], votes[best_idx])
            ):
                output[name][start:stop] = values
        result = pa.table({"_case": tile["_case"], "block": tile["block"], **output})
        return result.take(np.unique(case_idx))

    tiles = cases.groupBy("block", "tile").cogroup(model.groupBy("of_block", "of_tile"))
    return tiles.applyInArrow(
        score_tile, "_case long, block long, slot long, base long, votes long"
    )
