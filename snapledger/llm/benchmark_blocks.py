"""Partition a benchmark too large to broadcast into blocks, probed only by candidate texts.

Every match contains a window: a word n-gram of an item, of the minimum length for a match. An index
maps each n-gram hash to the blocks containing it. A text's n-grams go through a map-side Bloom
filter, and the few that pass are joined to the index. Hashes only route texts to blocks; they never
decide a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from snapledger.llm.batches import make_text_udf, encode_utf8, with_struct_fields
from snapledger.llm.joins import broadcast_or_salted_join
from snapledger.llm.sieve import BloomFilter
from snapledger.llm.words import LETTERS_AND_DIGITS, Words
from snapledger.operators.skew import lookup
from snapledger.session import get_shuffle_partitions
from snapledger.sources.scratch import materialize

# Replicate a block across tasks when its probe text exceeds this multiple of the block size.
_PROBES_PER_REPLICA = 32


@dataclass(frozen=True)
class BenchmarkBlocks:
    """Materialized `items`, each with its `block`, and an `index` from n-gram `key` to blocks."""

    items: DataFrame
    index: DataFrame
    widths: tuple[int, ...]
    sieve: BloomFilter
    block_bytes: int

    @classmethod
    def of(
        cls,
        items: DataFrame,
        get_ngram_width: Callable[[int], int],
        n_bytes: int,
        block_bytes: int,
    ) -> BenchmarkBlocks:
        """Partition and index `n_bytes` of items, given the n-gram width for each word count."""

        def extract_ngrams(texts: pa.Array) -> list:
            words = Words.of(texts, LETTERS_AND_DIGITS)
            item_widths = np.array(
                [get_ngram_width(n_words) for n_words in words.counts.tolist()]
            )
            return [
                item_widths,
                _hash_ngrams(
                    words,
                    set(item_widths.tolist()),
                    lambda n, text_indices, _: item_widths[text_indices] == n,
                ),
            ]

        block = pmod(xxhash64("item_id", "text"), n_bytes // block_bytes + 1)
        block_items = materialize(items.distinct().withColumn("block", block))
        hashed_items = with_struct_fields(
            block_items,
            make_text_udf(extract_ngrams, "width long, keys array<long>")("text"),
        )
        ngrams = hashed_items.select("block", "width", explode("keys").alias("key"))
        aggregates = [
            collect_set(name).alias(f"{name}s") for name in ("block", "width")
        ]
        index = materialize(ngrams.groupBy("key").agg(*aggregates))
        widths = tuple(
            width for (width,) in index.select(explode("widths")).distinct().collect()
        )
        return cls(
            block_items,
            index.select("key", "blocks"),
            widths,
            BloomFilter.of(index),
            block_bytes,
        )

    def sift(self, text: Column | str) -> Column:
        """Return a text's `n_words` and the `keys` of its n-grams that pass the Bloom filter."""
        widths, bloom_filter = self.widths, self.sieve

        def filter_ngrams(texts: pa.Array) -> list:
            words = Words.of(texts, LETTERS_AND_DIGITS)
            return [
                words.counts,
                _hash_ngrams(
                    words, widths, lambda n, _, keys: bloom_filter.passes(keys)
                ),
            ]

        return make_text_udf(filter_ngrams, "n_words long, keys array<long>")(text)

    def visited_by(self, texts: DataFrame) -> PandasCogroupedOps:
        """Cogroup each block's items with bounded subsets of the texts sharing one of its n-grams.

        `texts` must be materialized, with a unique `row`, the `text`, and the `keys` from `sift`.
        """
        n_bytes = length(encode_utf8())
        key = explode(array_distinct("keys"))
        ngrams = texts.select("row", n_bytes.alias("n_bytes"), key.alias("key"))
        index_hits = lookup(ngrams, self.index, ["key"], "inner")
        routes = index_hits.select("row", "n_bytes", explode("blocks").alias("block"))
        routes = materialize(routes.distinct())
        n_replicas = ceil(F.sum("n_bytes") / (_PROBES_PER_REPLICA * self.block_bytes))
        replica_counts = materialize(
            routes.groupBy("block").agg(n_replicas.alias("n_copies"))
        )

        def group_by_replica(
            df: DataFrame, replica: Column, id_col: str
        ) -> GroupedData:
            salted = df.select("block", replica.alias("copy"), id_col, "text")
            # Set the partition count explicitly, or AQE would coalesce these small partitions.
            partitioned = salted.repartition(
                get_shuffle_partitions(df.sparkSession), "block", "copy"
            )
            return partitioned.groupBy("block", "copy")

        items, probes = (
            broadcast_or_salted_join(df, replica_counts, col("block"), "inner")
            for df in (self.items, routes)
        )
        probe_texts = probes.join(
            texts.select("row", encode_utf8().alias("text")), "row"
        )
        item_groups = group_by_replica(
            items, explode(sequence(lit(0), col("n_copies") - 1)), "item_id"
        )
        return item_groups.cogroup(
            group_by_replica(probe_texts, pmod(xxhash64("row"), "n_copies"), "row")
        )


def _hash_ngrams(
    words: Words,
    widths: Iterable[int],
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.ListArray:
    """Return each text's n-gram hashes, filtered by `predicate(width, text_indices, hashes)`."""
    word_hashes = words.hashes()
    selected = [np.empty((2, 0), np.int64)]
    for width in widths:
        starts, keys = words.ngrams(word_hashes, width)
        ngrams = np.stack([words.owners[starts], keys.view(np.int64)])
        selected.append(ngrams[:, predicate(width, *ngrams)])
    text_indices, keys = np.concatenate(selected, axis=1)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(words.counts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys[order])
