"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal.

1. Compute signatures (see `partenum`) and put documents that share one into a candidate group.
   Each group is keyed by a pivot document, so the many signatures shared by near-duplicates
   collapse into a few groups. Candidate pairs are not enumerated.
2. Materialize shingles for candidates only, and deduplicate identical shingle sets.
3. Verify each group exactly, in tiles of bounded size. For connected components, a multi-tile group
   is first verified tile by tile, and then only members outside its largest component are compared
   with the rest. A huge group of near-duplicates therefore takes roughly linear time. Dissimilar
   documents that share a signature take quadratic time, distributed across many tasks.

Common shingles are estimated from a sample, which affects performance but not the result.
Shingles are compared by their 64-bit hashes.

Rows with a null or blank text, or a null id, never match. Rows that share an id count as one
document, which has the matches of all its texts. The similarity threshold is inclusive. Long texts
are not truncated, and empty input gives empty output. `components` overwrites existing columns
named like its output columns, while `deduplicate` leaves them unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    md5,
    pmod,
    sequence,
    unhex,
    when,
    xxhash64,
)

from snapledger.llm.batches import (
    as_bytes,
    make_text_udf,
    pieces,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from snapledger.llm.components import find_non_root_members, contract_to_stars
from snapledger.llm.joins import broadcast_or_salted_join, most_frequent
from snapledger.llm.partenum import (
    ShingleSets,
    compute_signatures,
    find_similar_pairs,
    count_spare_signatures,
)
from snapledger.llm.words import run_starts, splitmix64
from snapledger.session import get_shuffle_partitions
from snapledger.sources.scratch import materialize

_SAMPLE_SHARE = 0.02
_MIN_SAMPLE_DOCS = 1_000
_MAX_COMMON_SHINGLES = 500_000

_SIGNATURES_PER_BUCKET = 1 << 20
_SIGNATURES_PER_BATCH = 1 << 19
_SHINGLES_PER_SET = 512

# The kind of 32-bit key a bucket holds. Key collisions only add extra candidates.
_SIGNATURE, _PIVOT, _SPARE = range(3)
_PACKED_BUCKET_SCHEMA = "bucket int, keys array<int>, ids array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard self-join that returns components, deduplicated documents or similar pairs.

    Attributes:
        threshold: minimum similarity for two documents to match.
        shingle_words: number of words per shingle. A shorter text becomes a single shingle.
        tile_sets: approximate number of shingle sets per tile; large sets count as several.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_sets: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.tile_sets < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingles and tiles not empty"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the connected component."""
        n_words = self.shingle_words
        root_col = unique_column_name(docs, "leader")
        count_shingles = make_text_udf(
            lambda texts: [ShingleSets.of(texts, n_words).sizes], "n_shingles long"
        )
        roots = self._followers(docs).toDF("doc_id", root_col)
        # Count shingles before the join, so text is not shuffled unless the caller selects it.
        joined = broadcast_or_salted_join(
            with_struct_fields(docs, count_shingles("text")), roots, col("doc_id")
        )
        return joined.withColumn("component_id", coalesce(root_col, "doc_id")).drop(
            root_col
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, and drop duplicate rows.

        Duplicate rows have the same id and text. All rows with a null id are kept.
        """
        doc_id = col("doc_id")
        root_docs = broadcast_or_salted_join(
            docs, self._followers(docs).select("doc_id"), doc_id, "left_anti"
        )
        rows_per_id = docs.select("doc_id").dropna().groupBy("doc_id").count()
        duplicate_ids = materialize(rows_per_id.where("count > 1").select("doc_id"))
        if duplicate_ids.isEmpty():
            return root_docs
        deduped = broadcast_or_salted_join(
            root_docs, duplicate_ids, doc_id, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return broadcast_or_salted_join(
            root_docs, duplicate_ids, doc_id, "left_anti"
        ).union(deduped)

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each similar pair as `doc_id`, a smaller `other_id` and their `similarity`.

        Documents with identical shingle sets are paired only with the smallest id among them,
        which represents them all in pairs with other sets.
        """
        duplicate_edges, members, shingle_sets = self._candidates(docs)
        tiles = self._all_tile_pairs(members.withColumn("is_settled", lit(False)))
        return duplicate_edges.union(
            self._check(tiles, shingle_sets, every_link=True)
        ).distinct()

    @property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _followers(self, docs: DataFrame) -> DataFrame:
        duplicate_edges, members, shingle_sets = self._candidates(docs)
        n_tiles = when(count("*") > 1, self._n_tiles(lit(True))).alias("n_tiles")
        tile_counts = materialize(members.groupBy("pivot").agg(n_tiles).dropna())
        edges = duplicate_edges.union(
            self._check(_assign_overlapping_tiles(members, tile_counts), shingle_sets)
        )
        non_roots = find_non_root_members(materialize(edges.drop("similarity")))
        large_groups = tile_counts.where("n_tiles > 1")
        if large_groups.isEmpty():
            return non_roots
        pending_members = broadcast_or_salted_join(
            members, large_groups.select("pivot"), col("pivot"), "left_semi"
        )
        marked = _mark_largest_components(pending_members, non_roots)
        pending_sets = broadcast_or_salted_join(
            shingle_sets, marked.select("doc_id").distinct(), col("doc_id"), "left_semi"
        )
        extra_edges = self._check(self._all_tile_pairs(marked), pending_sets)
        return find_non_root_members(
            materialize(non_roots.union(extra_edges.drop("similarity")))
        )

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return edges between identical sets, groups of distinct sets, and the shingle sets."""
        n_words = self.shingle_words
        doc_id = col("doc_id")
        docs = docs.select(doc_id.cast("long"), "text").where(doc_id.isNotNull())
        groups = materialize(_group_by_signature(docs, n_words, self._exact_threshold))
        pack_shingles = make_text_udf(
            lambda texts: [ShingleSets.of(texts, n_words).pack()], "shingles binary"
        )
        candidate_docs = broadcast_or_salted_join(
            docs, groups.select("doc_id").distinct(), doc_id, "left_semi"
        )
        shingle_sets = with_struct_fields(candidate_docs, pack_shingles("text")).select(
            "doc_id",
            "shingles",
            unhex(md5("shingles")).alias("digest"),
            (length("shingles") / 8).cast("long").alias("size"),
        )
        shingle_sets = materialize(shingle_sets.where("size > 0"))
        min_ids = shingle_sets.groupBy("digest", "size").agg(
            F.min("doc_id").alias("other_id")
        )
        distinct_sets = materialize(min_ids)
        join_key = xxhash64("digest")
        representatives = distinct_sets.select(
            join_key.alias("key"), col("digest").alias("theirs"), "other_id"
        )
        duplicates = broadcast_or_salted_join(
            shingle_sets.select("doc_id", "digest"), representatives, join_key, "inner"
        )
        duplicates = duplicates.where("digest = theirs AND doc_id > other_id")
        members = groups.join(
            distinct_sets.withColumnRenamed("other_id", "doc_id"), "doc_id"
        )
        return (
            duplicates.select("doc_id", "other_id", lit(1.0).alias("similarity")),
            members,
            shingle_sets,
        )

    def _n_tiles(self, condition: Column) -> Column:
        weight = greatest(col("size") / _SHINGLES_PER_SET, lit(1.0))
        return ceil(F.sum(when(condition, weight).otherwise(0)) / self.tile_sets)

    def _all_tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign a `block` to each pair of tiles in a group, unless both are `is_settled`."""
        is_settled, n_open, n_settled = map(col, ("is_settled", "n_open", "n_settled"))
        tile_counts = members.groupBy("pivot").agg(
            self._n_tiles(~is_settled).alias("n_open"),
            self._n_tiles(is_settled).alias("n_settled"),
        )
        tiled = broadcast_or_salted_join(
            members, materialize(tile_counts.where(n_open > 0)), col("pivot"), "inner"
        )
        digest_hash = xxhash64("digest")
        tile = when(is_settled, n_open + pmod(digest_hash, n_settled)).otherwise(
            pmod(digest_hash, n_open)
        )
        last_tile = when(is_settled, n_open).otherwise(n_open + n_settled) - 1
        tile_pairs = tiled.withColumn("met", explode(sequence(lit(0), last_tile)))
        block = concat_ws(":", "pivot", least(tile, "met"), greatest(tile, "met"))
        return tile_pairs.select("doc_id", "digest", block.alias("block"))

    def _check(
        self, tiles: DataFrame, shingle_sets: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Return each block's edges: all if `every_link`, else enough to preserve components."""
        threshold = self._exact_threshold

        def verify_block(rows: Iterator[tuple]) -> list[np.ndarray]:
            _, ids, packed = zip(*rows)
            left, right, similarity = find_similar_pairs(
                ShingleSets.unpack(list(packed)), threshold
            )
            endpoints = np.array(ids)[[left, right]]
            if every_link:
                return [endpoints.max(axis=0), endpoints.min(axis=0), similarity]
            nodes, roots = contract_to_stars(*endpoints)
            return [nodes, roots, np.full(len(nodes), np.nan)]

        def verify_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*map(as_bytes, batch.columns))
            )
            deduped_rows = (row for row, _ in groupby(rows))
            block_edges = (
                verify_block(block) for _, block in groupby(deduped_rows, itemgetter(0))
            )
            for edges in _rebatch(block_edges, 1 << 14):
                yield pa.record_batch(edges, ["doc_id", "other_id", "similarity"])

        with_shingles = tiles.join(shingle_sets, ["doc_id", "digest"]).repartition(
            "block"
        )
        sorted_tiles = with_shingles.sortWithinPartitions("block", "digest")
        blocks = sorted_tiles.select("block", "doc_id", "shingles")
        edges = blocks.mapInArrow(
            verify_blocks, "doc_id long, other_id long, similarity double"
        )
        return edges.where("doc_id != other_id")


def _assign_overlapping_tiles(members: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Assign a `block` per tile, copying some members to the next tile so components can merge."""
    n_tiles = col("n_tiles")
    primary_tile = pmod(xxhash64("digest"), n_tiles)
    overlap_tile = when(
        pmod(F.hash("digest"), 8) == 0, (primary_tile + 1) % n_tiles
    ).otherwise(primary_tile)
    tiled = broadcast_or_salted_join(members, tile_counts, col("pivot"), "inner")
    tiled = tiled.withColumn(
        "tile", explode(array_distinct(array(primary_tile, overlap_tile)))
    )
    return tiled.select(
        "doc_id", "digest", concat_ws(":", "pivot", "tile").alias("block")
    )


def _mark_largest_components(members: DataFrame, non_roots: DataFrame) -> DataFrame:
    """Add `is_settled`, which is true for members of their group's largest known component."""
    labelled = broadcast_or_salted_join(members, non_roots, col("doc_id"))
    labelled = materialize(
        labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    component_sizes = labelled.groupBy("pivot", "component_id").count()
    largest = component_sizes.groupBy("pivot").agg(
        max_by("component_id", "count").alias("largest")
    )
    marked = broadcast_or_salted_join(labelled, materialize(largest), col("pivot"))
    return marked.withColumn("is_settled", col("component_id") == col("largest"))


def _group_by_signature(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return `pivot` and `doc_id` rows such that any two similar documents share a pivot.

    Rare signatures are packed into arrays and shuffled, and use their smallest document id as the
    pivot. A signature made only of common shingles could be a hot key, so it uses the sampled pivot
    of its rarest shingle instead. Pivots are then shuffled by document in the same packed format,
    and each document drops its lowest-count groups, up to its number of spare signatures.
    """
    texts = docs.select("doc_id", encode_utf8().alias("text"))
    common_shingles, n_shingles = _broadcast_common_shingles(texts, n_words)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * (
        n_shingles // (n_partitions * _SIGNATURES_PER_BUCKET) + 1
    )

    def assign_buckets(kinds: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        bucket_indices = (hashes >> np.uint64(32)).astype(np.int64) % n_buckets
        return (kinds * n_buckets + bucket_indices).astype(np.int32)

    def compute_batch_signatures(batch: pa.RecordBatch) -> list[np.ndarray]:
        shingles, pivots = common_shingles.value
        shingle_sets = ShingleSets.of(batch["text"], n_words)
        ids = batch["doc_id"].to_numpy()
        frequency_ranks = shingles.get_indexer(shingle_sets.members.view(np.int64)) + 1
        doc_indices, hashes, min_ranks = compute_signatures(
            shingle_sets, frequency_ranks, len(shingles) + 1, threshold
        )
        is_rare = min_ranks == 0
        doc_hashes = splitmix64(ids)
        kinds = np.append(
            np.where(is_rare, _SIGNATURE, _PIVOT), np.full(len(ids), _SPARE)
        )
        bucket_hashes = np.append(
            np.where(is_rare, hashes, doc_hashes[doc_indices]), doc_hashes
        )
        keys = np.where(is_rare, hashes.view(np.int64), pivots[min_ranks])
        keys = np.append(
            keys, count_spare_signatures(shingle_sets.sizes, threshold)
        ).astype(np.int32)
        return [
            assign_buckets(kinds, bucket_hashes),
            keys,
            np.append(ids[doc_indices], ids),
        ]

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        signatures = (
            compute_batch_signatures(batch[chunk])
            for batch in batches
            for chunk in pieces(batch["text"])
        )
        return starmap(_pack_buckets, _rebatch(signatures, _SIGNATURES_PER_BATCH))

    def resolve_pivots(packed: pa.Table) -> pa.Table:
        is_signature = packed["bucket"].to_numpy() // n_buckets == _SIGNATURE
        pivots, ids = _assign_pivots(*_unpack_buckets(packed.filter(is_signature)))
        packed_pivots = _pack_buckets(
            assign_buckets(_PIVOT, splitmix64(ids)), pivots.astype(np.int32), ids
        )
        return pa.concat_tables(
            [packed.filter(~is_signature), pa.table(packed_pivots).cast(packed.schema)]
        )

    def select_groups(packed: pa.Table) -> pa.Table:
        kinds = packed["bucket"].to_numpy() // n_buckets
        return _prune_pivots(
            *(packed.filter(kinds == kind) for kind in (_PIVOT, _SPARE))
        )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        indexed = packed.withColumn("place", col("bucket") % n_buckets)
        return indexed.repartitionById(n_partitions, "place").groupBy("place")

    by_signature = group_by_bucket(
        texts.mapInArrow(compute_partition_signatures, _PACKED_BUCKET_SCHEMA)
    )
    with_pivots = by_signature.applyInArrow(
        lambda table: resolve_pivots(table.drop(["place"])), _PACKED_BUCKET_SCHEMA
    )
    return group_by_bucket(with_pivots).applyInArrow(
        select_groups, "pivot long, doc_id long"
    )


def _broadcast_common_shingles(texts: DataFrame, n_words: int) -> tuple[Broadcast, int]:
    """Return a broadcast of common shingles and their pivots, and an estimated total shingle count.

    The shingle table is bounded in size and sorted by ascending frequency. Pivots are indexed by
    frequency rank: 0 for shingles not in the table, then the table entries, then a sentinel.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                shingle_sets = ShingleSets.of(batch["text"][chunk], n_words)
                ids = np.repeat(batch["doc_id"][chunk].to_numpy(), shingle_sets.sizes)
                yield pa.record_batch(
                    [shingle_sets.members.view(np.int64), ids], ["shingle", "doc_id"]
                )

    n_docs, n_bytes = texts.select(count("*"), F.sum(length("text"))).first()
    sample_fraction = min(1.0, max(_SAMPLE_SHARE, _MIN_SAMPLE_DOCS / max(n_docs, 1)))
    sampled = texts.sample(sample_fraction, 0).mapInArrow(
        explode_shingles, "shingle long, doc_id long"
    )
    counts = sampled.groupBy("shingle").agg(
        count("*").alias("n"), F.min("doc_id").alias("pivot")
    )
    top_shingles = most_frequent(
        materialize(counts.where("n > 1")), "n", _MAX_COMMON_SHINGLES
    ).toArrow()
    ranked = top_shingles.sort_by([("n", "ascending"), ("shingle", "ascending")])
    shingles = ranked["shingle"].to_numpy()
    pivots = ranked["pivot"].to_numpy()
    lookup_table = pd.Index(shingles), np.concatenate([[0], pivots, [0]])
    return texts.sparkSession.sparkContext.broadcast(lookup_table), (n_bytes or 0) // 6


def _pack_buckets(
    buckets: np.ndarray, keys: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its keys and document ids as arrays."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_starts(buckets[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (keys, ids)
    ]
    return pa.record_batch(
        [buckets[order[starts]], *list_arrays], ["bucket", "keys", "ids"]
    )


def _unpack_buckets(packed: pa.Table) -> list[np.ndarray]:
    return [
        packed[name].combine_chunks().flatten().to_numpy() for name in ("keys", "ids")
    ]


def _assign_pivots(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivot (smallest id) and document id for each occurrence of a shared signature."""
    order = np.argsort(keys)
    ids = ids[order]
    is_run_start = run_starts(keys[order])
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    min_ids = np.minimum.reduceat(ids, starts)
    max_ids = np.maximum.reduceat(ids, starts)
    is_shared = (min_ids < max_ids)[run_ids]
    return min_ids[run_ids[is_shared]], ids[is_shared]


def _prune_pivots(packed_pivots: pa.Table, packed_spares: pa.Table) -> pa.Table:
    """Drop each document's least frequent pivots, as far as its spare signatures cover them."""
    (pivots, ids), (spare_counts, spare_doc_ids) = _unpack_buckets(
        packed_pivots
    ), _unpack_buckets(packed_spares)
    pivot_counts = (
        pd.DataFrame({"pivot": pivots, "doc_id": ids})
        .value_counts(sort=False)
        .reset_index()
    )
    pivot_counts = pivot_counts.sort_values(["count", "pivot"])
    spares_per_doc = pd.Series(spare_counts).groupby(spare_doc_ids).min()
    retained = pivot_counts[
        pivot_counts.groupby("doc_id")["count"].cumsum()
        > pivot_counts["doc_id"].map(spares_per_doc)
    ]
    return pa.table(
        {name: retained[name].to_numpy(np.int64) for name in ("pivot", "doc_id")}
    )


def _rebatch(
    batches: Iterator[list[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches to at least `min_rows` rows; the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        if len(batch[0]):
            buffer.append(batch)
            n_buffered += len(batch[0])
        if n_buffered >= min_rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, n_buffered = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]
