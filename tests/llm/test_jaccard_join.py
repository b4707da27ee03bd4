"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from snapledger.llm.components import find_non_root_members, contract_to_stars
from snapledger.llm.jaccard_join import JaccardJoin
from snapledger.llm.partenum import (
    ShingleSets,
    compute_signatures,
    find_similar_pairs,
    count_spare_signatures,
)
from snapledger.llm.words import splitmix64
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_documents_df,
    make_df,
    generate_prose,
    split_words,
)


def make_shingles(text: str | None, n: int = 5) -> frozenset[tuple[str, ...]]:
    words = split_words(text, lower=True)
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[i : i + n]) for i in starts)


def brute_force_similar_pairs(
    texts: list[str | None], threshold: float = 0.75, n: int = 5
) -> dict:
    sets = [
        (doc_id, shingles)
        for doc_id, text in enumerate(texts)
        if (shingles := make_shingles(text, n))
    ]
    overlaps = {
        (b, a): (len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(sets, 2)
    }
    similarity = {
        pair: shared / (total - shared) for pair, (shared, total) in overlaps.items()
    }
    return {pair: value for pair, value in similarity.items() if value >= threshold}


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-duplicates around the threshold, an overlap chain, exact duplicates and boilerplate."""
    rng = random.Random(7)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_prose(rng, 1)
        return " ".join(words)

    original = generate_prose(rng, 120)
    chain_words = generate_prose(rng, 400).split()
    boilerplate = generate_prose(rng, 30)
    corpus = [replace_random_words(original, rng.randrange(7)) for _ in range(70)]
    corpus += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)]
    corpus += [
        f"{boilerplate} {generate_prose(rng, rng.randrange(14))}" for _ in range(30)
    ]
    corpus += [" ".join(chain_words[:n]) for n in (4, 5, 6, 7, 8, 52, 68, 69)]
    corpus += [
        "Two  words",
        "two\nWORDS",
        *[generate_prose(rng, 60)] * 20,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "session, tile_sets", [("spark", 1024), ("spark", 4), ("as_if_large", 16)]
)
def test_components_match_brute_force(request, texts, session, tile_sets):
    docs = make_documents_df(request.getfixturevalue(session), texts)
    actual = JaccardJoin(tile_sets=tile_sets).components(docs).sort("doc_id").collect()
    assert [row.n_shingles for row in actual] == [
        len(make_shingles(text)) for text in texts
    ]
    assert [row.component_id for row in actual] == label_connected_components(
        len(texts), brute_force_similar_pairs(texts)
    )


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark, texts):
    actual = (
        JaccardJoin(0.5, 3, tile_sets=8)
        .pairs(make_documents_df(spark, texts))
        .collect()
    )
    sets = [make_shingles(text, 3) for text in texts]
    canonical_ids = [sets.index(shingles) for shingles in sets]
    expected = {
        (left, right): similarity
        for (left, right), similarity in brute_force_similar_pairs(
            texts, 0.5, 3
        ).items()
        if canonical_ids[right] == right and canonical_ids[left] in (left, right)
    }
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


def test_deduplicate_handles_edge_cases_and_column_name_collisions(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (9, "A b"),
        (-3, LONG_TEXT),
        (2**40, LONG_TEXT + " more"),
    ]
    rows += [(None, "a b"), (None, "a b"), (6, None), (7, None), (8, "")]
    docs = make_df(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit(name) for name in ("join_key", "count", "pivot", "size")}
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted((row.doc_id or 0, *row[2:]) for row in deduplicated.collect())
    assert actual == [
        (n, "join_key", "count", "pivot", "size") for n in (-3, 0, 0, 5, 6, 7, 8)
    ]


def test_documents_sharing_only_boilerplate_are_not_candidates(spark):
    rng = random.Random(3)
    boilerplate = generate_prose(rng, 60)
    docs = make_documents_df(
        spark, [f"{generate_prose(rng, 150)} {boilerplate}" for _ in range(300)]
    )
    _, members, _ = JaccardJoin()._candidates(docs)
    assert members.isEmpty()


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from(["1/2", "3/4", "9/10", "1"]),
    st.data(),
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    n_shared, split_ratio, threshold_str, data
):
    threshold = Fraction(threshold_str)
    seed = data.draw(st.integers(0, 2**40))
    n_union = int(n_shared / threshold)
    members = splitmix64(np.arange(n_union) + seed)
    split_index = n_shared + round((n_union - n_shared) * split_ratio)
    pair = [members[:split_index], np.append(members[:n_shared], members[split_index:])]
    sets = ShingleSets(
        np.concatenate(pair), np.array([len(shingles) for shingles in pair])
    )
    n_levels = data.draw(st.integers(1, 4))
    frequency_levels = (splitmix64(sets.members) % np.uint64(n_levels)).astype(np.int64)
    set_ids, hashes, _ = compute_signatures(sets, frequency_levels, n_levels, threshold)
    shared = np.intersect1d(hashes[set_ids == 0], hashes[set_ids == 1])
    assert len(shared) > count_spare_signatures(sets.sizes, threshold).sum()


@settings(deadline=None)
@given(st.lists(st.text("aAb \n", max_size=30), max_size=12))
def test_similar_pairs_within_block_match_brute_force(block):
    left, right, similarity = find_similar_pairs(
        ShingleSets.of(to_binary_array(block), 2), Fraction(1, 2)
    )
    assert dict(zip(zip(right, left), similarity)) == brute_force_similar_pairs(
        block, 0.5, 2
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_star_contraction_preserves_components(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = {
        node: root
        for node, root in enumerate(label_connected_components(20, edges))
        if root != node
    }
    assert dict(zip(nodes, roots)) == expected


def test_small_graphs_are_contracted_by_multiple_tasks(spark):
    partition_mask = spark.sparkContext.accumulator(0)

    def record_partition(batches):
        partition_mask.add(1 << TaskContext.get().partitionId())
        yield from batches

    edges = spark.range(40, numPartitions=4).select(
        "id", (col("id") + 2).alias("other")
    )
    result = find_non_root_members(edges.mapInArrow(record_partition, edges.schema))
    assert sorted(result.collect()) == [(node, node % 2) for node in range(2, 42)]
    assert partition_mask.value == 0b1111
