"""Tests for hash thresholds against sorting, and source targets against iterative reallocation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from snapledger.llm import mixing
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_df, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        scale = budget / sum(weights[source] for source in uncapped)
        capped = {s for s in uncapped if scale * weights[s] > max_epochs * sizes[s]}
        targets |= {s: min(scale * weights[s], max_epochs * sizes[s]) for s in uncapped}
        budget -= sum(targets[source] for source in capped)
        uncapped = uncapped - capped if capped else set()
    return targets


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_threshold_samples_match_sorting_and_are_nested_across_budgets(
    request, session
):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    sources = ["hot"] * 40 + ["tiny", "unweighted", None, None, None, "b", "b", "b"]
    rows = [(n, rng.choice(sources), rng.randrange(50)) for n in range(20_000)]
    docs = make_df(
        spark, [*rows, (-1, "blank", 0)], "doc_id long, source string, tokens int"
    )
    weights = {
        "hot": 1.0,
        "tiny": 5.0,
        None: 1.0,
        "b": 0.5,
        "blank": 1.0,
        "absent": 9.0,
    }
    docs = docs.withColumn("text", lit(""))
    inventory = mixing.build_inventory(docs, col("tokens"), mixing.sampling_hash())
    plan = mixing.plan_mix(
        inventory,
        make_df(spark, list(weights.items()), WEIGHTS_SCHEMA),
        [0.1, 1.0, 4.0],
    )
    sizes = Counter(blank=0)
    for _, source, size in rows:
        sizes[source] += size
    previous_copies = Counter()
    for budget in (0.1, 1.0, 4.0):
        targets = compute_expected_targets(sizes, weights, budget * sum(sizes.values()))
        cumulative_sizes = Counter()
        for row in (
            mixing.assign_copies(inventory, plan, col("draw"), budget)
            .sort("draw")
            .collect()
        ):
            assert abs(row.target - targets[row.source]) < 1e-6
            epochs, remainder = divmod(row.target, max(row.source_size, 1))
            has_extra_copy = cumulative_sizes[row.source] + row.size / 2 <= remainder
            assert row.size == 0 or row.copies == epochs + has_extra_copy
            assert previous_copies[row.doc_id] <= row.copies <= 3
            cumulative_sizes[row.source] += row.size
            previous_copies[row.doc_id] = row.copies


def test_mix_upsamples_edge_case_rows_and_preserves_input_columns(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    rows = [(None, text, None) for text in texts]
    docs = make_df(spark, rows * 2, "doc_id long, text string, source string")
    docs = docs.withColumns(
        {name: lit(name) for name in ("size", "copies", "doc", "epoch")}
    )
    mixed = mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, [1]), budget=2.0
    )
    expected = {
        (*row, "size", "copies", "doc", epoch): 2 for row in rows for epoch in (1, 2)
    }
    assert Counter(map(tuple, mixed.collect())) == expected
    word_counts = docs.select("text", mixing.word_count()).collect()
    assert all(n_words == len(split_words(text)) for text, n_words in word_counts)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_df(
        spark, [(source,) for source in ["é", None, "a", "Z", "a", ""]], "source string"
    )
    weights = dict(mixing.assign_cyclic_weights(docs, [1, 2, 3]).collect())
    assert weights == {"": 1, "Z": 2, "a": 3, "é": 1, None: 2}
