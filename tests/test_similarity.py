"""Test the similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from snapledger.functions.text import distinct_words
from snapledger.operators.similarity import _candidates, find_similar_pairs
from tests.compare import assert_same_rows
from tests.tables import make_df


def make_overlapping_sets():
    """Yield variants of base sets of 1 to 70 words by randomly dropping and adding words."""
    rng = Random(4)
    vocabulary = [f"w{i}" for i in range(120)]
    for size in [*range(1, 30), 45, 70]:
        base_words = rng.sample(vocabulary, size)
        for _ in range(8):
            sampled_words = rng.sample(base_words, size - rng.randrange(size // 3 + 1))
            yield {
                *sampled_words,
                *rng.sample(vocabulary, rng.choice([0, 0, 1, size // 5])),
            }


@pytest.mark.parametrize(("threshold", "min_words"), [(0.7, 3), (0.5, 1), (1.0, 2)])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold, min_words):
    sets = dict(enumerate(make_overlapping_sets()))
    rows = [(0, key, "new" if key % 2 else "old", " ".join(sets[key])) for key in sets]
    texts_df = make_df(spark, "block int, id int, side string, text string", rows)
    tokenized_df = texts_df.withColumn("words", distinct_words(col("text")))
    expected = []
    for old_id, new_id in product(range(0, len(sets), 2), range(1, len(sets), 2)):
        similarity = len(sets[old_id] & sets[new_id]) / len(sets[old_id] | sets[new_id])
        if (
            similarity >= threshold
            and min(len(sets[old_id]), len(sets[new_id])) >= min_words
        ):
            expected.append((0, old_id, new_id, similarity))
    actual = find_similar_pairs(
        tokenized_df, ["block"], "id", threshold, min_words
    ).collect()
    assert_same_rows(actual, expected)
    assert len(actual) > 10


def test_candidate_count_scales_linearly_with_rows_for_long_texts(spark):
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(1_000)]
    texts = [rng.sample(vocabulary, 23) for _ in range(1_000)]
    rows = [(0, "old", key, words[:20]) for key, words in enumerate(texts)]
    rows += [(0, "new", key, words[3:]) for key, words in enumerate(texts)]
    sets_df = spark.createDataFrame(
        rows, "block int, side string, set_id int, words array<string>"
    )
    candidates = _candidates(sets_df, ["block"], 0.7, 3).collect()
    assert (
        990
        <= sum(old_id == new_id for _, old_id, new_id in candidates)
        <= len(candidates)
        <= 1_020
    )
