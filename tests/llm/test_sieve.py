"""Tests that the Bloom filter has no false negatives, so prefiltered joins drop no matches."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64

from snapledger.llm.labels import join_labels
from snapledger.llm.sieve import BloomFilter
from tests.llm.corpus import make_df


@pytest.mark.parametrize("max_cells, most_strangers", [(1 << 20, 5), (500, 5_000)])
def test_no_false_negatives_and_bounded_false_positives(
    spark, max_cells, most_strangers
):
    hashed_df = spark.range(55_000).withColumn("key", xxhash64("id"))
    bloom_filter = BloomFilter.of(hashed_df.filter("id < 5000"), max_cells)
    matches = bloom_filter.passes(hashed_df.toArrow().sort_by("id")["key"].to_numpy())
    assert matches[:5_000].all() and matches[5_000:].sum() <= most_strangers


def test_joins_labels_too_large_to_broadcast(as_if_large):
    docs_df = make_df(
        as_if_large,
        [(doc_id, "") for doc_id in [None, 3, *range(50)]],
        "doc_id int, text string",
    )
    label_rows = [(3, 1), (3, 1), (4, 0), (5, 0), (5, 1), (6, None), (99, 1), (None, 1)]
    labeled_df = join_labels(
        docs_df, make_df(as_if_large, label_rows, "doc_id long, toxic int"), "toxic"
    )
    assert sorted(labeled_df.select("doc_id", "label").collect()) == [
        (3, 1),
        (3, 1),
        (4, 0),
    ]
