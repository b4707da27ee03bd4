"""Tests comparing token length histogram statistics with direct per-document calculations."""

from __future__ import annotations

import math
import random

from pyspark.sql.functions import col
from tokenizers import Tokenizer

from snapledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from snapledger.llm.tokenizer import make_token_counter, get_vocabulary_path
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_documents_df, make_df


def test_token_counts_match_reference_tokenizer(spark):
    reference_tokenizer = Tokenizer.from_file(
        str(get_vocabulary_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  <|endoftext|> 42\n\n",
        LONG_TEXT,
        "a" + "\n " * 600_000 + "b",
    ]
    count_tokens = make_token_counter(
        spark, get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    actual = (
        make_documents_df(spark, texts).select("doc_id", count_tokens("text")).collect()
    )
    assert [n for _, n in sorted(actual)] == [
        len(reference_tokenizer.encode(text or "")) for text in texts
    ]


def test_totals_and_quantiles_are_exact_for_every_limit(spark):
    rng = random.Random(8)
    lengths_by_group = {
        "a": [rng.randrange(3, 40) for _ in range(100)],
        None: [0, 0, 7, 7, 30],
    }
    rows = [
        (group, n or None, "clash")
        for group, lengths in lengths_by_group.items()
        for n in lengths
    ]
    docs_df = make_df(spark, rows, "source string, n int, length string")
    histogram_df = length_histogram(docs_df, col("n"), col("source"))
    assert set(map(tuple, truncated_totals(histogram_df, range(45)).collect())) == {
        (
            group,
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        for group, lengths in lengths_by_group.items()
        for limit in range(45)
    }
    percentiles = [0, 7, 40, 50, 99, 100]
    assert set(
        map(
            tuple,
            length_quantiles(histogram_df, [p / 100 for p in percentiles]).collect(),
        )
    ) == {
        (group, p / 100, sorted(lengths)[max(math.ceil(p * len(lengths) / 100), 1) - 1])
        for group, lengths in lengths_by_group.items()
        for p in percentiles
    }
    totals = {row.group: row.total_tokens for row in histogram_df.collect()}
    assert totals == {
        group: sum(lengths) for group, lengths in lengths_by_group.items()
    }
