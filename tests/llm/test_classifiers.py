"""Tests for the toxicity and quality classifiers on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from snapledger.llm.labels import bounded_sample, join_labels
from snapledger.llm.quality_classifier import (
    FtrlConfig,
    score_quality,
    train_quality_classifier,
)
from snapledger.llm.toxicity import filter_toxicity, score_toxicity, train_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_junk_text,
    generate_prose,
    with_insults,
)

EXAMPLES_SCHEMA = "text string, label int"


def toxic_and_ordinary(seed: int, n_rows: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randrange(30, 200)) for _ in range(n_rows)]
    return [
        (text, 0) if n % 5 else (with_insults(rng, text), 1)
        for n, text in enumerate(texts)
    ]


def good_and_junk(seed: int, n_rows: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    word_counts = [rng.randrange(20, 120) for _ in range(n_rows)]
    return [
        (generate_prose(rng, n), 1) if n % 5 else (generate_junk_text(rng, n), 0)
        for n in word_counts
    ]


MODELS = pytest.mark.parametrize(
    "made, train, score",
    [
        (toxic_and_ordinary, train_toxicity, score_toxicity),
        (good_and_junk, train_quality_classifier, score_quality),
    ],
)


@MODELS
def test_classifies_held_out_texts_regardless_of_partitioning(
    spark, made, train, score
):
    examples = make_df(spark, made(1, 1200) + [(None, 0), ("", 1)], EXAMPLES_SCHEMA)
    holdout = make_df(spark, made(2, 300), EXAMPLES_SCHEMA)
    rows = sorted(score(holdout, train(examples)).collect())
    assert sum((row.score >= 0.5) == row.label for row in rows) >= 297
    retrained_model = train(examples.union(examples).repartition(5))
    assert sorted(score(holdout.repartition(3), retrained_model).collect()) == rows


@MODELS
@pytest.mark.parametrize("n_examples", [0, 1, 100])
def test_scores_edge_case_texts_with_little_or_no_training_data(
    spark, made, train, score, n_examples
):
    model = train(make_df(spark, made(1, n_examples), EXAMPLES_SCHEMA))
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT])
    docs = docs.withColumns({"score": lit("old"), "result": lit("mine")})
    rows = score(docs, model).sort("doc_id").collect()
    assert all(0 <= row.score <= 1 and row.result == "mine" for row in rows)
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[-1].score == rows[-2].score
    )


def test_detects_uppercase_toxicity_at_end_of_long_text(spark):
    rng = random.Random(3)
    model = train_toxicity(make_df(spark, toxic_and_ordinary(1, 600), EXAMPLES_SCHEMA))
    clean = generate_prose(rng, 20_000)
    docs = make_documents_df(
        spark, [clean, f"{clean} {with_insults(rng, clean).upper()}", None]
    )
    filtered = filter_toxicity(docs.withColumn("score", lit("mine")), model).drop(
        "text"
    )
    assert sorted(map(tuple, filtered.collect())) == [(0, "mine"), (2, "mine")]


def test_ftrl_update_matches_published_formula():
    ftrl = FtrlConfig(alpha=0.5, beta=1.0, l1=0.1, l2=2.0)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state == pytest.approx(np.array([[-0.5, 0, -0.05], [0.25, 0, 0.0025]]))
    assert ftrl.weights(state) == pytest.approx([0.4 / 5, 0, 0])
    ftrl.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-0.08))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (math.hypot(0.5, gradient) - 0.5) * 0.16
    )


def test_join_labels_drops_conflicting_and_invalid_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (99, 1),
    ]
    labels = make_df(spark, label_rows, "doc_id long, toxic int")
    labeled = join_labels(make_documents_df(spark, list("abcde")), labels, "toxic")
    assert sorted(map(tuple, labeled.collect())) == [(0, "a", 1), (4, "e", 0)]


@pytest.mark.parametrize(
    "max_rows, max_bytes, expected", [(5, 999, 5), (99, 43, 10), (99, 999, 30)]
)
def test_bounded_sample_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, expected
):
    examples = make_df(spark, [(f"{n:04}", 1) for n in range(30)] * 2, EXAMPLES_SCHEMA)
    sample, n_rows = bounded_sample(examples, max_rows, max_bytes)
    assert sample.count() == n_rows == expected
