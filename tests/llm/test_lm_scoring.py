"""Tests for lattice likelihoods against exhaustive enumeration of segmentations."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from snapledger.llm.lattice import PieceModel
from snapledger.llm.lm_scoring import fit_language_model, score_likelihood
from snapledger.llm.tokenizer import get_vocabulary_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_documents_df,
    generate_prose,
    split_words,
)

SMALL_MODEL = PieceModel(
    {b" a": 5, b"a": 4, b"b": 3, b"ab": 2, b"bab": 1, b" aba": 1, "é".encode(): 1}
)


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(SMALL_MODEL.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("abéz", min_size=1, max_size=7), max_size=5))
def test_forward_backward_sums_over_all_segmentations(words):
    log_likelihoods = []
    expected_counts = np.zeros(len(SMALL_MODEL.pieces))
    for count, word in enumerate(words, 1):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        path_probs = [math.exp(SMALL_MODEL.log_probs[path].sum()) for path in paths]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    assert SMALL_MODEL.log_likelihoods(to_binary_array(words)) == pytest.approx(
        log_likelihoods
    )
    assert SMALL_MODEL.expected_uses(
        to_binary_array(words), np.arange(len(words)) + 1
    ) == pytest.approx(expected_counts)


def test_edge_case_scores_are_independent_of_broadcast_vocabulary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ABA ab ab\nbab",
        "ab " * 300_000,
        "ab" * 5_000,
        LONG_TEXT[:50_000],
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"row": lit("mine"), "score": lit("old")}
    )
    docs = docs.union(docs)
    model = fit_language_model(docs, col("doc_id") % 2 == 0, SMALL_MODEL)
    rows = sorted(score_likelihood(docs, model, n_frequent=1).collect())
    assert rows == sorted(score_likelihood(docs.repartition(3), model).collect())
    for row in rows:
        word_log_probs = model.pieces.log_likelihoods(
            to_binary_array(split_words(texts[row.doc_id], lower=True))
        )
        assert row.score == pytest.approx(
            (word_log_probs.sum() + model.pieces.log_end) / math.log(10)
        )
        assert (row.n_tokens, row.row) == (len(word_log_probs) + 1, "mine")
    assert len(rows) == 2 * len(texts)


def test_training_raises_likelihood_of_held_out_in_domain_text(spark):
    rng = random.Random(9)
    texts = [generate_prose(rng, 100) for _ in range(100)]
    docs = make_documents_df(
        spark, [*texts, "".join(rng.sample(texts[-1], len(texts[-1])))]
    )
    vocabulary = PieceModel.from_sentencepiece(
        get_vocabulary_path("piece_bpe_32k.model")
    )
    scores = []
    for is_training in (lit(None).cast("boolean"), col("doc_id") < 99):
        model = fit_language_model(docs, is_training, vocabulary)
        total_prob = np.exp(model.pieces.log_probs).sum() + math.exp(
            model.pieces.log_end
        )
        assert total_prob == pytest.approx(1)
        scores.append(
            dict(score_likelihood(docs, model).select("doc_id", "score").collect())
        )
    before, after = scores
    assert after[99] > before[99] and after[99] > after[100]
