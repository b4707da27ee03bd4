"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are unigrams and bigrams of words and of word shapes. A shape encodes a word's character
classes and whether it repeats the previous word, which helps detect low-quality text made of unseen
words. Features are hashed into a fixed-size vector, so scoring is a single sparse dot product and
requires no shuffle.

Training follows McMahan et al. (KDD 2013). Shards are trained in parallel and their states are
averaged after each round. Shard assignment and example order are derived from text hashes, so the
model is independent of input partitioning. Duplicate examples count once.

Null or empty texts are scored using only the bias, long texts are not truncated, and duplicate rows
get identical scores. With no training examples, every score is 0.5. Empty input produces empty
output. An existing `score` column is overwritten.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from snapledger.llm.batches import as_bytes, make_text_udf, pieces, with_struct_fields
from snapledger.llm.labels import bounded_sample, sigmoid
from snapledger.llm.words import (
    PRESERVE_CASE,
    Words,
    lengths_to_offsets,
    run_starts,
    splitmix64,
)
from snapledger.sources.scratch import materialize

# Character classes that define a word's shape. Any other byte is treated as a lowercase letter.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]{}-/",
    "#$%&*+<=>@\\^_`|~",
)
_CHAR_CLASS_BITS = np.array(
    [
        next((2 << n for n, chars in enumerate(_CHAR_CLASSES) if chr(c) in chars), 1)
        for c in range(256)
    ]
)
_REPEAT_BIT = 2 << len(_CHAR_CLASSES)
_BIAS = 0


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate `alpha`, smoothing `beta`, and penalties `l1` and `l2`.

    Training runs for `rounds` rounds. Each round makes `passes` passes over every shard, and a
    shard holds about `shard_examples` examples.
    """

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.05
    rounds: int = 2
    passes: int = 2
    shard_examples: int = 1_000

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute regularized weights from the adjusted and squared gradient sums in `state`."""
        adjusted_sums, squared_sums = state
        thresholded = np.sign(adjusted_sums) * np.maximum(
            np.abs(adjusted_sums) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` in place from one sparse example."""
        adjusted_sums, squared_sums = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        new_squared_sums = squared_sums + gradient**2
        sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha
        state[:, indices] = adjusted_sums + gradient - sigma * weights, new_squared_sums


def train_quality_classifier(
    examples: DataFrame,
    hash_bits: int = 18,
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples: int = 20_000,
    max_sample_bytes: int = 100_000_000,
) -> np.ndarray:
    """Train on rows with a `text` and a 0/1 `label`, and return the 2^`hash_bits` weights.

    `max_examples` and `max_sample_bytes` limit the training sample without truncating any example.
    """
    sample, n_examples = bounded_sample(examples, max_examples, max_sample_bytes)
    shard_id = pmod("draw", n_examples // ftrl.shard_examples + 1)
    shards = materialize(sample.withColumn("shard", shard_id))
    state = np.zeros((2, 1 << hash_bits))
    for _ in range(ftrl.rounds):
        state += _average_shard_updates(shards, state, ftrl)
    return ftrl.weights(state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `score` column with the predicted probability of label 1."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        offsets, indices, values = extract_hashed_features(
            texts, len(broadcast_weights.value)
        )
        return [
            sigmoid(
                np.add.reduceat(broadcast_weights.value[indices] * values, offsets[:-1])
            )
        ]

    return with_struct_fields(docs, make_text_udf(score_batch, "score double")("text"))


def extract_hashed_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR format: row offsets, feature indices and values.

    Values are square roots of counts normalized by word count, so length alone does not affect
    the score.
    """
    words = Words.of(texts, PRESERVE_CASE)
    keys = [np.arange(len(texts)) * n_features + _BIAS]
    for tokens in (words.hashes(), splitmix64(_word_shapes(words))):
        for n in (1, 2):
            starts, ngrams = words.ngrams(tokens, n)
            indices = 1 + (ngrams % np.uint64(n_features - 1)).astype(np.int64)
            keys.append(words.owners[starts] * n_features + indices)
    sorted_keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_starts(sorted_keys))
    text_ids, indices = np.divmod(sorted_keys[starts], n_features)
    frequencies = (
        np.diff(starts, append=len(sorted_keys)) / np.maximum(words.counts, 1)[text_ids]
    )
    values = np.where(indices == _BIAS, 1.0, np.sqrt(frequencies))
    return np.searchsorted(text_ids, np.arange(len(texts) + 1)), indices, values


def _word_shapes(words: Words) -> np.ndarray:
    class_bits = _CHAR_CLASS_BITS[
        np.frombuffer(b"".join(as_bytes(words.vocabulary)), np.uint8)
    ]
    starts = lengths_to_offsets(pc.binary_length(words.vocabulary).to_numpy())[:-1]
    return (
        np.bitwise_or.reduceat(class_bits, starts)[words.ids]
        + _REPEAT_BIT * words.echoes()
    )


def _average_shard_updates(
    shards: DataFrame, state: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Train each shard independently from `state` and return the mean state delta."""

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = shard.sort_by("draw")
        texts = examples["text"].combine_chunks()
        labels = examples["label"].to_pylist()
        rows = []
        for chunk in pieces(texts):
            offsets, indices, values = extract_hashed_features(
                texts[chunk], state.shape[1]
            )
            rows += [
                (indices[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
        local_state = state.copy()
        for _ in range(ftrl.passes):
            for (indices, values), label in zip(rows, labels):
                ftrl.update(local_state, indices, values, label)
        changed = np.flatnonzero((local_state != state).any(axis=0))
        return pa.table(
            [changed, *(local_state - state)[:, changed]],
            ["slot", "adjusted", "squares"],
        )

    n_shards = shards.select("shard").distinct().count()
    by_shard = shards.repartition(max(2 * n_shards, 1), "shard").groupBy("shard")
    deltas = by_shard.applyInArrow(
        train_shard, "slot long, adjusted double, squares double"
    )
    # Sum as decimals so the result does not depend on the order in which shards finish.
    sums = [
        F.sum(col(name).cast("decimal(18,9)")).cast("double")
        for name in deltas.columns[1:]
    ]
    indices, *totals = (
        c.to_numpy() for c in deltas.groupBy("slot").agg(*sums).toArrow().columns
    )
    mean_delta = np.zeros_like(state)
    mean_delta[:, indices] = np.array(totals) / max(n_shards, 1)
    return mean_delta
