"""Score document likelihood under a subword model, marginalised over all segmentations.

Texts are split on ASCII whitespace, with A to Z lower-cased. No piece spans two words, so a
document's lattice is a chain of word lattices and each distinct word is scored once for the whole
corpus. The pretrained vocabulary's scores are first adapted to the training documents by
expectation maximisation (EM).

The word table grows with the corpus and is never collected to the driver. Its most frequent rows,
which are the hot keys, are broadcast, and the remaining words are looked up with a join.

A text without words is scored as a single end-of-text token. Duplicate rows all count in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    raise_error,
    struct,
)

from snapledger.functions.columns import is_true
from snapledger.llm.batches import (
    make_text_udf,
    pieces,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from snapledger.llm.joins import most_frequent
from snapledger.llm.lattice import PieceModel
from snapledger.llm.words import LOWER_CASE, Words, hash64, lengths_to_offsets
from snapledger.sources.scratch import materialize

_COUNT_CHUNK_BYTES = 1 << 22
# Logarithms are summed in fixed point with this unit, so results do not depend on summation order.
_LOG_UNIT = 2.0**-32
_TERMS = ("n_known", "log_count", "log_prob")


@dataclass(frozen=True)
class LanguageModel:
    """A subword model with counts and log probabilities for every word in a corpus.

    Attributes:
        lexicon: each `word` with its `key` (a hash), its count in all documents (`n_all`) and in
            training documents (`n_training`), and its base-10 `log_prob`.
        n_texts: the number of training documents.
    """

    pieces: PieceModel
    lexicon: DataFrame
    n_texts: int


def fit_language_model(
    docs: DataFrame, is_training: Column, base_model: PieceModel, n_iterations: int = 2
) -> LanguageModel:
    """Fit on the documents where `is_training` is true, and build a lexicon for all of `docs`.

    With zero EM iterations or no training documents, the scores of `base_model` are unchanged.
    """
    texts = docs.select(
        encode_utf8().alias("text"), is_true(is_training).alias("is_training")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, n_all long, n_training long"
    )
    sums = [F.sum(name).alias(name) for name in ("n_all", "n_training")]
    word_counts = materialize(partial_counts.groupBy("word").agg(*sums))
    n_texts = texts.where("is_training").count()
    model = base_model
    for _ in range(n_iterations):
        model = base_model.reweighted(
            _expected_piece_counts(word_counts.where("n_training > 0"), model), n_texts
        )

    def hash_and_score(words: pa.Array) -> list[np.ndarray]:
        return [
            hash64(words).view(np.int64),
            model.log_likelihoods(words) / math.log(10),
        ]

    lexicon = with_struct_fields(
        word_counts, make_text_udf(hash_and_score, "key long, log_prob double")("word")
    )
    return LanguageModel(model, materialize(lexicon), n_texts)


def score_likelihood(
    docs: DataFrame, model: LanguageModel, n_frequent: int = 500_000
) -> DataFrame:
    """Score documents covered by the model's lexicon, replacing `text` with these columns.

    - `score`: the log10 probability of the text;
    - `base_score`: the same under a baseline word-level model with add-one smoothing;
    - `n_tokens`: the word count plus one end-of-text token, of which `n_known` occur in training;
    - `train_tokens`: the total token count of the training documents.

    `n_frequent` limits the broadcast size and does not affect the result. Words are looked up by
    their 64-bit hash, and a word missing from the lexicon fails the job.
    """
    word_stats = model.lexicon.select(
        "key",
        "n_all",
        (col("n_training") > 0).cast("long").alias("n_known"),
        F.round(log10(col("n_training") + 1) / _LOG_UNIT)
        .cast("long")
        .alias("log_count"),
        F.round(col("log_prob") / _LOG_UNIT).cast("long").alias("log_prob"),
    )
    row_id_col, frequent_col, rare_col = (
        unique_column_name(docs, base_name) for base_name in ("row", "frequent", "rare")
    )
    frequent_sums = docs.withColumn(
        frequent_col, _sum_frequent_words(word_stats, n_frequent)
    ).drop("text")
    frequent_sums = materialize(
        frequent_sums.withColumn(row_id_col, monotonically_increasing_id())
    )
    rare_words = frequent_sums.select(
        col(row_id_col).alias("row"), explode(f"{frequent_col}.rare").alias("key")
    )
    missing_word_error = raise_error(
        "the language model was not prepared for these documents"
    )
    sums = struct(
        *(F.sum(coalesce(name, missing_word_error)).alias(name) for name in _TERMS)
    )
    rare_sums = (
        rare_words.join(word_stats, "key", "left")
        .groupBy("row")
        .agg(sums)
        .toDF(row_id_col, rare_col)
    )
    n_known, log_count, log_prob = (
        col(frequent_col)[name] + coalesce(col(rare_col)[name], lit(0))
        for name in _TERMS
    )

    has_end_token = int(model.n_texts > 0)
    training_words = model.lexicon.where("n_training > 0")
    n_distinct, n_words = training_words.select(count("*"), F.sum("n_training")).first()
    train_tokens = (n_words or 0) + model.n_texts
    log_total = math.log10(train_tokens + n_distinct + has_end_token + 1)
    n_tokens = col(frequent_col)["n_words"] + 1
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": n_known + has_end_token,
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": log_count * _LOG_UNIT
        + math.log10(model.n_texts + 1)
        - n_tokens * log_total,
        "score": log_prob * _LOG_UNIT + model.pieces.log_end / math.log(10),
    }
    return (
        frequent_sums.join(rare_sums, row_id_col, "left")
        .withColumns(output_cols)
        .drop(row_id_col, frequent_col, rare_col)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], _COUNT_CHUNK_BYTES):
            words = Words.of(batch["text"][chunk], LOWER_CASE)
            is_training = batch["is_training"][chunk].to_numpy(zero_copy_only=False)[
                words.owners
            ]
            n_all = np.bincount(words.ids)
            counts = [n_all, np.bincount(words.ids[is_training], minlength=len(n_all))]
            vocabulary = words.vocabulary.cast(pa.binary())
            yield pa.record_batch(
                [vocabulary, *counts], ["word", "n_all", "n_training"]
            )


def _expected_piece_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    def count_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.pieces))
        for batch in batches:
            piece_counts += model.expected_uses(
                batch["word"], batch["n_training"].to_numpy()
            )
        yield pa.record_batch(
            [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]],
            ["piece", "uses"],
        )

    partial_counts = word_counts.select("word", "n_training").mapInArrow(
        count_partition_pieces, "piece long, uses double"
    )
    piece_ids, totals = (
        c.to_numpy()
        for c in partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(piece_ids, totals, len(model.pieces))


def _sum_frequent_words(word_stats: DataFrame, n_frequent: int) -> Column:
    """Return a struct of each text's `n_words`, frequent-word sums and `rare` word keys."""
    top_words = most_frequent(word_stats, "n_all", n_frequent).toArrow()
    # Append a zero so that lookup misses (index -1) contribute nothing to the sums.
    values = [np.append(top_words[name].to_numpy(), 0) for name in _TERMS]
    broadcast_stats = word_stats.sparkSession.sparkContext.broadcast(
        (pd.Index(top_words["key"].to_numpy()), values)
    )

    def sum_word_stats(texts: pa.Array) -> list:
        frequent_keys, columns = broadcast_stats.value
        words = Words.of(texts, LOWER_CASE)
        keys = hash64(words.vocabulary).view(np.int64)
        indices = frequent_keys.get_indexer(keys)[words.ids]
        offsets = lengths_to_offsets(words.counts)
        sums = [
            np.diff(lengths_to_offsets(column[indices])[offsets]) for column in columns
        ]
        rare_offsets = pa.array(lengths_to_offsets(indices < 0)[offsets], pa.int32())
        rare_keys = pa.ListArray.from_arrays(rare_offsets, keys[words.ids[indices < 0]])
        return [words.counts, *sums, rare_keys]

    schema = (
        "n_words long, n_known long, log_count long, log_prob long, rare array<long>"
    )
    return make_text_udf(sum_word_stats, schema)("text")
