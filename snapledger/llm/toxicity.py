"""Toxicity classification by comparing compressed sizes under two zstandard dictionaries.

Each text is split into short windows, and each window is compressed with one dictionary trained on
toxic text and one trained on non-toxic text. A window is flagged when the toxic dictionary saves
enough bytes, and a logistic regression on the flagged and total window counts gives the
probability. The saving threshold and the regression are calibrated on out-of-fold results for all
examples.

Toxic text consists mostly of non-toxic words, so noise can easily dominate the signal. Two measures
reduce it. As in word-based compression, each word is first encoded as a word hash and a stem hash,
so short words produce matches and shared syllables do not. Both dictionaries also include the same
frequent words, and differ only in those that are significantly more frequent in their own class.

Null or empty texts have no windows and score like a short text with no flagged windows; long texts
are not truncated. Duplicate rows get equal scores and count once in training. A model trained
without toxic examples classifies nothing as toxic, and empty input gives empty output. A score
equal to the threshold counts as toxic. Scoring overwrites existing columns that share a name with
an output column; filtering preserves them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, pmod, posexplode, struct, xxhash64

from snapledger.llm.batches import (
    as_bytes,
    make_text_udf,
    encode_utf8,
    with_struct_fields,
)
from snapledger.llm.labels import bounded_sample, sigmoid
from snapledger.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    hash64,
    lengths_to_offsets,
    concat_ranges,
)
from snapledger.session import run_concurrently

_WINDOW_WORDS = 16
_STEM_BYTES = 5
_CODE_DTYPE = np.dtype("<u8")
# zstandard stores incompressible blocks raw. This padding makes every window compressible.
_TAIL_PADDING = bytes(32)

_STOCK_CODES = 256
_MIN_LIFT = 10.0
_MIN_EVIDENCE = 7.0
_PASSAGE_WORDS = 5

_FOLDS = 5
_SAVING_THRESHOLDS = np.arange(1, 9)
_RIDGE = 0.05
_NEVER_TOXIC_COEFFICIENTS = (-20.0, 0.0, 0.0)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def flag_windows(
        self, texts: pa.Array, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's window count and its flagged window count per saving threshold."""
        windows, n_windows = _encode_windows(_words(texts))
        bytes_saved = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        offsets = lengths_to_offsets(n_windows)
        return n_windows, np.stack(
            [
                np.diff(lengths_to_offsets(bytes_saved >= t)[offsets])
                for t in thresholds
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, minimum bytes saved to flag a window, and regression coefficients."""

    dictionaries: CompressionDictionaries
    min_saving: int
    curve: tuple[float, ...]


def train_toxicity(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_sample_bytes: int = 4_000_000,
    dictionary_bytes: int = 65_536,
) -> ToxicityModel:
    """Train a model on rows with a `text` and a `label` (1 for toxic, 0 for non-toxic).

    Args:
        max_examples, max_sample_bytes: per-class limits on the sample used to build the
            dictionaries. Calibration uses every example.
        dictionary_bytes: maximum size of the class-specific content in each dictionary.
    """
    fold = pmod(xxhash64(encode_utf8()), _FOLDS).alias("fold")

    def sample_class(label: int) -> pa.Table:
        class_df = examples.where(col("label") == label)
        sample_df, _ = bounded_sample(class_df, max_examples, max_sample_bytes)
        return sample_df.select("draw", "text", fold).toArrow().sort_by("draw")

    samples = run_concurrently(
        examples.sparkSession, [lambda: sample_class(1), lambda: sample_class(0)]
    )
    trainer = _DictionaryTrainer(*samples, dictionary_bytes // _CODE_DTYPE.itemsize)
    fold_dictionaries = [trainer.without(fold_index) for fold_index in range(_FOLDS)]
    min_saving, coefficients = _calibrate(
        examples.select("text", "label", fold), fold_dictionaries
    )
    return ToxicityModel(trainer.without(None), min_saving, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `n_windows`, `n_flagged` and the toxicity probability as `score`."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        n_windows, n_flagged = model.dictionaries.flag_windows(
            texts, np.array([model.min_saving])
        )
        features = _design_matrix(
            np.log1p(n_flagged[:, 0]), np.log1p(np.maximum(n_windows, 1))
        )
        return [
            n_windows,
            n_flagged[:, 0],
            sigmoid((features * model.curve).sum(axis=1)),
        ]

    schema = "n_windows long, n_flagged long, score double"
    return with_struct_fields(docs, make_text_udf(score_batch, schema)("text"))


def filter_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input schema."""
    scored_df = score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored_df.where(col("score") < threshold).select("doc.*")


def _words(texts: pa.Array) -> Words:
    lowercased = [
        text.decode(errors="replace").lower().encode() for text in as_bytes(texts)
    ]
    return Words.of(pa.array(lowercased, pa.large_binary()), LETTERS_AND_DIGITS)


def _encode_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash codes and the code count per word (two if longer than a stem)."""
    stems = pc.binary_slice(words.vocabulary, 0, _STEM_BYTES).dictionary_encode()
    stem_codes = hash64(stems.dictionary, seed=1)[stems.indices.to_numpy()]
    codes = (
        np.stack([hash64(words.vocabulary), stem_codes], axis=1)
        .astype(_CODE_DTYPE)
        .ravel()
    )
    n_codes = (1 + (pc.binary_length(words.vocabulary).to_numpy() > _STEM_BYTES))[
        words.ids
    ]
    return codes[concat_ranges(2 * words.ids, n_codes)], n_codes


def _encode_windows(words: Words) -> tuple[list[bytes], np.ndarray]:
    """Return the encoded windows of all texts in order, and the window count per text."""
    codes, n_codes = _encode_words(words)
    n_windows = -(-words.counts // _WINDOW_WORDS)
    word_offsets = _WINDOW_WORDS * concat_ranges(np.zeros_like(n_windows), n_windows)
    window_starts = (
        np.repeat(lengths_to_offsets(words.counts)[:-1], n_windows) + word_offsets
    )
    byte_offsets = (
        _CODE_DTYPE.itemsize
        * lengths_to_offsets(n_codes)[np.append(window_starts, len(n_codes))]
    )
    encoded = codes.tobytes()
    return [
        encoded[start:end] + _TAIL_PADDING
        for start, end in pairwise(byte_offsets.tolist())
    ], n_windows


def _compressed_sizes(windows: list[bytes], dictionary_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=14,
        hash_log=15,
        chain_log=15,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


class _DictionaryTrainer:
    """Builds dictionaries from document and term frequencies, optionally holding out one fold."""

    def __init__(self, toxic: pa.Table, non_toxic: pa.Table, max_codes: int) -> None:
        occurrences = [
            _extract_code_occurrences(sample) for sample in (toxic, non_toxic)
        ]
        self.codes = np.unique(np.concatenate([pdf["code"] for pdf in occurrences]))
        self.max_codes = max_codes
        self.counts = np.zeros((2, 2, _FOLDS, len(self.codes)), np.int32)
        for (doc_freq, term_freq), pdf in zip(self.counts, occurrences):
            indices = pdf["fold"], np.searchsorted(self.codes, pdf["code"])
            np.add.at(doc_freq, indices, pdf["is_first"])
            np.add.at(term_freq, indices, 1)

    def without(self, fold: int | None) -> CompressionDictionaries:
        toxic, non_toxic = self.counts[:, :, np.arange(_FOLDS) != fold].sum(axis=2)
        class_scores = _significant_log_odds(toxic, non_toxic), _significant_log_odds(
            non_toxic, toxic
        )
        shared_freq = np.where(
            sum(class_scores) > 0, 0, np.minimum(toxic[0], non_toxic[0])
        )
        shared_codes = self._best(shared_freq, _STOCK_CODES)
        return CompressionDictionaries(
            *(
                self._best(scores, self.max_codes) + shared_codes + _TAIL_PADDING
                for scores in class_scores
            )
        )

    def _best(self, scores: np.ndarray, n_codes: int) -> bytes:
        """Return the top-scoring codes with the highest last, where matches cost the fewest bytes."""
        top_indices = np.argsort(scores, kind="stable")[-n_codes:]
        return (
            self.codes[top_indices[scores[top_indices] > 0]]
            .astype(_CODE_DTYPE)
            .tobytes()
        )


def _extract_code_occurrences(sample: pa.Table) -> pd.DataFrame:
    """Return each `code` occurrence with its text's `fold` and whether it `is_first` in that text.

    Repeated passages count only at their first occurrence. Otherwise a text with many
    near-duplicates would make all of its words look characteristic of its class.
    """
    words = _words(sample["text"].combine_chunks())
    ngram_starts, ngram_hashes = words.ngrams(words.hashes(), _PASSAGE_WORDS)
    keep_mask = ~words.covered(
        ngram_starts[pd.Index(ngram_hashes).duplicated()], _PASSAGE_WORDS
    )
    codes, n_codes = _encode_words(words)
    pdf = pd.DataFrame({"code": codes, "text": np.repeat(words.owners, n_codes)})
    pdf = pdf[np.repeat(keep_mask, n_codes)]
    return pdf.assign(
        is_first=~pdf.duplicated(), fold=sample["fold"].to_numpy()[pdf["text"]]
    )


def _significant_log_odds(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return log-likelihood ratios for codes significantly overrepresented in a class, else 0."""
    (class_doc_freq, class_term_freq), (other_doc_freq, other_term_freq) = (
        class_counts,
        other_counts,
    )
    prior = (class_doc_freq.sum() + 1) / (
        class_doc_freq.sum() + other_doc_freq.sum() + 2
    )
    total_doc_freq = np.maximum(class_doc_freq + other_doc_freq, 1)
    llr = class_doc_freq * np.log(
        np.maximum(class_doc_freq, 1) / (prior * total_doc_freq)
    )
    llr += other_doc_freq * np.log(
        np.maximum(other_doc_freq, 1) / ((1 - prior) * total_doc_freq)
    )
    has_min_lift = (class_doc_freq > 2) & (
        class_term_freq * (1 - prior) >= _MIN_LIFT * other_term_freq * prior
    )
    return np.where(has_min_lift & (llr >= _MIN_EVIDENCE), llr, 0)


def _calibrate(
    examples: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the saving threshold and coefficients with the lowest loss on deduplicated examples."""

    def flag_batch(texts: pa.Array, folds: pa.Array) -> list:
        n_windows = np.zeros(len(texts), np.int64)
        n_flagged = np.zeros((len(texts), len(_SAVING_THRESHOLDS)), np.int64)
        for fold, dictionaries in enumerate(fold_dictionaries):
            indices = np.flatnonzero(folds.to_numpy() == fold)
            n_windows[indices], n_flagged[indices] = dictionaries.flag_windows(
                texts.take(indices), _SAVING_THRESHOLDS
            )
        return [np.maximum(n_windows, 1), n_flagged.tolist()]

    flags = make_text_udf(flag_batch, "n_windows long, flagged array<long>")(
        "text", "fold"
    )
    flagged_df = (
        with_struct_fields(examples, flags)
        .withColumn("text", xxhash64("text"))
        .distinct()
    )
    trials_df = flagged_df.select(
        "label", "n_windows", posexplode("flagged").alias("trial", "n_flagged")
    )
    # Binning on a log scale keeps the histogram small regardless of text count and length.
    log_bins = [
        F.round(log1p(name), 1).alias(name) for name in ("n_flagged", "n_windows")
    ]
    histogram = (
        trials_df.groupBy("trial", "label", *log_bins).count().toArrow().to_pandas()
    )
    if not histogram["label"].any():
        return int(_SAVING_THRESHOLDS[0]), _NEVER_TOXIC_COEFFICIENTS
    trials = histogram.sort_values(list(histogram.columns)).groupby("trial")
    (_, coefficients), best_trial = min(
        (_fit_logistic_regression(bins), trial) for trial, bins in trials
    )
    return int(_SAVING_THRESHOLDS[best_trial]), coefficients


def _design_matrix(log_flagged: np.ndarray, log_windows: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(log_flagged)), log_flagged, log_windows], axis=1)


def _fit_logistic_regression(
    histogram: pd.DataFrame,
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by damped Newton steps; return its loss and coefficients."""
    features = _design_matrix(
        histogram["n_flagged"].to_numpy(), histogram["n_windows"].to_numpy()
    )
    labels = histogram["label"].to_numpy()
    counts = histogram["count"].to_numpy()
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * coefficients
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(len(coefficients))
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    loss = counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefficients))
    return float(loss), tuple(coefficients.tolist())
