"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from snapledger.llm.batches import as_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Tokenization modes, as `bytes.translate` tables that map word separators to spaces.
PRESERVE_CASE = _make_separator_table(string.whitespace.encode())
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = _make_separator_table(
    bytes(c for c in range(128) if not chr(c).isalnum())
).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order as flat arrays.

    Attributes:
        vocabulary: the distinct words.
        ids: each word's index in `vocabulary`.
        owners: the index of the text that each word belongs to.
        starts, ends: each word's byte range within its text.
        counts: the word count of each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Tokenize non-null binary texts using one of the translation tables above."""
        joined = b" ".join([b"", *as_bytes(texts), b""]).translate(translation_table)
        is_word_byte = np.frombuffer(joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(joined))),
            pa.py_buffer(joined),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(boundaries), 2)
        ).dictionary_encode()
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        counts = np.diff(np.searchsorted(starts, text_starts))
        base_offsets = np.repeat(text_starts[:-1], counts)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            ids,
            text_indices,
            starts - base_offsets,
            ends - base_offsets,
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash64(self.vocabulary)[self.ids]

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each word n-gram that lies within a single text."""
        n_ngrams = max(len(hashes) - n + 1, 0)
        ngram_hashes = hashes[:n_ngrams].copy()
        for offset in range(1, n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += hashes[offset : offset + n_ngrams]
        ngram_starts = np.flatnonzero(self.owners[:n_ngrams] == self.owners[n - 1 :])
        return ngram_starts, splitmix64(ngram_hashes[ngram_starts] + np.uint64(n))

    def covered(self, ngram_starts: np.ndarray, n: int) -> np.ndarray:
        """Return a mask of the words in the given n-grams. Start indices must be distinct."""
        deltas = np.zeros(len(self.ids) + 1, np.int32)
        deltas[ngram_starts] += 1
        deltas[ngram_starts + n] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def echoes(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        return (np.diff(self.ids, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )


def hash64(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each binary value, deterministic across processes."""
    hashes = map(xxh3_64_intdigest, as_bytes(values), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 step, with its published constants, to 64-bit integers."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start
