"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets with high Jaccard similarity have a small Hamming distance. Shingles are hashed into
partitions of three cells each, and a set gets one signature for every pair of cells in every
partition. One differing shingle leaves one of a partition's three signatures unchanged, so it takes
two to change them all. With enough partitions, similar sets are guaranteed to share a signature.
The number required depends on set size, so each size band has its own partitioning, and a pair is
matched in the band of its larger set.

Empty or boilerplate-only signatures would produce false candidate pairs. To avoid this, each band
has surplus partitions and a prefix filter is applied: each set sorts its signatures rarest first
and keeps a prefix just long enough that the allowed differences cannot change all of it. The order
is global, so both sets of a similar pair retain their first shared signature. An extra margin
retains the next shared signatures too, which distinguishes similar pairs from chance collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from snapledger.llm.words import (
    LOWER_CASE,
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
)

_CELLS = 3
_SUBSETS = tuple(combinations(range(_CELLS), _CELLS - 1))

# With this surplus, a set needs no boilerplate signatures if half its shingles are unique to it.
_SURPLUS_FACTOR = 1.75
_SURPLUS_PARTITIONS = 16
_MIN_INFORMATIVE_SHINGLES = 3
_MARGIN = 0.2

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated in `members` with lengths in `sizes`."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> ShingleSets:
        """Build each text's set of lowercase shingles of `n_words` words.

        A shorter text yields a single shingle, or none if it has no words.
        """
        words = Words.of(texts, LOWER_CASE)
        hashes = words.hashes()
        counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
        widths = np.minimum(words.counts, n_words)
        members = np.empty(counts.sum(), np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            starts, ngrams = words.ngrams(hashes, width)
            has_width = widths == width
            members[np.repeat(has_width, counts)] = ngrams[
                has_width[words.owners[starts]]
            ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            members[start:end].sort()
        is_first = run_starts(members)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(members[is_first], np.diff(lengths_to_offsets(is_first)[offsets]))

    @classmethod
    def unpack(cls, packed: list[bytes]) -> ShingleSets:
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 8
        return cls(np.frombuffer(b"".join(packed), np.uint64), sizes)

    def pack(self) -> list[bytes]:
        """Serialize each set to bytes. Equal sets produce identical bytes."""
        return [
            self.members[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]


def compute_signatures(
    sets: ShingleSets,
    frequencies: np.ndarray,
    empty_frequency: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and frequency of each signature that passes the prefix filter.

    Args:
        frequencies: a frequency score per member, 0 for rare shingles. A signature takes the score
            of its rarest shingle. No pair is missed as long as scores depend only on the shingle.
        empty_frequency: the score of an empty signature, which must exceed all other scores.
    """
    set_ids, bands, max_distances = _assign_size_bands(sets.sizes, threshold)
    base_partitions = (
        _SURPLUS_FACTOR * _differences_per_member(threshold) / 2 * 2.0**bands
    )
    n_cells = _CELLS * (base_partitions.astype(np.int64) + _SURPLUS_PARTITIONS)
    offsets = lengths_to_offsets(n_cells)
    sizes = sets.sizes[set_ids]

    member_indices = concat_ranges(lengths_to_offsets(sets.sizes)[set_ids], sizes)
    members = sets.members[member_indices]
    frequencies = frequencies[member_indices]
    cells = (members % np.repeat(n_cells, sizes).astype(np.uint64)).astype(np.int64)
    cells += np.repeat(offsets[:-1], sizes)
    hash_sums = np.zeros(offsets[-1], np.uint64)
    min_freqs = np.full(offsets[-1], empty_frequency)
    np.add.at(hash_sums, cells, members)
    np.minimum.at(min_freqs, cells, frequencies)
    hash_sums = _combine_subsets(np.add, hash_sums)
    min_freqs = _combine_subsets(np.minimum, min_freqs)
    n_rare = _combine_subsets(
        np.add, np.bincount(cells[frequencies == 0], minlength=offsets[-1])
    )
    ranks = min_freqs + np.maximum(_MIN_INFORMATIVE_SHINGLES - n_rare, 0)

    # Changing a partition's first signature costs one difference; changing its last costs another.
    cost = np.zeros(ranks.shape, np.int64)
    partitions = np.arange(len(ranks))
    cost[partitions, ranks.argmin(axis=1)] = 1
    cost[partitions, _CELLS - 1 - ranks[:, ::-1].argmax(axis=1)] = 1
    set_band_ids = np.repeat(np.arange(len(set_ids)), n_cells)
    order = np.argsort(
        set_band_ids * (ranks.max(initial=0) + 1) + ranks.ravel(), kind="stable"
    )
    cumulative_cost = lengths_to_offsets(cost.ravel()[order])
    limits = cumulative_cost[offsets[:-1]] + max_distances + _margin(sizes, threshold)
    selected = order[cumulative_cost[:-1] <= np.repeat(limits, n_cells)]

    set_band_ids = set_band_ids[selected]
    positions = (bands[set_band_ids] << 48) + selected - offsets[set_band_ids]
    return (
        set_ids[set_band_ids],
        hash_sums.ravel()[selected] + splitmix64(positions),
        min_freqs.ravel()[selected],
    )


def count_spare_signatures(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many retained signatures each set can skip without missing a similar set."""
    return _margin(sizes * threshold.numerator // threshold.denominator, threshold) // 2


def _margin(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (_MARGIN * _differences_per_member(threshold) * sizes).astype(np.int64)


def _differences_per_member(threshold: Fraction) -> float:
    return float(2 * (1 - threshold) / (1 + threshold))


def _assign_size_bands(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each set to every size band from its own up to that of its largest possible match.

    Returns the set index, band and maximum Hamming distance for each assignment.
    Band b covers sizes in (2^(b-1), 2^b].
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_match_sizes = sizes * denominator // numerator
    min_bands, max_bands = (
        np.frexp(size - 1.0)[1].astype(np.int64) for size in (sizes, max_match_sizes)
    )
    n_bands = np.where(sizes > 0, max_bands - min_bands + 1, 0)
    set_ids = np.repeat(np.arange(len(sizes)), n_bands)
    bands = concat_ranges(min_bands, n_bands)
    combined_sizes = sizes[set_ids] + np.minimum(max_match_sizes[set_ids], 1 << bands)
    return (
        set_ids,
        bands,
        combined_sizes * (denominator - numerator) // (denominator + numerator),
    )


def _combine_subsets(combine: np.ufunc, cells: np.ndarray) -> np.ndarray:
    """Combine cell values into a matrix with one row per partition and one column per subset."""
    return np.stack(
        [combine(cells[a::_CELLS], cells[b::_CELLS]) for a, b in _SUBSETS], axis=1
    )


def find_similar_pairs(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Verify a bounded block of candidates using exact Jaccard similarity.

    Returns the left index, right index and similarity of each pair at or above `threshold`.
    """
    numerator, denominator = threshold.as_integer_ratio()
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    order = np.argsort(sets.members)
    members = sets.members[order]
    set_ids = set_ids[order]
    # Shingles unique to one set are in no intersection, so prune sets that have too many of them.
    is_first = run_starts(members)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    n_shared = np.bincount(set_ids[is_shared], minlength=len(sets.sizes))
    is_candidate = n_shared * denominator >= np.maximum(sets.sizes, 1) * numerator
    is_needed = is_shared & is_candidate[set_ids]
    candidates = np.flatnonzero(is_candidate)
    rows = (np.cumsum(is_candidate) - 1)[set_ids[is_needed]]
    columns = np.cumsum(run_starts(members[is_needed])) - 1

    overlaps = np.zeros((len(candidates), len(candidates)), np.int32)
    n_columns = int(columns.max(initial=-1)) + 1
    width = max(min(n_columns, _MATRIX_CELLS // max(len(candidates), 1)), 1)
    for start in range(0, n_columns, width):
        block = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(candidates), width), np.float32)
        incidence[rows[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    sizes = sets.sizes[candidates]
    left, right = np.nonzero(np.triu(overlaps >= sizes * numerator // denominator, 1))
    intersection = overlaps[left, right].astype(np.int64)
    union = sizes[left] + sizes[right] - intersection
    is_match = intersection * denominator >= union * numerator
    return (
        candidates[left[is_match]],
        candidates[right[is_match]],
        intersection[is_match] / union[is_match],
    )
