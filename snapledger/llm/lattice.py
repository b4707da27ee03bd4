"""A unigram subword model that computes word likelihoods marginalised over all segmentations."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from copy import copy
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from snapledger.llm.batches import as_bytes, pieces
from snapledger.llm.words import lengths_to_offsets

_LATTICE_BYTES = 1 << 16
_PRIOR_PIECES = 1_000
_NO_PIECE = -1


class PieceModel:
    """A unigram model over the pieces of space-prefixed words, plus an end-of-text token.

    Attributes:
        pieces: the vocabulary as bytes. Includes every single byte, so any word can be segmented.
        log_probs: the natural log of each piece's probability.
        log_end: the natural log of the end-of-text probability.
    """

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        """Normalise weights to probabilities; end-of-text and missing bytes get the minimum."""
        min_weight = min(weights.values(), default=1.0)
        all_weights = {**{bytes([byte]): min_weight for byte in range(256)}, **weights}
        total = sum(all_weights.values()) + min_weight
        self.pieces = list(all_weights)
        self.log_probs = np.log(np.array(list(all_weights.values())) / total)
        self.log_end = math.log(min_weight / total)
        # Build a trie: transition n, keyed by (node, byte), leads to node n + 1.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, _NO_PIECE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> PieceModel:
        """Load pieces and scores from a SentencePiece model, skipping pieces that span words.

        A unigram vocabulary's scores are log probabilities. A BPE vocabulary's are merge ranks,
        which are treated as frequency ranks under Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        scores_are_ranks = np.array_equal(scores, scores.round())
        raw_weights = (
            1 / (np.clip(-scores, 0, len(ids)) + 10)
            if scores_are_ranks
            else np.exp(scores)
        )
        weights: Counter[bytes] = Counter()
        for piece_id, weight in zip(ids, raw_weights.tolist()):
            piece = processor.id_to_piece(piece_id).replace("▁", " ").encode()
            if b" " not in piece[1:]:
                weights[piece] += weight
        return cls(weights)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each binary word's log likelihood, marginalised over all its segmentations."""
        results = [
            _SegmentationLattice(self, words[chunk]).by_word()
            for chunk in pieces(words, _LATTICE_BYTES)
        ]
        return np.concatenate([np.empty(0), *results])

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the words and their counts."""
        piece_counts = np.zeros(len(self.pieces))
        for chunk in pieces(words, _LATTICE_BYTES):
            piece_counts += _SegmentationLattice(self, words[chunk]).expected_uses(
                word_counts[chunk]
            )
        return piece_counts

    def reweighted(self, piece_counts: np.ndarray, n_texts: int) -> PieceModel:
        """Return a copy re-estimated from counts, smoothed towards the current probabilities."""
        total = piece_counts.sum() + n_texts + _PRIOR_PIECES
        model = copy(self)
        model.log_probs = np.log(
            (piece_counts + _PRIOR_PIECES * np.exp(self.log_probs)) / total
        )
        model.log_end = math.log(
            (n_texts + _PRIOR_PIECES * math.exp(self.log_end)) / total
        )
        return model

    def matches(self, text: np.ndarray) -> list[np.ndarray]:
        """Return the start offset, inclusive end offset and piece id of every match in `text`."""
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        matches_by_length = []
        while len(starts):
            ends = starts + len(matches_by_length)
            nodes = self._steps.get_indexer(nodes << 8 | text[ends]) + 1
            piece_ids = self._piece_at[nodes]
            is_piece = piece_ids != _NO_PIECE
            matches_by_length.append(
                (starts[is_piece], ends[is_piece], piece_ids[is_piece])
            )
            can_extend = (nodes > 0) & (ends + 1 < len(text))
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(column) for column in zip(*matches_by_length)]


class _SegmentationLattice:
    """The segmentation lattice for a batch of words, with the forward pass precomputed.

    The bytes are split into spans that no piece crosses. Spans are independent, so the pass is
    vectorised across all of them and advances one byte at a time.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        text = np.frombuffer(b" ".join([b"", *as_bytes(words)]), np.uint8)
        self.starts, self.lasts, self.pieces = model.matches(text)
        self.log_probs = model.log_probs[self.pieces]
        self.n_pieces = len(model.pieces)

        max_ends = np.arange(len(text))
        np.maximum.at(max_ends, self.starts, self.lasts)
        self.stretch_lasts = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(text))
        )
        span_lengths = np.diff(self.stretch_lasts, prepend=-1)
        self.stretch_of = np.repeat(np.arange(len(span_lengths)), span_lengths)[
            self.starts
        ]
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        self.word_of = np.searchsorted(word_starts, self.stretch_lasts, "right") - 1

        depths = self.starts - (self.stretch_lasts - span_lengths + 1)[self.stretch_of]
        self.before, self.through = self._sweep(depths, self.starts - 1, self.lasts)

    def by_word(self) -> np.ndarray:
        return np.bincount(self.word_of, self.through[self.stretch_lasts])

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        span_ends = self.stretch_lasts[self.stretch_of]
        backward_scores, _ = self._sweep(
            span_ends - self.lasts, self.lasts + 1, self.starts
        )
        posterior = np.exp(
            self.before + self.log_probs + backward_scores - self.through[span_ends]
        )
        weights = word_counts[self.word_of[self.stretch_of]]
        return np.bincount(self.pieces, posterior * weights, self.n_pieces)

    def _sweep(
        self, depths: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> list[np.ndarray]:
        """Run a forward or backward pass over each span, summing path probabilities in log space.

        Each edge begins `depths` bytes into its span and extends paths ending at byte `sources` to
        byte `targets`. Returns the summed scores of paths entering each edge and ending at each
        byte.
        """
        incoming_scores = np.zeros(len(depths))
        byte_scores = np.full(self.stretch_lasts[-1] + 1, -np.inf)
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        for depth, edges in enumerate(
            np.split(order, np.cumsum(np.bincount(depths))[:-1])
        ):
            if depth:
                incoming_scores[edges] = byte_scores[sources[edges]]
            edge_targets = targets[edges]
            path_scores = incoming_scores[edges] + self.log_probs[edges]
            byte_scores[edge_targets] = np.logaddexp(
                byte_scores[edge_targets], path_scores
            )
        return [incoming_scores, byte_scores]
