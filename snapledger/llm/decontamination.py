"""Detect and remove benchmark passages from training documents to prevent test set leakage.

Texts are tokenized into alphanumeric words, with A to Z lowercased. Benchmark items are indexed in
a suffix automaton, and each document is scanned within its partition, without a shuffle. A
benchmark too large for one automaton is split into blocks, whose automata are built on the
executors, and each document is routed only to its candidate blocks (see `benchmark_blocks`). This
scans the corpus twice, regardless of benchmark size, and produces the same results.

An item with no words matches nothing. Items that share an id count as one, and matches of an item
with a null id are removed but the item is not listed. Null or empty documents have no words and
are clean, long documents are not truncated, and duplicate rows get identical findings. Match
thresholds are inclusive. An empty corpus returns no rows, and an empty benchmark produces no hits.
`find_contamination` overwrites existing columns that share a name with its result columns, while
`decontaminate` preserves them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    length,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.batches import (
    as_bytes,
    make_text_udf,
    pieces,
    unique_column_name,
    flatten_struct,
    encode_utf8,
)
from snapledger.llm.benchmark_blocks import BenchmarkBlocks
from snapledger.llm.suffix_automaton import ROOT, SuffixAutomaton
from snapledger.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    lengths_to_offsets,
    run_starts,
)
from snapledger.sources.scratch import materialize

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, longest_match long, spans array<array<long>>, "
    "item_ids array<string>, remainder string, rejoined boolean"
)
_HITS_SCHEMA = "longest_match long, spans array<array<long>>, item_ids array<string>"
_UNKNOWN = -1


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for treating a match as contamination rather than coincidence.

    Attributes:
        match_words: a match of at least this many words counts as contamination.
        item_coverage: a shorter match also counts if it covers at least this fraction of its item.
        document_coverage: a document is dropped if more than this fraction of it is contaminated.
        block_bytes: bytes of item text per automaton. Memory usage is about 100 times this size.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5
    block_bytes: int = 1_000_000

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "a match needs a word, and an item's coverage must be in (0, 1]"
            )

    def window_words(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return min(
            self.match_words,
            max(math.ceil(round(self.item_coverage * n_item_words, 9)), 1),
        )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Add columns describing each document's overlap with `items_df` (`item_id`, `text`).

    - `n_words`, `n_hit`: the total word count and the number of words in qualifying matches;
    - `longest_match`: the length in words of the longest qualifying match, or 0;
    - `spans`: the contaminated spans, as half-open ranges of word indices;
    - `item_ids`: the ids of the matched items, as sorted strings;
    - `remainder`: the text with each span replaced by a newline, or null if nothing matched;
    - `rejoined`: whether removing the spans creates a new match from the remaining words.
    """
    findings_column = unique_column_name(docs_df, "findings")
    return flatten_struct(
        _with_findings(docs_df, findings_column, items_df, thresholds), findings_column
    )


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove contaminated spans from documents, leaving clean documents unchanged.

    A document is dropped if its contaminated fraction exceeds `document_coverage`, or if removing
    the spans creates a new match. If given, `length_column` is updated for each modified text.
    """
    findings_column = unique_column_name(docs_df, "findings")
    findings = col(findings_column)
    is_mostly_clean = (
        findings["n_hit"] <= thresholds.document_coverage * findings["n_words"]
    )
    filtered_df = _with_findings(docs_df, findings_column, items_df, thresholds).where(
        is_mostly_clean & ~findings["rejoined"]
    )
    updates = {"text": coalesce(findings["remainder"], "text")}
    if length_column:
        updates[length_column] = coalesce(length(findings["remainder"]), length_column)
    return filtered_df.withColumns(updates).drop(findings_column)


def _with_findings(
    docs_df: DataFrame,
    findings_column: str,
    items_df: DataFrame,
    thresholds: ContaminationThresholds,
) -> DataFrame:
    """Add each document's findings as a struct column named by `findings_column`."""
    items_df = items_df.select(
        col("item_id").cast("string"), encode_utf8().alias("text")
    )
    items_df = items_df.where(length("text") > 0)
    n_bytes = items_df.select(F.sum(length("text"))).first()[0] or 0
    if n_bytes <= thresholds.block_bytes:
        scan_udf = make_text_udf(
            _BenchmarkMatcher(items_df.toArrow(), thresholds).scan, _FINDINGS_SCHEMA
        )
        return docs_df.withColumn(findings_column, scan_udf("text"))
    blocks = BenchmarkBlocks.of(
        items_df, thresholds.window_words, n_bytes, thresholds.block_bytes
    )
    screened_df = docs_df.select(
        struct("*").alias("doc"), blocks.sift("text").alias("sifted")
    )
    is_candidate = size("sifted.keys") > 0
    empty_findings = expr("struct(sifted.n_words, 0, 0, array(), array(), NULL, false)")
    clean_df = screened_df.where(~is_candidate).select(
        "doc", empty_findings.cast(f"struct<{_FINDINGS_SCHEMA}>")
    )
    checked_df = _check_candidates(
        screened_df.where(is_candidate).select("doc", "sifted.keys"), blocks, thresholds
    )
    return checked_df.union(clean_df).select(
        "doc.*", col("found").alias(findings_column)
    )


def _check_candidates(
    candidates_df: DataFrame,
    blocks: BenchmarkBlocks,
    thresholds: ContaminationThresholds,
) -> DataFrame:
    """Return each `doc` with its findings in `found`, rechecking remainders for new matches."""

    def compute_findings(texts: pa.Array, hit_structs: pa.StructArray) -> list:
        hits = [
            _Hits.from_row(row) if row else _Hits() for row in hit_structs.to_pylist()
        ]
        words = Words.of(texts, LETTERS_AND_DIGITS)
        _set_remainders(texts, words, hits)
        return _build_findings(words, hits)

    candidates_df = materialize(
        candidates_df.withColumn("row", monotonically_increasing_id())
    )
    hits_df = _find_block_hits(
        candidates_df.select("row", "doc.text", "keys"), blocks, thresholds
    )
    findings = make_text_udf(compute_findings, _FINDINGS_SCHEMA)(
        "doc.text", "hits"
    ).alias("found")
    findings_df = materialize(
        candidates_df.join(hits_df, "row", "left").select("row", "doc", findings)
    )
    remainders_df = findings_df.select(
        "row", col("found.remainder").alias("text")
    ).dropna()
    remainders_df = materialize(
        remainders_df.withColumn("keys", blocks.sift("text")["keys"])
    )
    rechecked_df = findings_df.join(
        _find_block_hits(remainders_df, blocks, thresholds), "row", "left"
    )
    final_findings = col("found").withField("rejoined", isnotnull("hits"))
    return rechecked_df.select("doc", final_findings.alias("found"))


def _find_block_hits(
    texts_df: DataFrame, blocks: BenchmarkBlocks, thresholds: ContaminationThresholds
) -> DataFrame:
    """Return `hits` aggregated across all blocks for each `row` that matches an item."""
    schema = StructType.fromDDL(f"row long, {_HITS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def search_block(items: pa.Table, candidates: pa.Table) -> pa.Table:
        matcher = _BenchmarkMatcher(items, thresholds)
        texts = candidates["text"].combine_chunks()
        word_chunks = (
            Words.of(texts[chunk], LETTERS_AND_DIGITS) for chunk in pieces(texts)
        )
        hits = (doc_hits for words in word_chunks for doc_hits in matcher.search(words))
        hits_with_ids = zip(candidates["row"].to_pylist(), hits)
        rows = [
            {"row": row_id, **doc_hits.as_row()}
            for row_id, doc_hits in hits_with_ids
            if doc_hits.spans
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    merged_hits = struct(
        F.max("longest_match").alias("longest_match"),
        *(flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")),
    )
    block_hits_df = blocks.visited_by(texts_df).applyInArrow(search_block, schema)
    return block_hits_df.groupBy("row").agg(merged_hits.alias("hits"))


@dataclass
class _Hits:
    """Match results for a single document."""

    longest_match: int = 0
    spans: list[list[int]] = field(default_factory=list)
    item_ids: set[str | None] = field(default_factory=set)
    rejoined: bool = False
    remainder: str | None = None

    @classmethod
    def from_row(cls, row: dict) -> _Hits:
        hits = cls(row["longest_match"], row["spans"], set(row["item_ids"]))
        hits.merge_spans()
        return hits

    def as_row(self) -> dict:
        item_ids = list(self.item_ids)
        return {
            "longest_match": self.longest_match,
            "spans": self.spans,
            "item_ids": item_ids,
        }

    def merge_spans(self) -> None:
        merged: list[list[int]] = []
        for start, end in sorted(self.spans):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        self.spans = merged


class _BenchmarkMatcher:
    """Suffix automaton over a block of items, with states marked where a match threshold is met."""

    def __init__(self, items: pa.Table, thresholds: ContaminationThresholds) -> None:
        self.tokens: dict[bytes, int] = {}
        item_words = [
            text.translate(LETTERS_AND_DIGITS).split()
            for text in items["text"].to_pylist()
        ]
        encoded_items = [
            [self.tokens.setdefault(w, len(self.tokens)) for w in words]
            for words in item_words
        ]
        self.automaton = SuffixAutomaton(encoded_items)
        self.marks: dict[int, dict[int, set[str | None]]] = {}
        self.shortest = thresholds.match_words
        for item_id, tokens in zip(items["item_id"].to_pylist(), encoded_items):
            if tokens:
                self._mark(item_id, tokens, thresholds.window_words(len(tokens)))
        # Map each state to the nearest marked state on its suffix link chain, including itself.
        links = self.automaton.links
        lengths = self.automaton.lengths
        self.nearest = [ROOT] * len(links)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            self.nearest[state] = (
                state if state in self.marks else self.nearest[links[state]]
            )

    def _mark(self, item_id: str | None, tokens: list[int], window_size: int) -> None:
        """Record the item id at the state for each sliding window of `window_size` tokens."""
        self.shortest = min(self.shortest, window_size)
        automaton, state = self.automaton, ROOT
        for n_read, token in enumerate(tokens, 1):
            state = automaton.moves[state][token]
            while automaton.lengths[automaton.links[state]] >= window_size:
                state = automaton.links[state]
            if n_read >= window_size:
                self.marks.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

    def scan(self, texts: pa.Array) -> list:
        """Return findings for a batch of texts, assuming this block holds the entire benchmark."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        hits = self.search(words)
        _set_remainders(texts, words, hits)
        for doc_hits in hits:
            doc_hits.rejoined = bool(doc_hits.spans) and self._has_match(
                doc_hits.remainder.encode()
            )
        return _build_findings(words, hits)

    def search(self, words: Words) -> list[_Hits]:
        """Return the matches that meet a threshold for each text."""
        doc_offsets = lengths_to_offsets(words.counts)
        hits = [_Hits() for _ in words.counts]
        for start, tokens in self._known_runs(words):
            doc_index = words.owners[start]
            self._stream(tokens, int(start - doc_offsets[doc_index]), hits[doc_index])
        for doc_hits in hits:
            doc_hits.merge_spans()
        return hits

    def _has_match(self, text: bytes) -> bool:
        words = text.translate(LETTERS_AND_DIGITS).split()
        hits = _Hits()
        self._stream([self.tokens.get(word, _UNKNOWN) for word in words], 0, hits)
        return bool(hits.spans)

    def _known_runs(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Yield in-vocabulary runs long enough to match, as no match can span an unknown word."""
        vocab_tokens = [
            self.tokens.get(word, _UNKNOWN) for word in as_bytes(words.vocabulary)
        ]
        tokens = np.array(vocab_tokens, np.int64)[words.ids]
        starts = np.flatnonzero(
            run_starts(np.where(tokens == _UNKNOWN, -1, words.owners))
        )
        ends = np.append(starts, len(tokens))[1:]
        is_candidate = (tokens[starts] != _UNKNOWN) & (ends - starts >= self.shortest)
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            yield start, tokens[start:end].tolist()

    def _stream(self, tokens: list[int], word_offset: int, hits: _Hits) -> None:
        for end, (state, match_length) in enumerate(
            self.automaton.walk(tokens), word_offset + 1
        ):
            marked_state = self.nearest[state]
            while marked_state != ROOT:
                for window_size, item_ids in self.marks[marked_state].items():
                    if window_size <= match_length:
                        hits.longest_match = max(hits.longest_match, match_length)
                        hits.spans.append([end - window_size, end])
                        hits.item_ids |= item_ids
                marked_state = self.nearest[self.automaton.links[marked_state]]


def _set_remainders(texts: pa.Array, words: Words, hits: Sequence[_Hits]) -> None:
    """Set each matched document's `remainder` to its text with contaminated spans removed."""
    for doc_index, (word_offset, doc_hits) in enumerate(
        zip(lengths_to_offsets(words.counts), hits)
    ):
        if doc_hits.spans:
            starts, ends = words.starts[word_offset:], words.ends[word_offset:]
            byte_spans = [
                (starts[start], ends[end - 1]) for start, end in doc_hits.spans
            ]
            doc_hits.remainder = _remove_spans(
                texts[doc_index].as_py(), byte_spans
            ).decode(errors="replace")


def _build_findings(words: Words, hits: Sequence[_Hits]) -> list:
    return [
        words.counts,
        [sum(end - start for start, end in doc_hits.spans) for doc_hits in hits],
        [doc_hits.longest_match for doc_hits in hits],
        [doc_hits.spans for doc_hits in hits],
        [sorted(doc_hits.item_ids - {None}) for doc_hits in hits],
        [doc_hits.remainder for doc_hits in hits],
        [doc_hits.rejoined for doc_hits in hits],
    ]


def _remove_spans(text: bytes, byte_spans: list[tuple[int, int]]) -> bytes:
    starts, ends = zip(*byte_spans)
    clean_segments = (
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return b"\n".join(clean_segments)
