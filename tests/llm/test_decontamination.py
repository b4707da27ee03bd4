"""Tests for the suffix automaton and decontamination against brute-force search."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from snapledger.llm.batches import with_struct_fields
from snapledger.llm.benchmark_blocks import BenchmarkBlocks
from snapledger.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from snapledger.llm.suffix_automaton import SuffixAutomaton
from snapledger.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_prose,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return split_words(text, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        n = min(ngram_size, len(item))
        ngrams = [item[i : i + n] for i in range(len(item) - n + 1)]
        for i in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions.update(range(i, i + n))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(sequences, text):
    matches = SuffixAutomaton(map(str.encode, sequences)).walk(text.encode())
    for end, (_, length) in enumerate(matches, 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)


@pytest.mark.parametrize("block_bytes", [10_000, 250])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(5)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, generate_text(rng.randrange(3, 16))) for item_id in range(20)]
    items += [
        items[0],
        (3, generate_text(9)),
        (None, generate_text(4)),
        (20, None),
        (21, "..."),
        (22, "one"),
    ]
    texts = [generate_text(rng.randrange(80)) for _ in range(60)] + EDGE_CASE_TEXTS
    docs = make_documents_df(spark, texts).withColumns(
        {"n_hit": lit("old"), "findings": lit(1)}
    )
    result = find_contamination(
        docs,
        make_df(spark, items, ITEMS_SCHEMA),
        ContaminationThresholds(5, block_bytes=block_bytes),
    )
    rows = (
        result.sort("doc_id")
        .select("n_words", "n_hit", "item_ids", "findings")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (*brute_force_contamination(text, items, 5), 1) for text in texts
    ]


def test_partial_match_counts_when_item_coverage_is_met(spark):
    items = make_df(spark, [(1, "a b c d e f g h")], ITEMS_SCHEMA)
    docs = make_documents_df(spark, ["x b c d x", "x b c d e f x"])
    rows = (
        find_contamination(docs, items, ContaminationThresholds(item_coverage=0.5))
        .sort("doc_id")
        .collect()
    )
    assert [(row.longest_match, row.spans) for row in rows] == [(0, []), (5, [[1, 6]])]


@pytest.mark.parametrize("block_bytes", [10_000, 10])
def test_removes_contaminated_spans_and_preserves_clean_documents(spark, block_bytes):
    items = make_df(
        spark,
        [(1, "alpha beta gamma delta"), (2, "w199997 w199998 w199999")],
        ITEMS_SCHEMA,
    )
    filler = "é p q r s t u v"
    texts = {
        f"{filler}: Alpha, beta; GAMMA delta! {filler}": f"{filler}: \n! {filler}",
        f"{filler} alpha beta": f"{filler} alpha beta",
        LONG_TEXT: LONG_TEXT.removesuffix("w199997 w199998 w199999") + "\n",
        None: None,
        "": "",
    }
    mostly_contaminated = "so alpha beta gamma"
    nested_match = f"alpha beta alpha beta gamma gamma {filler}"
    docs = make_documents_df(
        spark, [*texts, mostly_contaminated, nested_match]
    ).withColumn("n_chars", lit(-1))
    thresholds = ContaminationThresholds(3, block_bytes=block_bytes)
    rows = (
        decontaminate(docs.union(docs), items, thresholds, "n_chars")
        .sort("doc_id")
        .collect()
    )
    expected = [
        (new, -1 if new == old else len(new))
        for old, new in texts.items()
        for _ in "12"
    ]
    assert [(row.text, row.n_chars) for row in rows] == expected


def test_routes_only_matching_documents_and_replicates_hot_blocks(as_if_large):
    rng = random.Random(8)
    items = [(str(item_id), generate_prose(rng, 12).encode()) for item_id in range(100)]
    contaminated = [
        f"{generate_prose(rng, 20)} {items[0][1].decode()}" for _ in range(600)
    ]
    texts = [*contaminated, *(generate_prose(rng, 30) for _ in range(600))]
    benchmark = make_df(as_if_large, items, "item_id string, text binary")
    blocks = BenchmarkBlocks.of(
        benchmark,
        ContaminationThresholds().window_words,
        n_bytes=6_000,
        block_bytes=300,
    )
    docs = make_documents_df(as_if_large, texts).withColumnRenamed("doc_id", "row")
    groups = blocks.visited_by(
        materialize(with_struct_fields(docs, blocks.sift("text")))
    ).applyInArrow(
        lambda _, candidates: pa.table({"rows": [candidates["row"].to_pylist()]}),
        "rows array<long>",
    )
    ids_by_group = [group.rows for group in groups.collect()]
    assert sorted(row_id for row_ids in ids_by_group for row_id in row_ids) == list(
        range(600)
    )
    assert max(map(len, ids_by_group)) < 100


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs = make_documents_df(spark, ["a b c", None])
    assert (
        decontaminate(docs, make_df(spark, [], ITEMS_SCHEMA)).collect()
        == docs.collect()
    )


def test_punctuation_only_blocks_leave_documents_unchanged(spark):
    docs = make_documents_df(spark, ["a b c", None])
    items = make_df(spark, [(1, "?!"), (2, "...")], ITEMS_SCHEMA)
    assert (
        decontaminate(docs, items, ContaminationThresholds(block_bytes=1)).collect()
        == docs.collect()
    )
