"""Tests for quality metrics against plain Python, and cutoffs against their statistical guarantee."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from snapledger.llm import quality_rules as rules
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_junk_text,
    generate_prose,
    split_words,
)

EXAMPLES_SCHEMA = "text string, lang string, label int"


def counted(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "A ", "é|\n", "\n", " \n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    boundary_text = f"{'a b c d e f g h i ' * 2}{LONG_TEXT[: LONG_TEXT.index('w42')]}"
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:2],
        boundary_text,
        f"{LONG_TEXT} {LONG_TEXT[:500]}",
    ]
    metrics = rules.measure_quality(
        make_documents_df(spark, texts).withColumn("N_WORDS", lit("old"))
    )
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert list(map(tuple, metrics.sort("doc_id")[columns].collect())) == list(
        map(counted, texts)
    )
    assert counted(boundary_text)[::4] == (60, 18)


@pytest.mark.parametrize(
    "k, n", [(0, 1), (0, 60), (3, 60), (9, 60), (9, 9), (31, 900), (70, 900)]
)
def test_binomial_tail_matches_exact_value(k, n):
    p = Fraction(1, 20)
    exact = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    assert rules.binomial_tail(k, n, 0.05) == pytest.approx(float(exact), rel=1e-9)


def test_each_stratum_uses_only_cutoffs_validated_on_its_holdout(spark):
    rng = random.Random(4)

    def generate_good_text(lang: str | None) -> str:
        """Generate a good text. In the `code` stratum, one in six has as many symbols as junk."""
        has_symbols = lang == "code" and rng.randrange(6) == 0
        return generate_prose(rng, 40).replace(" ", " & " if has_symbols else " ")

    def generate_examples(n_per_class: int, langs: list) -> list[tuple]:
        rows = [
            (generate_good_text(lang), lang, 1)
            for lang in langs
            for _ in range(n_per_class)
        ]
        return rows + [
            (generate_junk_text(rng, 40), lang, 0)
            for lang in langs
            for _ in range(n_per_class)
        ]

    examples = (
        generate_examples(400, ["en", None, "code"])
        + generate_examples(20, ["scarce"]) * 20
    )
    metrics = rules.measure_quality(make_df(spark, examples, EXAMPLES_SCHEMA))
    cutoffs = rules.calibrate_cutoffs(metrics, "lang")
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.strata.collect()}
    assert set(cutoffs_by_stratum) == {"en", None, "code"}
    assert all(row.p_value <= 0.05 / 4 for row in cutoffs_by_stratum.values())
    assert cutoffs_by_stratum["code"].slack > cutoffs_by_stratum["en"].slack

    test_docs = make_df(
        spark,
        generate_examples(200, ["en", None, "code", "scarce", "unseen"]),
        EXAMPLES_SCHEMA,
    )
    test_docs = test_docs.withColumns(
        {name: lit(name) for name in ("kept", "doc", "slack")}
    )
    filtered = rules.filter_quality(test_docs, cutoffs)
    n_kept = Counter(
        (row.lang, row.label) for row in filtered.filter("kept = 'kept'").collect()
    )
    assert filtered.columns == test_docs.columns
    assert all(
        n_kept[lang, 1] >= 190 for lang in ("en", None, "code", "scarce", "unseen")
    )
    assert n_kept["en", 0] == n_kept[None, 0] == 0
    assert min(n_kept["scarce", 0], n_kept["unseen", 0]) >= 195


def test_only_base_rules_apply_without_labeled_examples(spark):
    cutoffs = rules.calibrate_cutoffs(
        rules.measure_quality(make_df(spark, [], EXAMPLES_SCHEMA)), "lang"
    )
    docs = make_df(
        spark,
        [(text, "en", 1) for text in [*EDGE_CASE_TEXTS, LONG_TEXT]],
        EXAMPLES_SCHEMA,
    )
    assert [row.text for row in rules.filter_quality(docs, cutoffs).collect()] == [
        LONG_TEXT
    ]
