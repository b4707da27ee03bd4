"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration follows Learn then Test (Angelopoulos et al., 2021). One third of the labelled documents
is used to select a cutoff for each rule. The rest form a holdout set on which increasingly strict
multiples of the cutoffs are evaluated per stratum, using an exact binomial test of the rules'
combined false rejection rate. The hypotheses are nested, so testing them in sequence needs no
multiple-testing correction; a Bonferroni correction is applied across strata.

Fixed base rules run first, and the guarantee covers only documents that pass them. Unseen strata,
and those with too few good examples to certify, use only the base rules. Null is treated as its own
stratum. Duplicate texts count once, and a value equal to a cutoff passes. Null and empty texts fail
the base rules, long texts are not truncated, duplicate rows get the same result, and empty input
produces empty output. `measure_quality` overwrites columns that share a name with its outputs,
whereas `filter_quality` preserves them.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ceil,
    col,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from snapledger.functions.columns import is_true
from snapledger.llm.batches import (
    as_bytes,
    make_text_udf,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from snapledger.llm.joins import broadcast_or_salted_join, group_key
from snapledger.llm.words import PRESERVE_CASE, Words, splitmix64
from snapledger.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule is a SQL expression over the `measure_quality` columns. Higher values mean lower quality.
RULES = {
    "symbols": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_passages": "n_repeat_words / n_words",
    "echoed_words": "n_echo_words / n_words",
    "capitals": "n_capitals / word_chars",
    "long_words": "word_chars / n_words",
    "short_words": "n_words / word_chars",
}

_COUNTS_SCHEMA = (
    "n_words long, n_repeat_words long, n_echo_words long, word_chars long, n_symbols long, "
    "n_capitals long, n_lines long, n_dup_lines long"
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)

# Cutoffs are quantized to log-scale bins, eight per doubling, starting at 2^-10.
_BINS_PER_DOUBLING = 8
_MIN_BIN = -10 * _BINS_PER_DOUBLING
_MIN_JUNK_REJECTED = 2


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated cutoffs for the quality rules.

    Attributes:
        rungs: the cutoff for each selected measure, as a log-scale bin index.
        strata: one row per certified `stratum`, with the number of bins added to every cutoff
            (`slack`), the holdout counts `n_good` and `n_rejected`, and the test's `p_value`.
        stratum: the name of the column that holds a document's stratum.
    """

    rungs: Mapping[str, int]
    strata: DataFrame
    stratum: str


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, a `base_failed` flag, and a `text_hash` for deduplication.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_repeat_words` counts words covered by an 8-gram that occurs more than once in the text, and
    `n_echo_words` counts words equal to the previous word. `n_lines` counts non-blank lines, of
    which `n_dup_lines` duplicate an earlier line. A text fails the base rules if it has fewer than
    20 words (including null and empty texts) or over 30% of its words are in repeated 8-grams.
    """
    with_counts = with_struct_fields(
        docs, make_text_udf(_compute_text_counts, _COUNTS_SCHEMA)("text")
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return with_counts.withColumns(
        {"base_failed": base_failed, "text_hash": xxhash64(encode_utf8())}
    )


def calibrate_cutoffs(
    examples: DataFrame,
    stratum_col: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> Cutoffs:
    """Calibrate cutoffs on all measured examples, where `label` is 1 for good and 0 for junk.

    At the given confidence level, the false rejection rate is at most `max_false_rejection` in
    every stratum, for documents drawn from the same distribution as the examples.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "the false rejection must be in (0, 1) and the confidence in (0.5, 1)"
        )
    eligible = examples.filter(~col("base_failed")).drop("text")
    deduplicated = materialize(
        eligible.dropDuplicates([stratum_col, "text_hash", "label"])
    )
    is_train = pmod("text_hash", 3) == 0
    cutoff_bins = _select_cutoffs(deduplicated.filter(is_train), list(rules.values()))
    good_holdout = deduplicated.filter(~is_train & (col("label") == 1))
    doc_slack = good_holdout.select(
        col(stratum_col).cast("string").alias("stratum"), _required_slack(cutoff_bins)
    )
    strata = _certify_strata(
        doc_slack.toDF("stratum", "slack"), max_false_rejection, 1 - confidence
    )
    return Cutoffs(cutoff_bins, materialize(strata), stratum_col)


def apply_quality_rules(measured: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add a `kept` flag: whether a measured document passes the base rules and stratum cutoffs."""
    slack_col = unique_column_name(measured, "slack")
    allowed_slack = cutoffs.strata.select(
        group_key("stratum").alias("key"), col("slack").alias(slack_col)
    )
    joined = broadcast_or_salted_join(
        measured, allowed_slack, group_key(cutoffs.stratum)
    )
    exceeds_cutoff = is_true(_required_slack(cutoffs.rungs) > col(slack_col))
    passes_rules = when(col("base_failed"), False).otherwise(~exceeds_cutoff)
    return joined.withColumn("kept", passes_rules).drop(slack_col)


def filter_quality(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the documents that pass the quality rules, with only their original columns."""
    doc_col = unique_column_name(docs, "doc")
    packed = docs.select(struct("*").alias(doc_col), "text", cutoffs.stratum)
    return (
        apply_quality_rules(measure_quality(packed), cutoffs)
        .filter("kept")
        .select(f"{doc_col}.*")
    )


def binomial_tail(k: int, n: int, p: float) -> float:
    """Return the exact probability of at most `k` successes in `n` trials (the binomial CDF)."""
    if k >= n:
        return 1.0
    if k > n * p:
        return 1 - binomial_tail(n - k - 1, n, 1 - p)
    log_coefficient = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log_coefficient + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while total + term > total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _bin_index(measure: str) -> Column:
    """Return the index of the lowest bin whose upper bound is at least the measure's value."""
    return greatest(ceil(log2(expr(measure)) * _BINS_PER_DOUBLING), lit(_MIN_BIN))


def _required_slack(cutoff_bins: Mapping[str, int]) -> Column:
    excesses = [
        _bin_index(measure) - cutoff_bin for measure, cutoff_bin in cutoff_bins.items()
    ]
    return array_max(array(lit(0).cast("long"), *excesses))


class _CutoffCandidate(NamedTuple):
    purity: float
    margin: int
    measure: str
    rung: int


def _select_cutoffs(examples: DataFrame, measures: list[str]) -> dict[str, int]:
    """Greedily select rules, highest precision first, until none rejects enough additional junk."""
    cutoff_bins: dict[str, int] = {}
    while unused := [measure for measure in measures if measure not in cutoff_bins]:
        best = max(
            _find_cutoff_candidates(
                examples.filter(_required_slack(cutoff_bins) == 0), unused
            ),
            default=None,
        )
        if best is None:
            break
        cutoff_bins[best.measure] = best.rung
    return cutoff_bins


def _find_cutoff_candidates(
    examples: DataFrame, measures: list[str]
) -> Iterator[_CutoffCandidate]:
    """Yield the median of each measure's highest-gain bins, ignoring gains attributable to noise.

    Gain is the junk rejection rate minus twice the false rejection rate.
    """
    rule_bins = posexplode(array(*map(_bin_index, measures))).alias("rule", "rung")
    bin_counts = (
        examples.select("label", rule_bins)
        .groupBy("rule", "label", "rung")
        .count()
        .collect()
    )
    n_bins = max((row.rung for row in bin_counts), default=0) - _MIN_BIN + 1
    histogram = np.zeros((len(measures), 2, n_bins), np.int64)
    for rule, label, bin_index, count in bin_counts:
        histogram[rule, label, bin_index - _MIN_BIN] = count
    for measure, counts in zip(measures, histogram):
        totals = counts.sum(axis=1, keepdims=True)
        n_junk, n_good = rejected = totals - counts.cumsum(axis=1)
        junk_rate, good_rate = rejected / np.maximum(totals, 1)
        gains = np.where(
            n_junk >= n_good + _MIN_JUNK_REJECTED, junk_rate - 2 * good_rate, 0
        )
        if gains.max() > 0:
            best_indices = np.flatnonzero(gains == gains.max())
            index = int(best_indices[len(best_indices) // 2])
            precision = n_junk[index] / (n_junk[index] + n_good[index])
            yield _CutoffCandidate(
                precision, len(best_indices), measure, _MIN_BIN + index
            )


def _certify_strata(
    doc_slack: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Return the smallest slack per stratum that passes the binomial test on the holdout set.

    The null hypothesis is a false rejection rate of at least `max_false_rejection`. The
    significance level `alpha` is Bonferroni-corrected across strata.
    """

    @arrow_udf("double")
    def p_value(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        counts = zip(n_rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [binomial_tail(k, n, max_false_rejection) for k, n in counts], pa.float64()
        )

    n_strata = doc_slack.select("stratum").distinct().count()
    stratum_window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(stratum_window)
    n_rejected = n_good - F.sum("count").over(stratum_window.orderBy("slack"))
    histogram = doc_slack.groupBy("stratum", "slack").count()
    tests = histogram.withColumns({"n_good": n_good, "n_rejected": n_rejected})
    tests = tests.withColumn(
        "p_value", p_value.asNondeterministic()("n_rejected", "n_good")
    )
    passed = tests.filter(col("p_value") <= alpha / max(n_strata, 1))
    strictest = F.min(struct("slack", "n_good", "n_rejected", "p_value")).alias("test")
    return passed.groupBy("stratum").agg(strictest).select("stratum", "test.*")


def _compute_text_counts(texts: pa.Array) -> list:
    words = Words.of(texts, PRESERVE_CASE)
    starts, ngrams = words.ngrams(
        splitmix64((words.owners << 32) + words.ids), REPEAT_WINDOW
    )
    ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    is_repeated = words.covered(
        starts[np.bincount(ngram_ids)[ngram_ids] > 1], REPEAT_WINDOW
    )
    word_stats = [
        words.counts,
        words.count_by_text(is_repeated),
        words.count_by_text(words.echoes()),
    ]
    return [*word_stats, *zip(*map(_count_characters_and_lines, as_bytes(texts)))]


def _count_characters_and_lines(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
    )
