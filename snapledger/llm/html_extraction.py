"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is tokenized into words and tags. A word's score is the probability that its kind is content,
and a tag is penalized in proportion to the probability that its kind is not. A single linear scan
finds the span with the highest sum. Ties resolve to the first span, at its shortest length.

Probabilities are estimated from counts on labelled pages, conditioned on whether a token is inside
a landmark such as `<article>`. Pages without landmarks use the counts pooled across zones, except
that tokens outside the headline's block are scored as outside a landmark. When manual labels are
unavailable, labels are derived from landmarks.

Null or empty pages, and pages with no visible words, produce empty text. Long pages are not
truncated, duplicate rows get identical text, and empty input returns no rows. An existing `text`
column is overwritten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from snapledger.llm.batches import (
    as_bytes,
    make_text_udf,
    pieces,
    encode_utf8,
    with_struct_fields,
)
from snapledger.llm.html_tokens import (
    INLINE_TAGS,
    PROSE_TAGS,
    Token,
    tokenize_page,
    render_plain_text,
)

_LAYOUT = (
    "article",
    "body",
    "div",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "th",
    "tr",
)
_WORD = "(word)"
_LINKED_WORD = "(linked word)"
_OTHER_TAG = "(other tag)"
_INSIDE = "in landmark"
_OUTSIDE = "outside landmark"
_UNMARKED = "page without landmark"

# Prior probability that each kind is content, weighted by a pseudocount of `_PRIOR_TOKENS`.
_PRIORS = {
    **dict.fromkeys([*_LAYOUT, _OTHER_TAG], 0.1),
    **dict.fromkeys(INLINE_TAGS | PROSE_TAGS, 0.95),
    _WORD: 0.95,
    _LINKED_WORD: 0.1,
}
_ZONE_PRIORS = {_INSIDE: 0.999, _OUTSIDE: 0.001}
_PRIOR_TOKENS = 5
_MIN_DRAW, _MAX_DRAW = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class ExtractionWeights:
    """Per-word and per-tag scores, keyed by zone and token kind."""

    scores: Mapping[tuple[str, str], float]

    def main_text(self, page: str) -> str:
        tokens = tokenize_page(page)
        scores = [
            self.scores[zone, kind] * count
            for zone, kind, count in _classify_tokens(tokens)
        ]
        return render_plain_text(tokens[find_max_subarray(scores)])


def learn_weights(
    pages_df: DataFrame,
    label_column: str | None = None,
    max_pages: int = 2_000,
    tag_penalty: float = 4.0,
) -> ExtractionWeights:
    """Estimate word and tag scores from content frequencies in a sample of the pages' `html`.

    Args:
        label_column: the column holding each page's reference text, one line per block. If it is
            null or omitted, labels come from landmarks, and pages without landmarks are skipped.
        max_pages: the maximum sample size. Pages with reference text take priority, followed by
            pages with landmarks. Each group is sampled by page hash.
        tag_penalty: the number of definite content words needed to offset one definite
            non-content tag.
    """
    reference_text = col(label_column) if label_column else lit(None).cast("string")
    hashed_df = pages_df.select(
        xxhash64(encode_utf8("html")).alias("draw"), encode_utf8("html"), reference_text
    )
    sample_df = _sample_labelled_pages(
        hashed_df.toDF("draw", "html", "known"), max_pages
    )
    counts_df = sample_df.mapInArrow(
        _count_token_kinds, "zone string, kind string, is_content boolean, n long"
    )
    total_counts = Counter()
    content_counts = Counter()
    for zone, kind, is_content, n in (
        counts_df.groupBy("zone", "kind", "is_content").sum().collect()
    ):
        for key in {(zone, kind), (_UNMARKED, kind)}:
            total_counts[key] += n
            content_counts[key] += n * is_content

    def compute_score(zone: str, kind: str) -> float:
        prior_count = _PRIOR_TOKENS * _ZONE_PRIORS.get(zone, _PRIORS[kind])
        probability = (content_counts[zone, kind] + prior_count) / (
            total_counts[zone, kind] + _PRIOR_TOKENS
        )
        return (
            probability
            if kind in (_WORD, _LINKED_WORD)
            else -tag_penalty * (1 - probability)
        )

    score_keys = product((_INSIDE, _OUTSIDE, _UNMARKED), _PRIORS)
    return ExtractionWeights(
        {score_key: compute_score(*score_key) for score_key in score_keys}
    )


def extract_main_text(pages_df: DataFrame, weights: ExtractionWeights) -> DataFrame:
    """Add a `text` column extracted from `html`: decoded, single-spaced, one line per block."""

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [
            [
                weights.main_text(page.decode(errors="replace"))
                for page in as_bytes(pages)
            ]
        ]

    return with_struct_fields(
        pages_df, make_text_udf(extract_batch, "text string")("html")
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the slice with the maximum sum, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _sample_labelled_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample by smallest hash, taking manually labelled pages first, then pages with landmarks."""
    labelled_df = pages_df.filter("known IS NOT NULL")
    unlabelled_df = pages_df.filter("known IS NULL")
    labelled_hashes = _smallest_hashes(labelled_df, max_pages)
    landmark_hashes = _smallest_hashes_with_landmarks(
        unlabelled_df, max_pages - len(labelled_hashes)
    )

    def filter_by_hashes(df: DataFrame, hashes: list[int]) -> DataFrame:
        hashes_df = df.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(hashes, pa.int64())})
        )
        return df.join(broadcast(hashes_df), "draw", "left_semi")

    return (
        filter_by_hashes(labelled_df, labelled_hashes)
        .union(filter_by_hashes(unlabelled_df, landmark_hashes))
        .distinct()
    )


def _smallest_hashes(pages_df: DataFrame, n: int) -> list[int]:
    return [
        row.draw for row in pages_df.select("draw").distinct().orderBy("draw").take(n)
    ]


def _smallest_hashes_with_landmarks(pages_df: DataFrame, n: int) -> list[int]:
    """Return up to `n` of the smallest hashes among pages with landmarks.

    Detecting a landmark requires parsing, so scan progressively wider hash ranges and stop early.
    """

    def detect_landmarks(pages: pa.Array) -> list[list[bool]]:
        tokenized_pages = (
            tokenize_page(page.decode(errors="replace")) for page in as_bytes(pages)
        )
        return [
            [any(token.in_landmark for token in tokens) for tokens in tokenized_pages]
        ]

    has_landmark = make_text_udf(detect_landmarks, "found boolean")("html")["found"]
    hashes: list[int] = []
    lower_bound = _MIN_DRAW
    width = (_MAX_DRAW - _MIN_DRAW) * 2 * n // max(pages_df.count(), 1)
    while len(hashes) < n and lower_bound <= _MAX_DRAW:
        in_range_df = pages_df.filter(
            col("draw").between(lower_bound, min(lower_bound + width, _MAX_DRAW))
        )
        hashes += _smallest_hashes(in_range_df.filter(has_landmark), n - len(hashes))
        lower_bound = lower_bound + width + 1
        width = 4 * width
    return hashes


def _classify_tokens(tokens: list[Token]) -> Iterator[tuple[str, str, int]]:
    """Yield each token's zone, kind, and word or tag count."""
    for token in tokens:
        zone = (
            _INSIDE if token.in_landmark else _OUTSIDE if token.is_apart else _UNMARKED
        )
        if token.tag:
            yield zone, token.tag if token.tag in _PRIORS else _OTHER_TAG, 1
        else:
            yield zone, _LINKED_WORD if token.in_link else _WORD, token.n_words


def _label_tokens(tokens: list[Token], reference_text: str | None) -> list[bool]:
    """Return a content flag per token, or an empty list without reference text or landmarks."""
    if reference_text is None:
        landmark_mask = [token.in_landmark for token in tokens]
        return landmark_mask if any(landmark_mask) else []
    normalized_text = " ".join(reference_text.split())
    match_scores = [
        t.n_words * (1 if " ".join(t.text.split()) in normalized_text else -1)
        for t in tokens
    ]
    content_range = range(len(tokens))[find_max_subarray(match_scores)]
    return [i in content_range for i in range(len(tokens))]


def _count_token_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str, bool]] = Counter()
    for batch in batches:
        for chunk in pieces(batch["html"]):
            for page, reference_text in zip(
                as_bytes(batch["html"][chunk]), batch["known"][chunk].tolist()
            ):
                tokens = tokenize_page(page.decode(errors="replace"))
                for (zone, kind, count), is_content in zip(
                    _classify_tokens(tokens), _label_tokens(tokens, reference_text)
                ):
                    counts[zone, kind, is_content] += count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "kind", "is_content", "n"])
