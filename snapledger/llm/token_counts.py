"""Corpus token counts at any context limit, computed from a single histogram of token lengths.

Texts are tokenized map-side and only per-length counts are shuffled. A corpus of T tokens has at
most sqrt(2T) + 1 distinct lengths, so the histogram stays small. All statistics derived from it
are exact.

Null and empty texts have length 0, long texts are tokenized in full, duplicate rows are all counted,
and equal lengths share a row. Null is treated as its own group, empty input produces empty output,
and other columns are ignored regardless of their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, struct, when


def length_histogram(
    docs: DataFrame, length: Column, group: Column | None = None
) -> DataFrame:
    """Return one row per `group` (null if omitted) and distinct `length`.

    - `n_docs` and `n_longer` count documents of exactly that length and of greater length;
    - `quantile` is the fraction of documents at or below that length;
    - `truncated_tokens` is the token total after truncating all documents to that length;
    - `total_docs` and `total_tokens` are the group totals.
    """
    keys = [(lit(None).cast("string") if group is None else group).alias("group")]
    lengths = docs.select(*keys, coalesce(length.cast("long"), lit(0)).alias("length"))
    counts = lengths.groupBy("group", "length").agg(count("*").alias("n_docs"))
    desc_window = Window.partitionBy("group").orderBy(desc("length"))
    longer_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_docs = F.sum("n_docs")
    tokens = F.sum(col("n_docs") * col("length"))
    n_longer, tokens_longer = (
        coalesce(s.over(longer_window), lit(0)) for s in (n_docs, tokens)
    )
    return counts.withColumns(
        {
            "n_longer": n_longer,
            "quantile": (n_docs.over(full_window) - n_longer)
            / n_docs.over(full_window),
            "truncated_tokens": tokens.over(full_window)
            - tokens_longer
            + col("length") * n_longer,
            "total_docs": n_docs.over(full_window),
            "total_tokens": tokens.over(full_window),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (`n_truncated`) and remaining `tokens` per `group` and `limit`."""
    if min(limits, default=-1) < 0:
        raise ValueError("give at least one limit, and none below 0")
    limit, length = col("limit"), col("length")
    exploded = histogram.withColumn(
        "limit", explode(lit(sorted(set(limits))).cast("array<long>"))
    )
    floor_bin = F.max(
        when(length <= limit, struct(length, "n_longer", "truncated_tokens"))
    )
    per_limit = exploded.groupBy("group", "limit", "total_docs").agg(
        floor_bin.alias("at")
    )
    n_truncated = coalesce("at.n_longer", "total_docs")
    gap_to_limit = limit - coalesce("at.length", lit(0))
    tokens = coalesce("at.truncated_tokens", lit(0)) + gap_to_limit * n_truncated
    return per_limit.select(
        "group", "limit", n_truncated.alias("n_truncated"), tokens.alias("tokens")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per `group`, the smallest `length` covering each requested `share` of documents."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("give at least one share, each from 0 to 1")
    decimal_probabilities = lit([Decimal(str(p)) for p in sorted(set(probabilities))])
    exploded = histogram.withColumn("share", explode(decimal_probabilities))
    candidates = exploded.filter("total_docs - n_longer >= share * total_docs")
    grouped = candidates.groupBy("group", col("share").cast("double").alias("share"))
    return grouped.agg(F.min("length").alias("length"))
