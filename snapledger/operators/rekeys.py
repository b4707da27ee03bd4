"""Detect key changes, which change data capture reports as a delete and an insert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from snapledger.functions.columns import with_pushdown_barrier
from snapledger.functions.text import distinct_words
from snapledger.operators.changelog import DELETE, INSERT, UPDATE
from snapledger.operators.components import connected_components
from snapledger.operators.similarity import find_similar_pairs
from snapledger.operators.snapshots import Snapshots


def _get_inserts_and_deletes(snapshots: Snapshots) -> DataFrame:
    is_after_first_snapshot = snapshots.calendar.is_among(slice(1, None))
    return snapshots.changes().filter((col("op") != UPDATE) & is_after_first_snapshot)


def find_exact_rekeys(snapshots: Snapshots, identity: Sequence[str]) -> DataFrame:
    """Return (old_key, new_key) per date and identity with exactly one delete and one insert."""
    (key,) = snapshots.keys
    return (
        _get_inserts_and_deletes(snapshots)
        .groupBy(snapshots.calendar.column, *identity)
        .agg(
            count("*").alias("n_keys"),
            F.min(when(col("op") == DELETE, col(key))).alias("old_key"),
            F.min(when(col("op") == INSERT, col(key))).alias("new_key"),
        )
        .filter("n_keys = 2 AND old_key IS NOT NULL AND new_key IS NOT NULL")
        .select("old_key", "new_key")
    )


def assign_durable_keys(snapshots: Snapshots, identity: Sequence[str]) -> DataFrame:
    """Return (key, durable_key, n_keys) for keys transitively linked by exact rekeys.

    The durable key is the smallest key in each connected component.
    """
    components = connected_components(find_exact_rekeys(snapshots, identity))
    return components.toDF(*snapshots.keys, "durable_key", "n_keys")


def find_fuzzy_rekeys(
    snapshots: Snapshots,
    group_col: str,
    text_col: str,
    threshold: float,
    min_words: int,
) -> DataFrame:
    """Match deleted and inserted keys by text similarity within each date and group.

    `similarity` is the Jaccard index of the two word sets. For long texts, up to one in a
    thousand matching pairs may be missed.
    """
    (key,) = snapshots.keys
    blocking_keys = [snapshots.calendar.column, group_col]
    candidates = _get_inserts_and_deletes(snapshots).select(
        *blocking_keys,
        key,
        when(col("op") == DELETE, "old").otherwise("new").alias("side"),
        with_pushdown_barrier(distinct_words(col(text_col))).alias("words"),
    )
    return find_similar_pairs(
        candidates, blocking_keys, key, threshold, min_words
    ).drop(group_col)
