"""Labelled examples for the learned filters: folds, joins and bounded samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, when, xxhash64

from snapledger.functions.columns import is_true
from snapledger.llm.batches import encode_utf8
from snapledger.llm.joins import broadcast_or_salted_join, is_broadcastable
from snapledger.llm.sieve import BloomFilter
from snapledger.sources.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Test if the CRC-32 of `doc_id` as text, modulo `n_folds`, is `fold`. False for null ids."""
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join documents to their 0 or 1 label from `label_col`, added as `label`.

    Other label values are ignored, and documents with conflicting labels are dropped. The result is
    materialized so that training reads the corpus only once. If the labels are too large to
    broadcast, a Bloom filter is applied first so that very little unlabelled text is shuffled.
    """
    label = col(label_col).cast("int")
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("label")
    ).dropna()
    valid_labels = materialize(valid_labels)
    if not is_broadcastable(valid_labels):
        docs = docs.filter(_might_contain_id(valid_labels))
    return materialize(
        broadcast_or_salted_join(
            docs.drop("label"), valid_labels, col("doc_id"), "inner"
        )
    )


def _might_contain_id(ids: DataFrame) -> Column:
    key = xxhash64(col("doc_id").cast("long"))
    bloom_filter = BloomFilter.of(ids.select(key.alias("key")))

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(keys.to_numpy()))

    return might_contain(key)


def bounded_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return a sample of distinct, untruncated examples within both limits, and its row count.

    Examples are selected by `draw`, a content hash, so the sample is independent of partitioning.
    Texts are returned as bytes. Any text larger than a quarter of `max_bytes` is skipped.
    """
    text = encode_utf8()
    hashed = examples.select(
        xxhash64(text, "label").alias("draw"), text.alias("text"), "label"
    )
    hashed = hashed.filter(length("text") <= max_bytes // 4)
    sizes = hashed.select("draw", length("text").alias("n_bytes")).distinct()
    candidates = sizes.orderBy("draw").limit(max_rows).toArrow()
    n_rows = int(
        (np.cumsum(candidates["n_bytes"].to_numpy(), dtype=np.int64) <= max_bytes).sum()
    )
    is_sampled = (
        col("draw") <= candidates["draw"][n_rows - 1].as_py() if n_rows else lit(False)
    )
    return hashed.filter(is_sampled).distinct(), n_rows


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
