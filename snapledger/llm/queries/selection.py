"""Queries for training data selection: filtering, deduplication, decontamination and mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from snapledger.llm import mixing
from snapledger.llm.batches import ensure_parallelism
from snapledger.llm.decontamination import find_contamination
from snapledger.llm.jaccard_join import JaccardJoin
from snapledger.llm.labels import join_labels
from snapledger.llm.quality_rules import (
    calibrate_cutoffs,
    apply_quality_rules,
    measure_quality,
)
from snapledger.llm.queries.inputs import (
    QUALITY_STRATUM,
    SOURCE_WEIGHTS,
    is_classifier_holdout,
    read_table,
    load_training_examples,
)
from snapledger.llm.toxicity import score_toxicity, train_toxicity
from snapledger.sources.scratch import materialize


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's symbol and repeat counts, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", QUALITY_STRATUM, "text"
    )
    measured = materialize(measure_quality(ensure_parallelism(docs)).drop("text"))
    examples = join_labels(measured, read_table(spark, data_dir, "labels"), "quality")
    evaluated = apply_quality_rules(
        measured, calibrate_cutoffs(examples, QUALITY_STRATUM)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    model = train_toxicity(load_training_examples(docs, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_classifier_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_windows",
        "n_flagged",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the lowest ID in its connected component of exact or near duplicates."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return JaccardJoin().components(docs).select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    inventory = mixing.build_inventory(
        docs, mixing.word_count(), mixing.sampling_hash()
    )
    plan = mixing.plan_mix(
        inventory, mixing.assign_cyclic_weights(inventory, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = mixing.assign_copies(inventory, plan, col("draw"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
