"""Queries that compute per-document scores and corpus-level statistics."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.llm.batches import ensure_parallelism
from snapledger.llm.labels import in_fold
from snapledger.llm.lattice import PieceModel
from snapledger.llm.lm_scoring import fit_language_model, score_likelihood
from snapledger.llm.quality_classifier import score_quality, train_quality_classifier
from snapledger.llm.queries.inputs import (
    is_classifier_holdout,
    read_table,
    load_training_examples,
)
from snapledger.llm.token_counts import length_histogram
from snapledger.llm.tokenizer import make_token_counter, get_vocabulary_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    The decision threshold is 0.3 so that borderline documents are retained.
    """
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    weights = train_quality_classifier(
        load_training_examples(docs, data_dir, "quality")
    )
    return score_quality(docs, weights).select(
        "doc_id",
        is_classifier_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_file: str | Path | None = None
) -> DataFrame:
    """Return the document count, quantile and truncated token total for each token length."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents").select("text"))
    count_tokens = make_token_counter(
        spark, ranks_file or get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return length_histogram(docs, count_tokens("text")).drop("group")


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, model_file: str | Path | None = None
) -> DataFrame:
    """Compute each document's log-likelihood under models trained on 6/7 of the corpus."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    docs = docs.withColumn("held_out", in_fold(2, 7))
    vocabulary = PieceModel.from_sentencepiece(
        model_file or get_vocabulary_path("piece_bpe_32k.model")
    )
    return score_likelihood(
        docs, fit_language_model(docs, ~col("held_out"), vocabulary)
    )
