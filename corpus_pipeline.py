"""Five-stage pipeline from raw documents to a training mix. Each stage reads the previous output.

A stage is a function of (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels`
and `benchmark` tables. Every stage except the last preserves its input columns.

Null and empty texts are dropped in the first stage, and duplicate rows in the third. A null
language or source forms its own group, and rows with a null id are neither labelled nor linked.
Texts are not truncated, extra columns are passed through, and empty input produces an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.batches import ensure_parallelism
from snapledger.llm.decontamination import decontaminate
from snapledger.llm.jaccard_join import JaccardJoin
from snapledger.llm.labels import join_labels
from snapledger.llm.mixing import assign_cyclic_weights, mix_sources
from snapledger.llm.quality_rules import (
    calibrate_cutoffs,
    filter_quality,
    measure_quality,
)
from snapledger.llm.queries.inputs import (
    QUALITY_STRATUM,
    SOURCE_WEIGHTS,
    read_table,
    load_training_examples,
)
from snapledger.llm.toxicity import filter_toxicity, train_toxicity
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and junk documents using cutoffs calibrated per language."""
    texts = docs.select("doc_id", QUALITY_STRATUM, "text")
    examples = join_labels(texts, read_table(spark, sf_dir, "labels"), "quality")
    return filter_quality(
        docs, calibrate_cutoffs(measure_quality(examples), QUALITY_STRATUM)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop documents with probability above 0.5."""
    return filter_toxicity(
        docs, train_toxicity(load_training_examples(docs, sf_dir, "toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return JaccardJoin().deduplicate(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop mostly contaminated documents."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, numbering repeats by `epoch`."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Build the training mix by filtering, deduplicating, decontaminating and mixing `documents`.

    Each stage writes Parquet to a folder named after it under `output_root`, or in scratch space by
    default. Rerunning with the same root resumes after the last completed stage. A stage's
    intermediate tables are released as soon as its output is written.
    """
    root = (
        Folder(spark, output_root) if output_root else scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = root / name
        if not folder.is_finished():
            with scratch_scope():
                publish_table(stage(spark, ensure_parallelism(docs), sf_dir), folder)
        docs = spark.read.parquet(folder.path)
    return docs
