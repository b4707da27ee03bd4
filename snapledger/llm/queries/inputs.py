"""Text table schemas, readers and settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from snapledger.llm.labels import in_fold, join_labels
from snapledger.queries.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_STRATUM = "lang"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_classifier_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return in_fold(0, 5)


def load_training_examples(docs: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    """Return the `text` and `label` of labelled documents outside the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_classifier_holdout()
    )
    return join_labels(docs.select("doc_id", "text"), labels, label_col)
