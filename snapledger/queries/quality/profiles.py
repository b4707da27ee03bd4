"""Data profiling queries for writing and checking feed contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import profiling
from snapledger.queries.inputs import read_feeds_with_catalog, read_table


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's empty, invalid and distinct counts, lengths and most common value."""
    return profiling.profile_columns(*read_feeds_with_catalog(spark, data_dir))


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types from the raw lines alone, for both declared and undeclared feeds."""
    return profiling.infer_types(read_table(spark, data_dir, "feed_lines"))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each column and column pair as a candidate key for its feed."""
    return profiling.profile_candidate_keys(*read_feeds_with_catalog(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct keys that collide when their fields are cast to numbers or joined by a dash."""
    return profiling.find_key_collisions(*read_feeds_with_catalog(spark, data_dir))
