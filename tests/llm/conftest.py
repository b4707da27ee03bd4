"""Spark session fixture that forces the query plans used for large datasets."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from snapledger.llm.joins import MAX_SMALL_ROWS_SETTING
from snapledger.operators.skew import MIN_HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session with no small-table plans, a low hot-key threshold and tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set(MAX_SMALL_ROWS_SETTING, "0")
    session.conf.set(MIN_HOT_ROWS_SETTING, "400")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
