"""Queries that replay archived tables through streaming jobs in batches, restarting in between."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators.calendar import DATE
from snapledger.operators.changelog import AUDIT_COLUMNS
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    PRODUCT_ROW,
    read_table,
    format_timestamps,
)
from snapledger.sources.scratch import scratch_folder
from snapledger.streaming.lines import (
    ChangeCaptureJob,
    RejectRateJob,
    StaleKeyJob,
    ValidationJob,
)
from snapledger.streaming.orders import DailySalesJob
from snapledger.streaming.records import ChangeLogJob, CurrentTableJob, HistoryJob
from snapledger.streaming.replay import replay

STALE_AFTER = timedelta(hours=96)


def stream_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate lines as their files arrive and return both typed staged rows and rejects."""
    job = ValidationJob(scratch_folder(spark, "validation"), PRODUCT_LINE)
    rows = replay(job, read_table(spark, data_dir, "product_lines"))
    return rows.select("line_id", "file_name", "reasons", *PRODUCT_LINE.names)


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and rejects per arrival hour, with an alert when the reject rate exceeds 10%."""
    job = RejectRateJob(scratch_folder(spark, "reject-rates"), PRODUCT_LINE)
    return replay(
        job, read_table(spark, data_dir, "product_lines").select("arrived_at", "line")
    )


def stream_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture inserts and value changes as lines arrive, correcting for late-arriving files."""
    job = ChangeCaptureJob(scratch_folder(spark, "change-capture"), PRODUCT_LINE)
    changes = replay(job, read_table(spark, data_dir, "product_lines").drop("sender"))
    old_price = col("old.price").alias("old_price")
    return changes.select("id", DATE, "op", *PRODUCT_LINE.value_names, old_price)


def stream_stale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that received no valid line for over four days, and when they reappeared."""
    job = StaleKeyJob(scratch_folder(spark, "stale-keys"), PRODUCT_LINE, STALE_AFTER)
    return replay(
        job, read_table(spark, data_dir, "product_lines").select("arrived_at", "line")
    )


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of valid change records, deduplicating any that were redelivered."""
    job = ChangeLogJob(scratch_folder(spark, "change-log"), PRODUCT_ROW)
    return replay(job, read_table(spark, data_dir, "product_changes"))


def stream_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order change records into a table with one current row per active product."""
    job = CurrentTableJob(scratch_folder(spark, "current-table"), PRODUCT_ROW)
    current = replay(job, read_table(spark, data_dir, "product_changes"))
    return current.select("id", "change_id", *PRODUCT_ROW.value_names, "effective_at")


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history from change records, including late and backdated ones."""
    job = HistoryJob(scratch_folder(spark, "history"), PRODUCT_ROW)
    versions = replay(job, read_table(spark, data_dir, "product_changes"))
    return format_timestamps(
        versions.select("change_id", *PRODUCT_ROW.names, *AUDIT_COLUMNS)
    )


def stream_price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price incoming orders against the product history and return daily totals per product code."""
    history = read_table(spark, data_dir, "product_history")
    job = DailySalesJob(scratch_folder(spark, "daily-sales"), PRODUCT_ROW, history)
    return replay(job, read_table(spark, data_dir, "product_orders"))
