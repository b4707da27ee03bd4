"""Delivery and load checks that prevent a failed delivery from being treated as deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import accounting, deliveries, drift
from snapledger.plans.gate import QualityGate
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    read_checked_product_lines,
    read_product_calendar,
    read_product_snapshots,
    read_table,
)
from snapledger.sources.scratch import scratch_folder


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per extract to reconcile line and key counts."""
    checked = read_checked_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    return accounting.compute_control_totals(checked, PRODUCT_LINE, calendar)


def gated_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each extract unless over 10% of lines are rejected or over 20% of keys deleted."""
    lines = read_table(spark, data_dir, "product_lines")
    return QualityGate().run(lines, PRODUCT_LINE, scratch_folder(spark, "gate"))


def explain_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true deletes from those caused by a rejected line or a failed delivery."""
    checked = read_checked_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    return accounting.classify_deletes(checked, PRODUCT_LINE, calendar)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's lines under another name, sender or date."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, "product_lines"))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sender delivered each extract on time and in full."""
    lines = read_table(spark, data_dir, "product_lines")
    return deliveries.classify_deliveries(lines, read_product_calendar(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's field count and delimiter with the declared layout."""
    return deliveries.detect_file_layouts(
        read_table(spark, data_dir, "product_lines"), PRODUCT_LINE
    )


def price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price distribution drift per product code between consecutive extracts."""
    return drift.distribution_drift(
        read_product_snapshots(spark, data_dir), "prod", "price"
    )


def snapshot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint rows per extract and product code to verify copies and skip unchanged data."""
    fingerprints = drift.compute_group_fingerprints(
        read_product_snapshots(spark, data_dir), "prod"
    )
    return fingerprints.withColumnRenamed("n_rows", "n_products")
