"""Queries for analyzing and repairing rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators import profiling, rejects
from snapledger.operators.accounting import find_rejection_streaks
from snapledger.operators.calendar import DATE
from snapledger.operators.validation import is_valid_row
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    read_checked_product_lines,
    read_feeds_with_catalog,
    read_product_calendar,
)
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table
from snapledger.sources.scratch import materialize, scratch_folder

SAMPLE_SIZE = 20
MIN_STREAK_DATES = 3


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by extract, sender and reason to show which columns each sender must fix."""
    return rejects.count_reject_reasons(
        read_checked_product_lines(spark, data_dir), [DATE, "sender"]
    )


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected lines, stage those that now pass and quarantine the rest unchanged."""
    revalidated = rejects.repair_rejected_lines(
        read_checked_product_lines(spark, data_dir), PRODUCT_LINE
    )
    results = materialize(
        revalidated.select(
            "line_id",
            DATE,
            is_valid_row().alias("repaired"),
            *PRODUCT_LINE.names,
            "line",
        )
    )
    work_dir = scratch_folder(spark, "repairs")
    repaired = results.filter("repaired").drop("repaired", "line")
    unrepaired = results.filter("NOT repaired").select("line_id", DATE, "line")
    run_concurrently(
        spark,
        [
            lambda: publish_table(repaired, work_dir / "staging"),
            lambda: publish_table(unrepaired, work_dir / "quarantine"),
        ],
    )
    return results.drop("line")


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products missing from three or more consecutive extracts due to rejected lines."""
    checked = read_checked_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    return find_rejection_streaks(checked, PRODUCT_LINE, calendar, MIN_STREAK_DATES)


def reject_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invalid feed values by pattern to identify the incorrect formats in use."""
    return profiling.count_failure_patterns(*read_feeds_with_catalog(spark, data_dir))


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a reproducible random sample of `SAMPLE_SIZE` rejects per extract and error type."""
    rejected = materialize(
        read_checked_product_lines(spark, data_dir)
        .filter(~is_valid_row())
        .select(
            "line_id",
            DATE,
            rejects.build_reject_label(PRODUCT_LINE).alias("fault"),
            "line",
        )
    )
    sampled = rejects.sample_per_stratum(
        rejected, [DATE, "fault"], "line_id", SAMPLE_SIZE
    )
    return sampled.select(*rejected.columns, col("stratum_size").alias("n_rejects"))
