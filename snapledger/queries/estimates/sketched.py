"""Cheap estimates for sizing a load before any rows are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import sketches
from snapledger.operators.calendar import DATE
from snapledger.operators.snapshots import get_latest_snapshot
from snapledger.plans.known_keys import build_prior_keys_bitmap
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    get_latest_run_time,
    read_product_calendar,
    read_product_snapshots,
    read_valid_product_lines,
)
from snapledger.queries.sites import get_model_folder

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
HEAVY_HITTER_THRESHOLD = 0.01


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct id count per product code, for each extract and overall."""
    estimates = sketches.estimate_distinct_keys(
        read_valid_product_lines(spark, data_dir), ["id"], "prod"
    )
    return estimates.withColumnRenamed("n_keys", "n_ids")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per extract and product code."""
    rows = read_product_snapshots(spark, data_dir).rows
    estimates = sketches.estimate_quantiles(
        rows, [DATE, "prod"], "price", PRICE_QUANTILES
    )
    return estimates.withColumnRenamed("n_rows", "n_products")


def approx_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the id overlap and full-row overlap for each pair of extracts."""
    valid = read_valid_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    overlaps = sketches.estimate_extract_overlaps(valid, PRODUCT_LINE, calendar)
    return overlaps.withColumnRenamed("key_overlap", "id_overlap")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that account for at least 1% of an extract's valid lines."""
    return sketches.find_heavy_hitters(
        read_valid_product_lines(spark, data_dir), "id", HEAVY_HITTER_THRESHOLD
    )


def screen_new_keys(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Find new products in the latest extract using a stored bitmap of all earlier ids."""
    valid = read_valid_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    model_dir = get_model_folder(spark, model_root, "keys")
    prior_keys = build_prior_keys_bitmap(
        valid, "id", get_latest_run_time(calendar).date(), model_dir
    )
    return sketches.anti_join_bitmap(
        get_latest_snapshot(valid, PRODUCT_LINE, calendar), "id", prior_keys
    )
