"""Product history views and point-in-time order pricing."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators import point_in_time, pricing
from snapledger.operators.change_records import filter_usable_changes
from snapledger.operators.history import find_interval_errors
from snapledger.queries.inputs import PRODUCT_ROW, read_table, format_timestamps

QUARTER_STARTS = [datetime(2024, month, 1) for month in (4, 7, 10)] + [
    datetime(2025, 1, 1)
]
COMPARISON_TIMES = (datetime(2024, 7, 1), datetime(2025, 1, 1))
DAILY_SERIES_DAYS = (date(2024, 3, 1), date(2025, 3, 2))
MONTHLY_SERIES_DAYS = (date(2024, 3, 1), date(2025, 2, 28))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_history")


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_orders")


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active product's current version, previous price and first listing time."""
    view = point_in_time.build_current_view(
        _history(spark, data_dir), PRODUCT_ROW, "price"
    )
    columns = [
        "version_id",
        *PRODUCT_ROW.value_names,
        "valid_from",
        "previous_price",
        "first_listed",
    ]
    return format_timestamps(view.select("id", *columns))


def products_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog as of each date in `QUARTER_STARTS`."""
    active_versions = point_in_time.get_active_versions_as_of(
        _history(spark, data_dir), PRODUCT_ROW.keys, QUARTER_STARTS
    )
    as_of = col("as_of").cast("date").alias("as_of")
    return active_versions.select(as_of, "id", "version_id", *PRODUCT_ROW.value_names)


def history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net changes over the second half of 2024 for consumers that missed those loads."""
    return point_in_time.compute_net_changes(
        _history(spark, data_dir), PRODUCT_ROW, *COMPARISON_TIMES
    )


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, extra open rows, and empty, reversed or overlapping intervals in the history."""
    return find_interval_errors(_history(spark, data_dir), PRODUCT_ROW.keys)


def daily_catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active product count and mean price per code at each midnight over a year."""
    totals = point_in_time.compute_daily_totals(
        _history(spark, data_dir), PRODUCT_ROW.keys, "prod", "price", *DAILY_SERIES_DAYS
    )
    return totals.withColumnsRenamed({"n_keys": "n_products", "mean": "mean_price"})


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly mean price, weighted by how long each version was valid."""
    means = point_in_time.compute_monthly_weighted_means(
        _history(spark, data_dir), PRODUCT_ROW.keys, "price", *MONTHLY_SERIES_DAYS
    )
    return means.withColumnRenamed("mean", "mean_price")


def price_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the product version and price in effect at order time."""
    return pricing.join_order_prices(
        _read_orders(spark, data_dir), _history(spark, data_dir)
    )


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by product code at order time (as-was) and latest code (as-is)."""
    return pricing.aggregate_revenue_by_old_and_new_code(
        _read_orders(spark, data_dir), _history(spark, data_dir)
    )


def reprice_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price must be restated because of late or backdated change records."""
    changes = filter_usable_changes(
        read_table(spark, data_dir, "product_changes"), PRODUCT_ROW
    )
    return pricing.find_restated_orders(
        _read_orders(spark, data_dir), _history(spark, data_dir), changes
    )
