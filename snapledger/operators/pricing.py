"""Price orders (order_id, id, quantity, ordered_at) against the product history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    trunc,
    when,
    zeroifnull,
)

from snapledger.functions.columns import is_true
from snapledger.functions.numbers import is_finite
from snapledger.operators.changelog import DELETE
from snapledger.operators.history import VERSION_ORDER, is_deleted
from snapledger.operators.point_in_time import (
    join_as_of,
    build_span_series,
    get_effective_version,
)
from snapledger.operators.skew import lookup

_KEYS = ["id"]
_ORDER_COLUMNS = ("order_id", "id", "quantity", "ordered_at")


def build_price_spans(history: DataFrame) -> DataFrame:
    """Build a series of each product's effective code and price over time."""
    return build_span_series(history, _KEYS, "prod", "price")


def is_sale() -> Column:
    """Check whether an order has a timestamp and a positive quantity, which excludes returns."""
    return col("ordered_at").isNotNull() & (col("quantity") > 0)


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*_ORDER_COLUMNS).distinct()


def _join_as_of_order_time(
    orders: DataFrame, series: Sequence[DataFrame], source_tables: Sequence[DataFrame]
) -> DataFrame:
    """Join deduplicated orders to the series values as of the order time.

    `source_tables` are the base tables of the orders and series, used to estimate key skew.
    """
    all_ids = reduce(DataFrame.union, (df.select(*_KEYS) for df in source_tables))
    return join_as_of(
        orders, _KEYS, "ordered_at", "order_id", series, skewed_like=all_ids
    )


def _get_active_product() -> Column:
    version = get_effective_version("ordered_at")
    return when(version["op"] != DELETE, version)


def join_order_prices(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Return each order's product version, price and amount; `status` explains unmatched orders."""
    known_products = history.select(*_KEYS).distinct().withColumn("known", lit(True))
    product = _get_active_product()
    status = (
        when(col("id").isNull() | col("ordered_at").isNull(), "incomplete")
        .when(col("known").isNull(), "unknown")
        .when(get_effective_version("ordered_at").isNull(), "uncovered")
        .when(product.isNull(), "deleted")
        .otherwise("matched")
    )
    series = [build_price_spans(history), known_products]
    return _join_as_of_order_time(
        _deduplicate_orders(orders), series, [orders, history]
    ).select(
        "order_id",
        "id",
        status.alias("status"),
        *(product[name].alias(name) for name in ("version_id", "prod", "price")),
        (col("quantity") * product["price"]).alias("amount"),
    )


def aggregate_revenue_by_old_and_new_code(
    orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the product's code at order time and its latest code."""
    latest_code = max_by("prod", struct(*VERSION_ORDER)).alias("prod_now")
    code_lookup = history.groupBy(*_KEYS).agg(latest_code)
    sales = orders.filter(is_sale() & col("id").isNotNull())
    product = _get_active_product()
    return (
        _join_as_of_order_time(
            _deduplicate_orders(sales),
            [build_price_spans(history), code_lookup],
            [sales, history],
        )
        .filter(is_finite(product["price"]))
        .groupBy(
            trunc(col("ordered_at").cast("date"), "month").alias("month_start"),
            product["prod"].alias("prod_then"),
            "prod_now",
        )
        .agg(
            count("*").alias("n_orders"),
            F.sum(col("quantity") * product["price"]).alias("revenue"),
        )
    )


def aggregate_daily_sales(sales: DataFrame, spans: DataFrame) -> DataFrame:
    """Aggregate order count, priced order count and revenue per day and product code.

    `sales` must already be deduplicated. `spans` is the stored output of `build_price_spans`;
    only the spans of products that were sold are sorted.
    """
    sold_product_spans = lookup(
        spans, sales.select(*_KEYS).distinct(), _KEYS, "left_semi"
    )
    product = _get_active_product()
    amount = when(is_finite(product["price"]), col("quantity") * product["price"])
    order_date = col("ordered_at").cast("date").alias("order_date")
    return (
        _join_as_of_order_time(
            sales.select(*_ORDER_COLUMNS), [sold_product_spans], [sales, spans]
        )
        .groupBy(order_date, product["prod"].alias("prod"))
        .agg(
            count("*").alias("n_orders"),
            count(amount).alias("n_priced"),
            zeroifnull(F.sum(amount)).alias("revenue"),
        )
    )


def find_restated_orders(
    orders: DataFrame, history: DataFrame, change_records: DataFrame
) -> DataFrame:
    """Find orders repriced by a valid change record, returning the old and new prices.

    A change record applies until the product's next record or the start of its next stored version.
    """
    new_price = when(~is_deleted(), col("price")).alias("price")
    correction = struct("change_id", "since", new_price)
    corrections = (
        change_records.withColumnRenamed("effective_at", "since")
        .groupBy(*_KEYS, "since")
        .agg(F.max(correction).alias("correction"))
    )
    version_starts = history.select(*_KEYS, col("valid_from").alias("since")).distinct()
    series = [
        build_price_spans(history),
        corrections,
        version_starts.withColumn("last_start", col("since")),
    ]
    correction_applies = col("correction").isNotNull() & ~is_true(
        expr("last_start > correction.since")
    )
    complete_orders = orders.dropna(subset=["id", "ordered_at"])
    return (
        _join_as_of_order_time(
            _deduplicate_orders(complete_orders),
            series,
            [complete_orders, history, change_records],
        )
        .filter(correction_applies)
        .select(
            "order_id",
            "id",
            "correction.change_id",
            _get_active_product()["price"].alias("old_price"),
            col("correction.price").alias("new_price"),
        )
        .filter("NOT old_price <=> new_price")
    )
