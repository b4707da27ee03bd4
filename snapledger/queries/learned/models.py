"""Models trained on earlier extracts and applied to the latest extract.

When `model_root` is given, the model is saved there and later runs reuse it without retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from snapledger.learning.change_chances import estimate_change_probabilities
from snapledger.learning.code_classifier import CodeClassifier
from snapledger.learning.plausible_ranges import PlausibleRanges
from snapledger.learning.reject_causes import assign_causes, rank_causes
from snapledger.operators.feeds import FeedCatalog
from snapledger.operators.skew import lookup
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    read_feeds_with_catalog,
    get_latest_run_time,
    read_past_and_latest_snapshots,
    read_product_calendar,
    read_product_snapshots,
    read_table,
)
from snapledger.queries.sites import get_model_folder
from snapledger.sources.files import publish_table
from snapledger.sources.runs import format_run_name
from snapledger.sources.scratch import materialize


def learn_price_bounds(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Flag price outliers among the latest extract's valid rows and write them out for review."""
    model_dir = get_model_folder(spark, model_root, "price-bounds")
    calendar = read_product_calendar(spark, data_dir)
    past, latest = read_past_and_latest_snapshots(spark, data_dir, calendar)
    model = PlausibleRanges(model_dir / "model", ["id"], "prod", "price").fit(past)
    scored = model.assess(latest.drop("descr"))
    publish_table(
        scored.filter("suspect"),
        model_dir / "review" / format_run_name(get_latest_run_time(calendar)),
    )
    return scored.drop("prod")


def predict_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price change probability and actual outcome in the latest extract."""
    past, latest = read_past_and_latest_snapshots(spark, data_dir)
    probabilities = estimate_change_probabilities(past, "prod", "price")
    outcomes = latest.select("id", col("price").alias("next_price"))
    changed = (col("next_price") != col("price")).alias("changed")
    return probabilities.join(outcomes, "id", "left").select(
        *probabilities.columns, changed
    )


def suggest_prod_codes(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Predict product codes for the latest extract with a classifier trained on the earliest."""
    snapshots = read_product_snapshots(spark, data_dir)
    is_earliest = snapshots.calendar.is_earliest()
    is_latest = snapshots.calendar.is_latest()
    rows = materialize(snapshots.rows.filter(is_earliest | is_latest))
    training_rows = rows.filter(is_earliest & (col("prod") != ""))
    model_dir = get_model_folder(spark, model_root, "codes")
    model = CodeClassifier(model_dir / "model", "descr", "price").fit(
        training_rows, "prod"
    )
    seen_descriptions = (
        training_rows.select("descr").distinct().withColumn("seen", lit(True))
    )
    latest = lookup(rows.filter(is_latest), seen_descriptions, ["descr"])
    return model.suggest(latest).select(
        "id", "prod", "suggested", isnull("seen").alias("unseen")
    )


def cluster_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a likely root cause to each rejected product line and feed line."""
    feed_lines, feed_catalog = read_feeds_with_catalog(spark, data_dir)
    table_name = "product_lines"
    products = read_table(spark, data_dir, table_name).withColumn(
        "feed", lit(table_name)
    )
    catalog = FeedCatalog({**feed_catalog.contracts, table_name: PRODUCT_LINE})
    return assign_causes(
        feed_lines.unionByName(products.select(*feed_lines.columns)), catalog
    )


def rank_reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank root causes by how many rejected lines would pass if only that cause were fixed."""
    return rank_causes(cluster_reject_causes(spark, data_dir))
