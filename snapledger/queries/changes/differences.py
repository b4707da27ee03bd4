"""Queries that detect changes between consecutive extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from snapledger.functions.times import open_end
from snapledger.operators import snapshots
from snapledger.operators.calendar import DATE, Calendar
from snapledger.operators.dedup import first_per_key
from snapledger.operators.deliveries import is_late
from snapledger.operators.field_changes import find_changed_fields
from snapledger.operators.rekeys import assign_durable_keys, find_fuzzy_rekeys
from snapledger.operators.result_lines import payload, with_audit_columns
from snapledger.operators.validation import get_field_text
from snapledger.plans.intake import quarantine_rejects
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    read_checked_product_lines,
    read_feeds_with_catalog,
    read_product_calendar,
    read_product_snapshots,
    read_table,
    format_timestamps,
    read_valid_product_lines,
)
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table
from snapledger.sources.runs import filter_finished_runs, parse_run_time
from snapledger.sources.scratch import scratch_folder

TOP_CHANGES_PER_DATE = 20
NEAR_MATCH_SIMILARITY = 0.7
NEAR_MATCH_MIN_WORDS = 3


def _publish_with_rejects(
    spark: SparkSession,
    data_dir: str,
    df: DataFrame,
    name: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    output_dir = scratch_folder(spark, name)
    published_df, _ = run_concurrently(
        spark,
        [
            lambda: publish_table(df, output_dir / name, partition_cols),
            lambda: quarantine_rejects(
                read_checked_product_lines(spark, data_dir), output_dir, [DATE]
            ),
        ],
    )
    return published_df


def changed_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write inserts, updates and deletes partitioned by date, omitting unchanged rows."""
    changes_df = read_product_snapshots(spark, data_dir).changes()
    return _publish_with_rejects(spark, data_dir, changes_df, "changes", [DATE])


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of all extracts, with actual start times and tombstones."""
    history_df = snapshots.build_scd2_history(read_product_snapshots(spark, data_dir))
    return format_timestamps(
        _publish_with_rejects(spark, data_dir, history_df, "history")
    )


def history_from_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild validity intervals from past outputs, where every run overwrote the start times."""
    run_calendar = Calendar.of(
        filter_finished_runs(read_table(spark, data_dir, "run_folders")), "folder"
    )
    lines_df = read_table(spark, data_dir, "run_lines").filter(
        col("folder").isin(*run_calendar.dates)
    )
    live_df = with_audit_columns(lines_df, PRODUCT_LINE).filter("live")
    products_df = live_df.select(
        "folder",
        "line_id",
        get_field_text(PRODUCT_LINE["id"]).alias("id"),
        payload(PRODUCT_LINE).alias("payload"),
    )
    deduped_df = first_per_key(products_df, ["id", "folder"], ["line_id"])
    periods_df = snapshots.find_stable_periods(
        snapshots.Snapshots(deduped_df, ["id"], ["payload"], run_calendar)
    )
    history_df = periods_df.select(
        "id",
        parse_run_time(col("since")).alias("valid_from"),
        coalesce(parse_run_time(col("until")), open_end()).alias("valid_to"),
        "payload",
        col("n_dates").alias("n_runs"),
    )
    return format_timestamps(
        publish_table(history_df, scratch_folder(spark, "migration") / "history")
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes per key, with old and new values, for every keyed feed."""
    return find_changed_fields(*read_feeds_with_catalog(spark, data_dir))


def deletes_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change records, allowing a product to miss one extract without being deleted."""
    return read_product_snapshots(spark, data_dir).changes(grace=1)


def late_file_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to retract from or add to the published changes after late files arrive."""
    valid_df = read_valid_product_lines(spark, data_dir)
    calendar = read_product_calendar(spark, data_dir)
    return snapshots.compute_late_corrections(
        valid_df, PRODUCT_LINE, calendar, is_late()
    )


def key_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's lifecycle: first and last seen, reappearances and value changes."""
    return snapshots.summarize_key_lifecycles(read_product_snapshots(spark, data_dir))


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates reverted by the next extract, which suggest transient source errors."""
    return snapshots.find_reverted_updates(
        read_product_snapshots(spark, data_dir)
    ).select(
        DATE,
        "id",
        "changed",
        col("old.price").alias("usual_price"),
        col("price").alias("odd_price"),
    )


def top_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest relative price changes per day."""
    return snapshots.find_largest_relative_changes(
        read_product_snapshots(spark, data_dir), "price", TOP_CHANGES_PER_DATE
    )


def rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a durable id to products that were rekeyed one or more times."""
    durable_keys_df = assign_durable_keys(
        read_product_snapshots(spark, data_dir), identity=["prod", "descr"]
    )
    return durable_keys_df.toDF("id", "durable_id", "n_ids")


def near_match_rekeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deleted and inserted products that have the same code and a similar description."""
    product_snapshots = read_product_snapshots(spark, data_dir)
    return find_fuzzy_rekeys(
        product_snapshots, "prod", "descr", NEAR_MATCH_SIMILARITY, NEAR_MATCH_MIN_WORDS
    )
