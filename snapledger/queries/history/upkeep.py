"""Maintenance jobs for the product history. Each job writes to its own scratch copy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.functions.times import start_of_day
from snapledger.operators import change_records, history
from snapledger.operators.calendar import DATE, Calendar
from snapledger.operators.changelog import AUDIT_COLUMNS
from snapledger.plans import maintenance
from snapledger.queries.inputs import PRODUCT_ROW, read_table, format_timestamps
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from snapledger.sources.keyed_table import KeyedTable
from snapledger.sources.scratch import scratch_folder

ROLLBACK_CUTOFF = datetime(2025, 2, 1)
ARCHIVE_BEFORE = datetime(2024, 9, 1)

_VERSION_COLUMNS = (*PRODUCT_ROW.names, *AUDIT_COLUMNS)


def _create_keyed_table(
    df: DataFrame, keys: Sequence[str] = ("version_id",)
) -> tuple[KeyedTable, Folder]:
    """Write `df` to a new keyed table and return it with a folder for side outputs."""
    work_dir = scratch_folder(df.sparkSession, "history")
    table = KeyedTable(work_dir / "table", keys)
    table.replace(df, "copy")
    return table, work_dir / "set-aside"


def merge_extract_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each Parquet extract into the history, updating only the products that changed."""
    versions = read_table(spark, data_dir, "product_history")
    table, quarantine_dir = _create_keyed_table(
        versions.withColumn("stored_id", col("version_id"))
    )
    rows = read_table(spark, data_dir, "product_rows")
    for extract_date in Calendar.of(rows).dates:
        extract = rows.filter(col(DATE) == extract_date)
        maintenance.merge_extract(
            table, extract, PRODUCT_ROW, start_of_day(extract_date), quarantine_dir
        )
    return format_timestamps(
        table.read().select("version_id", "stored_id", *_VERSION_COLUMNS)
    )


def upsert_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert change records into the current versions and return one row per active product."""
    versions = read_table(spark, data_dir, "product_history")
    state = change_records.get_current_state(versions, PRODUCT_ROW)
    table, quarantine_dir = _create_keyed_table(state, PRODUCT_ROW.keys)
    changes = read_table(spark, data_dir, "product_changes")
    maintenance.upsert_changes(table, changes, PRODUCT_ROW, quarantine_dir, "changes")
    active_products = table.read().filter(~history.is_deleted())
    changed_at = col("effective_at").alias("changed_at")
    return format_timestamps(
        active_products.select(*PRODUCT_ROW.names, changed_at, "change_id")
    )


def splice_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split validity intervals at late and backdated changes and return the full history."""
    versions = change_records.with_origin(
        read_table(spark, data_dir, "product_history")
    )
    table, quarantine_dir = _create_keyed_table(versions, change_records.ORIGIN_COLUMNS)
    changes = read_table(spark, data_dir, "product_changes")
    maintenance.splice_changes(table, changes, PRODUCT_ROW, quarantine_dir, "changes")
    return format_timestamps(
        table.read().select(*change_records.ORIGIN_COLUMNS, *_VERSION_COLUMNS)
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with contiguous intervals per product and quarantine dropped versions."""
    versions = read_table(spark, data_dir, "product_history")
    work_dir = scratch_folder(spark, "history")
    return format_timestamps(maintenance.repair(versions, PRODUCT_ROW.keys, work_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history without empty intervals or no-op versions."""
    compacted = history.compact_versions(
        read_table(spark, data_dir, "product_history"), PRODUCT_ROW
    )
    return format_timestamps(
        publish_table(compacted, scratch_folder(spark, "history") / "compacted")
    )


def rollback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all loads since 1 February 2025 and return the resulting history."""
    table, removed_dir = _create_keyed_table(
        read_table(spark, data_dir, "product_history")
    )
    return format_timestamps(
        maintenance.roll_back(table, ROLLBACK_CUTOFF, removed_dir, "rollback")
    )


def archive_closed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions closed before September 2024 and return the union of table and archive."""
    table, archive_dir = _create_keyed_table(
        read_table(spark, data_dir, "product_history")
    )
    archived = maintenance.archive(table, PRODUCT_ROW.keys, ARCHIVE_BEFORE, archive_dir)
    return format_timestamps(
        table.read().unionByName(archived, allowMissingColumns=True)
    )


def add_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a placeholder version for each product ordered before it appeared in the history."""
    table, _ = _create_keyed_table(read_table(spark, data_dir, "product_history"))
    orders = read_table(spark, data_dir, "product_orders").select(
        "order_id", "id", "ordered_at"
    )
    placeholders = maintenance.add_placeholders(
        table, orders, PRODUCT_ROW.keys, "ordered_at", "orders"
    )
    n_orders = col("n_facts").alias("n_orders")
    return format_timestamps(
        placeholders.select("id", "valid_from", "valid_to", n_orders)
    )
