"""The load's individual change data capture (CDC) steps, run on the Parquet extracts.

The previous snapshot holds every valid row of the second-latest extract, including duplicates, as
after an initial load. The incoming snapshot holds the first valid row per id of the latest extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.operators import changelog
from snapledger.operators.calendar import Calendar
from snapledger.operators.snapshots import get_latest_snapshot
from snapledger.operators.validation import check_rows, is_valid_row
from snapledger.queries.inputs import (
    PRODUCT_ROW,
    get_latest_run_time,
    read_table,
    format_timestamps,
)
from snapledger.queries.sites import get_earliest_extract, load_parquet_extracts
from snapledger.sources.files import PARQUET, QUOTED_CSV


class _Comparison(NamedTuple):
    previous: DataFrame
    incoming: DataFrame
    keys: Sequence[str]
    run_time: datetime


def _build_comparison(spark: SparkSession, data_dir: str) -> _Comparison:
    rows = read_table(spark, data_dir, "product_rows")
    valid_rows = check_rows(rows, PRODUCT_ROW).filter(is_valid_row())
    calendar = Calendar.of(rows)
    return _Comparison(
        valid_rows.filter(calendar.is_among(slice(-2, -1))).select(*PRODUCT_ROW.names),
        get_latest_snapshot(valid_rows, PRODUCT_ROW, calendar, order="row_id"),
        PRODUCT_ROW.keys,
        get_latest_run_time(calendar),
    )


def product_row_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full changelog with typed audit timestamps."""
    return changelog.build_changelog(*_build_comparison(spark, data_dir))


def snapshot_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the previous and incoming snapshots on id."""
    previous, incoming, keys, _ = _build_comparison(spark, data_dir)
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in PRODUCT_ROW.value_names
    ]
    return changelog.join_snapshots(previous, incoming, keys).select(*keys, *value_cols)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest extract's valid rows as open-ended inserts, including duplicates."""
    rows, run_time = get_earliest_extract(read_table(spark, data_dir, "product_rows"))
    valid_rows = check_rows(rows, PRODUCT_ROW).filter(is_valid_row())
    return format_timestamps(
        changelog.build_initial_load(valid_rows.select(*PRODUCT_ROW.names), run_time)
    )


def scd2_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an open-ended insert for each new id."""
    return format_timestamps(
        changelog.build_inserts(*_build_comparison(spark, data_dir))
    )


def scd2_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an open-ended and a closing row for each matched previous row, even if unchanged."""
    return format_timestamps(
        changelog.build_updates(*_build_comparison(spark, data_dir))
    )


def scd2_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tombstone and a closing row for each previous row with no matching incoming id."""
    return format_timestamps(
        changelog.build_deletes(*_build_comparison(spark, data_dir))
    )


def scd2_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inserts, updates and deletes, computed from a single join."""
    return format_timestamps(product_row_changelog(spark, data_dir))


def scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load end to end on each Parquet extract in order, writing results as quoted CSV."""
    return load_parquet_extracts(
        spark, data_dir, staging_format=PARQUET, result_format=QUOTED_CSV
    )
