"""Validation, deduplication and comparison queries for the product extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from snapledger.contract import FIELD_COUNT_REASON
from snapledger.functions.fields import to_json_record
from snapledger.operators import validation
from snapledger.operators.calendar import DATE
from snapledger.operators.changelog import join_snapshots
from snapledger.operators.dedup import first_per_key, first_with_conflicts, nulls_last
from snapledger.plans.intake import verify_written_counts, stage_typed, validate_inbox
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    PRODUCT_ROW,
    read_product_rows,
    read_past_and_latest_snapshots,
    read_product_calendar,
    read_table,
    read_valid_product_lines,
)
from snapledger.sources.landing import land_unordered
from snapledger.sources.scratch import scratch_folder

PREVIEW_ROWS = 20


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or reject each delivered product line and return the text written for it."""
    work_dir = scratch_folder(spark, "extracts")
    lines = read_table(spark, data_dir, "product_lines")
    validate_inbox(
        land_unordered(lines, work_dir / "inbox", by=[DATE]), PRODUCT_LINE, work_dir
    )
    # The files have no line ids to join on, so rerun the validation on the archive for the report.
    checked = validation.check_lines(lines, PRODUCT_LINE)
    is_valid = validation.is_valid_row()
    output_line = when(is_valid, col("line")).otherwise(validation.format_reject_line())
    report = checked.select(
        "line_id", DATE, is_valid.alias("good"), output_line.alias("written")
    )
    verify_written_counts(report, work_dir)
    return report


def validate_parquet_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or reject each row of the Parquet extracts. All fields are required."""
    checked = validation.check_rows(read_product_rows(spark, data_dir), PRODUCT_ROW)
    columns = ["row_id", *PRODUCT_ROW.names]
    work_dir = scratch_folder(spark, "parquet-extracts")
    stage_typed(checked, columns, work_dir, by=[DATE], line=to_json_record(*columns))
    return checked.select(
        "row_id", DATE, validation.is_valid_row().alias("good"), "reasons"
    )


def validate_quoted_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product lines as quoted CSV and return each line's first error or typed values."""
    lines = read_table(spark, data_dir, "product_lines")
    checked = validation.check_lines(lines, PRODUCT_LINE, quoted=True)
    reasons = col("reasons")
    status = when(reasons.isNull(), "ok").when(
        reasons == FIELD_COUNT_REASON, "malformed"
    )
    for field in PRODUCT_LINE.fields:
        status = status.when(reasons.startswith(field.reason()), f"bad_{field.name}")
    typed = validation.with_typed_columns(checked, PRODUCT_LINE)
    return typed.select("line_id", status.alias("verdict"), *PRODUCT_LINE.names)


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed product row as one line of JSON."""
    rows = read_table(spark, data_dir, "product_rows")
    return rows.select("row_id", DATE, to_json_record(*PRODUCT_ROW.names).alias("doc"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid line per extract and id, and report its duplicates and conflicts."""
    valid = read_valid_product_lines(spark, data_dir)
    return first_with_conflicts(
        valid, [DATE, "id"], PRODUCT_LINE.value_names, "line_id"
    )


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line items by (order, line number), keeping the first row sorted by value."""
    keys = ["l_orderkey", "l_linenumber"]
    value_columns = ["l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"]
    rows = (
        read_table(spark, data_dir, "lineitem")
        .select(*keys, *value_columns)
        .dropna(subset=keys)
    )
    return first_per_key(rows, keys, nulls_last(*value_columns), n_rows=count("*"))


def pair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the earliest extract's valid lines to the latest snapshot on id."""
    calendar = read_product_calendar(spark, data_dir)
    valid = read_valid_product_lines(spark, data_dir)
    columns = ["line_id", *PRODUCT_LINE.value_names]
    old = valid.filter(calendar.is_earliest()).select("id", *columns)
    new = first_per_key(
        valid.filter(calendar.is_latest()).select("id", *columns), ["id"], ["line_id"]
    )
    match_status = (
        when(isnull("old"), "new_only")
        .when(isnull("new"), "old_only")
        .otherwise("both")
    )
    return join_snapshots(old, new, ["id"]).select(
        "id",
        match_status.alias("side"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in columns
        ),
    )


def sample_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to `PREVIEW_ROWS` arbitrary rows from the latest snapshot."""
    _, latest = read_past_and_latest_snapshots(spark, data_dir)
    return latest.limit(PREVIEW_ROWS)
