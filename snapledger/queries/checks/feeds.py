"""Validation and type casting for feeds whose contracts are declared in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.contract import Contract
from snapledger.operators import field_checks
from snapledger.operators.calendar import DATE
from snapledger.operators.validation import (
    check_lines,
    is_valid_row,
    parse_typed_columns,
)
from snapledger.plans.intake import stage_typed, stage_raw_lines
from snapledger.queries.inputs import read_feeds_with_catalog, read_table
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_text
from snapledger.sources.scratch import scratch_folder

DETAILS_CONTRACT = Contract.of(
    {
        "id": "int",
        "prod": "string",
        "barcode": "long",
        "cost": "decimal",
        "weight": "float",
        "price": "double",
        "active": "boolean",
        "listed_on": "date<yyyy-MM-dd>",
        "edited_at": "timestamp<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>",
    },
    keys=["id"],
).with_rules(finite_only=True)


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or reject lines using each feed's contract, and quarantine undeclared feeds."""
    lines, catalog = read_feeds_with_catalog(spark, data_dir)
    checked = catalog.check(lines)
    work_dir = scratch_folder(spark, "feeds")
    partition_columns = ["feed", DATE]
    run_concurrently(
        spark,
        [
            lambda: stage_raw_lines(checked, work_dir, partition_columns),
            lambda: publish_text(
                lines.filter(~catalog.is_declared()),
                work_dir / "undeclared",
                partition_columns,
            ),
        ],
    )
    return checked.select("line_id", "feed", is_valid_row().alias("good"), "errors")


def cast_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the `details` feed, which uses every type, as typed Parquet, rejecting overflows."""
    lines = read_table(spark, data_dir, "feed_lines").filter(col("feed") == "details")
    checked = check_lines(lines, DETAILS_CONTRACT, for_typing=True)
    columns = ["line_id", *parse_typed_columns(DETAILS_CONTRACT)]
    return stage_typed(
        checked, columns, scratch_folder(spark, "details"), by=[DATE]
    ).drop(DATE)


def check_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate int and long fields, distinguishing malformed values from overflow."""
    results = field_checks.validate_integer_fields(
        *read_feeds_with_catalog(spark, data_dir)
    )
    return results.select("line_id", "col_name", "field", "verdict", "parsed")


def check_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate decimal, float and double fields and report their precision and scale."""
    results = field_checks.validate_numeric_fields(
        *read_feeds_with_catalog(spark, data_dir)
    )
    return results.select(
        "line_id", "col_name", "field", "n_digits", "n_places", "verdict"
    )


def check_boolean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the literals in boolean columns under the standard and true-only rules."""
    return field_checks.profile_boolean_literals(
        *read_feeds_with_catalog(spark, data_dir)
    )


def check_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate date and timestamp fields against their patterns and normalize their format."""
    results = field_checks.validate_datetime_fields(
        *read_feeds_with_catalog(spark, data_dir)
    )
    return results.select("line_id", "col_name", "field", "ok", "parsed")
