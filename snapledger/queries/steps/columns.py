"""The load's individual row-level steps: splitting, validation, casting and key extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size

from snapledger.contract import Contract
from snapledger.operators import result_lines, validation
from snapledger.operators.calendar import DATE
from snapledger.operators.field_checks import make_type_filter, count_field_failures
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    read_checked_product_lines,
    read_feeds_with_catalog,
    read_table,
    read_valid_product_lines,
)

# The product extract's schema in contract file syntax, with price as an exact decimal.
PRODUCT_CONTRACT_TEXT = """
id=int
prod=string
descr=string
price=decimal
"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed line on commas, dropping trailing empty fields."""
    lines = read_table(spark, data_dir, "feed_lines")
    return validation.with_fields(lines).select("line_id", "feed", "fields")


def cast_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of each valid product line to the contract's types."""
    return read_valid_product_lines(spark, data_dir).select(
        "line_id", *PRODUCT_LINE.names
    )


def strip_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the product fields of previous result lines, skipping lines with too few fields."""
    lines = validation.with_fields(read_table(spark, data_dir, "run_lines"))
    payload = result_lines.payload(PRODUCT_LINE).alias("payload")
    return lines.filter(size("fields") >= PRODUCT_LINE.width).select(
        "line_id", "folder", payload
    )


def key_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid product line with its id as a string key."""
    valid_lines = read_checked_product_lines(spark, data_dir).filter(
        validation.is_valid_row()
    )
    keyed_lines = result_lines.to_keyed_lines(
        valid_lines, PRODUCT_LINE, col("line"), "line_id"
    )
    return keyed_lines.toDF("id", "line", "line_id")


def key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line of a keyed feed with its key fields, which are never concatenated."""
    lines, catalog = read_feeds_with_catalog(spark, data_dir)
    keyed_catalog = catalog.with_keys()
    key = keyed_catalog.key().alias("key_fields")
    return keyed_catalog.valid_lines(lines).select("line_id", "feed", key, "line")


def dq_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed lines whose field count differs from the declared column count."""
    lines, catalog = read_feeds_with_catalog(spark, data_dir)
    count_cols = [
        size("fields").alias("n_fields"),
        size(catalog.layout()).alias("n_declared"),
    ]
    split_lines = validation.with_fields(lines.filter(catalog.is_declared()))
    return split_lines.select("line_id", "feed", *count_cols).filter(
        "n_fields != n_declared"
    )


def _count_failures_by_type(
    spark: SparkSession, data_dir: str, type_name: str
) -> DataFrame:
    return count_field_failures(
        *read_feeds_with_catalog(spark, data_dir), make_type_filter(type_name)
    )


def dq_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are not 32-bit integers, per extract and `int` column."""
    return _count_failures_by_type(spark, data_dir, "int")


def dq_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are not 64-bit integers, per extract and `long` column."""
    return _count_failures_by_type(spark, data_dir, "long")


def dq_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are non-numeric or have too many digits, per extract and `decimal` column."""
    return _count_failures_by_type(spark, data_dir, "decimal")


def dq_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are non-numeric or have too many digits, per extract and `float` column."""
    return _count_failures_by_type(spark, data_dir, "float")


def dq_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are non-numeric or have too many digits, per extract and `double` column."""
    return _count_failures_by_type(spark, data_dir, "double")


def dq_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are neither true nor false, per extract and `boolean` column."""
    return _count_failures_by_type(spark, data_dir, "boolean")


def dq_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that do not match the pattern, per extract and `date<pattern>` column."""
    return _count_failures_by_type(spark, data_dir, "date")


def dq_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that do not match the pattern, per extract and `timestamp<pattern>` column."""
    return _count_failures_by_type(spark, data_dir, "timestamp")


def dq_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected feed line with all its validation errors appended in column order."""
    lines, catalog = read_feeds_with_catalog(spark, data_dir)
    return validation.rejects(catalog.check(lines)).select("line_id", "feed", "line")


def dq_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid lines in each delivered product file."""
    return (
        read_checked_product_lines(spark, data_dir)
        .groupBy(DATE, "sender", "file_name")
        .agg(
            count_if(validation.is_valid_row()).alias("n_good"),
            count("reasons").alias("n_bad"),
        )
    )


def dq_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line's validation errors for a contract parsed from `name=type` text."""
    contract = Contract.from_text(PRODUCT_CONTRACT_TEXT)
    checked_lines = validation.check_lines(
        read_table(spark, data_dir, "product_lines"), contract
    )
    return checked_lines.select(
        "line_id", validation.reasons_as_array().alias("errors")
    )
