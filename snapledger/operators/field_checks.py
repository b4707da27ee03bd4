"""Validate individual feed fields and report the results with diagnostics.

Lines without the declared number of fields are excluded, since their fields cannot be mapped to
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from snapledger.field_types import FieldType, Rules, resolve_field_type
from snapledger.functions import numbers
from snapledger.functions.times import format_timestamp_millis
from snapledger.operators.feeds import FeedCatalog, FieldFilter, checked_field


def make_type_filter(*types: str) -> FieldFilter:
    """Build a filter for fields declared with one of `types`, ignoring any datetime pattern."""
    return (
        lambda field: checked_field(field) and field.declared.partition("<")[0] in types
    )


def count_field_failures(
    lines: DataFrame, catalog: FeedCatalog, field_filter: FieldFilter
) -> DataFrame:
    """Count total and invalid fields per feed, extract and selected column."""
    return (
        catalog.cells(lines, field_filter)
        .withColumn(
            "failed", ~catalog.passes(col("col_type"), col("field"), field_filter)
        )
        .groupBy("feed", "extract_date", "col_name")
        .agg(
            count("*").alias("n_fields"),
            count_if("failed").alias("n_failed"),
            F.min(when(col("failed"), col("line_id"))).alias("first_failed_line_id"),
        )
    )


def validate_integer_fields(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Classify int and long fields as `ok`, `not_integer` or `out_of_range`; parse valid ones."""
    text = col("field")
    field_filter = make_type_filter("int", "long")
    is_valid = catalog.passes(col("col_type"), text, field_filter)
    verdict = when(is_valid, "ok").when(numbers.is_integer(text), "out_of_range")
    return (
        catalog.cells(lines, field_filter)
        .withColumn("verdict", verdict.otherwise("not_integer"))
        .withColumn("parsed", when(col("verdict") == "ok", text.try_cast("bigint")))
    )


def validate_numeric_fields(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Classify decimal, float and double fields as `ok`, `not_number` or `too_precise`.

    `n_digits` and `n_places` hold the precision and scale used in the check.
    """
    text = col("field")
    field_filter = make_type_filter("decimal", "float", "double")
    cells = catalog.cells(lines, field_filter)
    is_literal = col("is_literal")
    verdict = (
        when(~is_literal, "not_number")
        .when(catalog.passes(col("col_type"), text, field_filter), "ok")
        .otherwise("too_precise")
    )
    return cells.withColumn("is_literal", numbers.is_decimal_literal(text)).select(
        *cells.columns,
        when(is_literal, numbers.precision(text)).alias("n_digits"),
        when(is_literal, numbers.scale(text)).alias("n_places"),
        verdict.alias("verdict"),
    )


def profile_boolean_literals(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Count each literal in boolean columns and check it under the default and true-only rules."""
    text = col("field")
    return (
        catalog.cells(lines, make_type_filter("boolean"))
        .groupBy("feed", "col_name", "field")
        .agg(
            count("*").alias("n_lines"),
            resolve_field_type("boolean").accepts(text).alias("ok"),
            resolve_field_type("boolean", Rules(true_only=True))
            .accepts(text)
            .alias("ok_true_only"),
        )
    )


def validate_datetime_fields(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Parse date and timestamp fields with their declared pattern and normalize the format."""

    def parse_timestamp(field_type: FieldType) -> Column:
        return field_type.parse(col("field")).cast("timestamp_ntz")

    field_filter = make_type_filter("date", "timestamp")
    timestamp = catalog.by_type(col("col_type"), parse_timestamp, field_filter)
    cells = catalog.cells(lines, field_filter)
    return cells.withColumn("at", timestamp).select(
        *cells.columns,
        col("at").isNotNull().alias("ok"),
        format_timestamp_millis(col("at")).alias("parsed"),
    )
