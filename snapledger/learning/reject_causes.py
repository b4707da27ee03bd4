"""Group rejected lines by likely root cause, without labels.

Each column's expected shapes are learned from its valid values. An invalid value is described by
the edit between its shape and a similar, frequent valid shape, such as `" " added at the end`.
The edit omits the feed and column, so the same formatting error forms one group wherever it
occurs. Lines that cannot be mapped to columns are described by their layout error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    least,
    left,
    length,
    levenshtein,
    lit,
    log10,
    min_by,
    replace,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
)

from snapledger.functions.fields import split_quoted
from snapledger.functions.text import count_occurrences, shape
from snapledger.operators.deliveries import SEPARATORS
from snapledger.operators.feeds import FeedCatalog, checked_field
from snapledger.operators.skew import lookup
from snapledger.operators.validation import with_fields
from snapledger.session import run_concurrently
from snapledger.sources.scratch import materialize

_LINE_KEY = ("feed", "line_id")
_HEADER_CAUSE = "header line"


def assign_causes(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Return one row per rejected line in (feed, line_id, line), with its likely `cause`.

    A line with several errors gets the most frequent cause, unless it is a header. `sole_cause` is
    true if fixing that cause alone makes the line valid, and `evidence` is the offending text.
    """
    layout_errors, value_errors = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(_diagnose_layout_errors(lines, catalog)),
            lambda: materialize(_diagnose_value_errors(lines, catalog)),
        ],
    )
    errors = layout_errors.unionByName(value_errors, allowMissingColumns=True)
    cause_counts = errors.groupBy("cause").agg(count("*").alias("n_symptoms"))
    precedence = [col("cause") == _HEADER_CAUSE, col("n_symptoms")]
    return (
        lookup(errors, cause_counts, ["cause"])
        .groupBy(*_LINE_KEY)
        .agg(
            F.max(struct(*precedence, "cause", "col_name", "evidence")).alias("main"),
            (F.min("cause") == F.max("cause")).alias("sole_cause"),
        )
        .select(
            *_LINE_KEY, "main.cause", "main.col_name", "main.evidence", "sole_cause"
        )
    )


def rank_causes(line_causes: DataFrame) -> DataFrame:
    """Return counts and the first example per cause, ranked by how many lines a fix would clear."""
    return (
        line_causes.groupBy("cause")
        .agg(
            count("*").alias("n_lines"),
            count_if("sole_cause").alias("n_cleared"),
            count_distinct("feed").alias("n_feeds"),
            min_by("evidence", struct(*_LINE_KEY)).alias("example"),
        )
        .orderBy(desc("n_cleared"), "cause")
    )


def _diagnose_layout_errors(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    line = col("line")
    n_columns = size(catalog.layout())
    cause = when(~catalog.is_declared(), "feed has no contract")
    cause = cause.when(line.rlike(r"\A[\s,]*+\z"), "blank line")
    for name, separator in SEPARATORS.items():
        uses_separator = ~line.contains(",") & (
            count_occurrences(line, separator) >= n_columns - 1
        )
        cause = cause.when(uses_separator, f"separated by {name}")
    cause = (
        cause.when(size("fields") < n_columns, "fields missing at the end")
        .when(size(split_quoted(line)) == n_columns, "comma inside quotes")
        .otherwise("undeclared extra fields")
    )
    malformed = with_fields(lines).filter(
        ~catalog.is_declared() | (size("fields") != n_columns)
    )
    return malformed.select(*_LINE_KEY, cause.alias("cause"), line.alias("evidence"))


def _diagnose_value_errors(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    value = col("field")
    is_invalid = ~catalog.passes(col("col_type"), value)
    # In one pass, count valid fields by shape and keep each invalid field as a separate row.
    shape_counts = materialize(
        catalog.cells(lines, checked_field)
        .withColumn("failure", when(is_invalid, struct("line_id", "col_type", "field")))
        .groupBy("feed", "col_name", shape(value).alias("shape"), "failure")
        .count()
    )
    failures = shape_counts.filter("failure IS NOT NULL").select(
        "feed", "col_name", "shape", "failure.*"
    )
    # A type accepts only a few dozen shapes, so the collected lists stay small for any input.
    valid_shapes = (
        shape_counts.filter("failure IS NULL")
        .groupBy("feed", "col_name")
        .agg(collect_list(struct("shape", "count")).alias("usual"))
    )

    def score_shape(candidate: Column) -> Column:
        cost = levenshtein(candidate["shape"], "shape") - log10(candidate["count"])
        return struct(cost.alias("cost"), candidate["shape"].alias("shape"))

    nearest_shape = coalesce(
        array_min(transform("usual", score_shape))["shape"], lit("")
    )
    has_valid_shape = array_contains("usual.shape", col("shape"))
    cause = (
        when(value == col("col_name"), _HEADER_CAUSE)
        .when(value == "", "empty field")
        .when(has_valid_shape, _invalid_value_cause(col("col_type")))
        .when(
            col("nearest").contains("9") & ~col("shape").contains("9"),
            "placeholder text",
        )
        .otherwise(_diff_shapes(col("nearest"), col("shape")))
    )
    return (
        lookup(failures, valid_shapes, ["feed", "col_name"])
        .withColumn("nearest", nearest_shape)
        .select(*_LINE_KEY, cause.alias("cause"), "col_name", value.alias("evidence"))
    )


def _invalid_value_cause(col_type: Column) -> Column:
    """Return the cause for a value of this type that has a valid shape but fails validation."""
    return (
        when(col_type.contains("<"), "impossible date or time")
        .when(col_type.isin("int", "long"), "integer out of range")
        .when(col_type == "boolean", "unknown word for a boolean")
        .otherwise("too many decimals")
    )


def _diff_shapes(expected: Column, actual: Column) -> Column:
    """Describe how two shapes differ after stripping their common prefix and suffix."""
    min_len = least(length(expected), length(actual))

    def common_affix_length(
        take: Callable[[Column, Column], Column], max_len: Column
    ) -> Column:
        lengths = sequence(lit(0), max_len)
        return array_max(
            F.filter(lengths, lambda n: take(expected, n) == take(actual, n))
        )

    prefix_len = common_affix_length(left, min_len)
    suffix_len = common_affix_length(right, min_len - prefix_len)
    removed, added = (
        s.substr(prefix_len + 1, length(s) - prefix_len - suffix_len)
        for s in (expected, actual)
    )
    position = (
        when(suffix_len == 0, "at the end")
        .when(prefix_len == 0, "at the start")
        .otherwise("inside")
    )
    wrapping = replace(added, removed, lit("..."))
    return (
        when(removed == "", format_string('"%s" added %s', added, position))
        .when(added == "", format_string('"%s" missing %s', removed, position))
        .when(added.contains(removed), format_string("wrapped as %s", wrapping))
        .otherwise(format_string('"%s" in place of "%s"', added, removed))
    )
