"""Delivery-level data quality checks for lines with a date, sender, file name and arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    map_from_entries,
    median,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from snapledger.contract import Contract
from snapledger.functions.columns import multiset_digest
from snapledger.functions.fields import split_plain
from snapledger.functions.text import count_occurrences
from snapledger.operators.calendar import DATE, Calendar
from snapledger.operators.skew import lookup
from snapledger.sources.scratch import materialize

FILE_KEY = (DATE, "sender", "file_name")

# Candidate field separators; ties go to the one listed first.
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}


def is_late(arrival_column: str = "arrived_at") -> Column:
    """Check whether the arrival date is after the extract date."""
    return col(arrival_column).cast("date") > col(DATE)


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find files that contain the same lines, in any order, as a previously read file.

    Files are compared by a 128-bit digest built with partial aggregation, so no lines are shuffled.
    """
    files_df = materialize(
        lines_df.groupBy(*FILE_KEY).agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            multiset_digest("line").alias("digest"),
        )
    )
    original = F.min(struct("first_line_id", DATE, "file_name")).alias("original")
    return (
        lookup(files_df, files_df.groupBy("digest").agg(original), ["digest"], "inner")
        .filter("first_line_id != original.first_line_id")
        .select(
            *FILE_KEY,
            "n_lines",
            col("original")[DATE].alias("original_date"),
            col("original.file_name").alias("original_file"),
        )
    )


def classify_deliveries(
    lines_df: DataFrame, calendar: Calendar, min_volume_ratio: float = 0.75
) -> DataFrame:
    """Classify each sender and date as `missing`, `late`, `short` of its median volume, or `ok`."""
    deliveries_df = lines_df.groupBy("sender", DATE).agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_lines"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    entry = struct(DATE, struct("n_files", "n_lines", "first_arrived_at"))
    # The collected list is bounded: a sender has at most one entry per calendar date.
    senders_df = deliveries_df.groupBy("sender").agg(
        map_from_entries(collect_list(entry)).alias("by_date"),
        median("n_lines").alias("usual_lines"),
    )
    delivery = col("by_date")[col(DATE)]
    status = (
        when(col("n_lines") == 0, "missing")
        .when(is_late("first_arrived_at"), "late")
        .when(col("n_lines") < min_volume_ratio * col("usual_lines"), "short")
        .otherwise("ok")
    )
    return (
        senders_df.withColumn(DATE, explode(calendar.as_array()))
        .select(
            DATE,
            "sender",
            zeroifnull(delivery["n_files"]).alias("n_files"),
            zeroifnull(delivery["n_lines"]).alias("n_lines"),
            delivery["first_arrived_at"].alias("first_arrived_at"),
            "usual_lines",
        )
        .withColumn("status", status)
    )


def detect_file_layouts(lines_df: DataFrame, contract: Contract) -> DataFrame:
    """Detect each file's most common field count and separator; `drifted` flags schema drift."""
    line = col("line")
    width_counts_df = lines_df.groupBy(
        *FILE_KEY, size(split_plain(line)).alias("width")
    ).agg(
        count("*").alias("n"),
        *(
            F.sum(count_occurrences(line, char)).alias(name)
            for name, char in SEPARATORS.items()
        ),
    )
    max_count = greatest(*(F.sum(name) for name in SEPARATORS))
    separator = coalesce(*(when(F.sum(name) == max_count, name) for name in SEPARATORS))
    has_drifted = (col("n_fields") != contract.width) | (col("separator") != "comma")
    return (
        width_counts_df.groupBy(*FILE_KEY)
        .agg(
            F.sum("n").alias("n_lines"),
            min_by("width", struct(-col("n"), "width")).alias("n_fields"),
            (F.max("n") / F.sum("n")).alias("share"),
            separator.alias("separator"),
        )
        .withColumn("drifted", has_drifted)
    )
