"""Readers and writers for text and Parquet files.

The writers fail if the target folder exists. They leave the `_SUCCESS` marker to the caller, which
knows when all related writes are complete (see `Folder.write_once`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from snapledger.sources.folders import Folder

CSV, QUOTED_CSV, PARQUET = FORMATS = ("csv", "quoted_csv", "parquet")

_BYTE_ORDER_MARK = "\ufeff"

# Lines never contain a carriage return, so using it for every special character makes the CSV
# writer output them unchanged.
_RAW_CSV_OPTIONS = {
    "sep": "\r",
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read headerless text files from paths or globs into a `line` column."""
    return spark.read.schema("line string").text(list(paths))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List non-empty files at a path or glob as `file` (URI), `length` and lazily read `content`."""
    files = (
        spark.read.format("binaryFile")
        .option("ignoreInvalidPartitionPaths", True)
        .load(path)
    )
    return files.select(col("_metadata.file_path").alias("file"), "length", "content")


def starts_with_bom() -> Column:
    """Return whether `line` starts with U+FEFF, which readers treat as a byte order mark (BOM)."""
    return col("line").startswith(_BYTE_ORDER_MARK)


def escape_leading_bom(lines: DataFrame, is_first_in_file: Column) -> DataFrame:
    """Double a leading BOM on a file's first line, since readers strip the first one."""
    needs_escape = col("_starts_file") & starts_with_bom()
    line = when(needs_escape, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(
        col("line")
    )
    flagged_lines = lines.withColumn("_starts_file", is_first_in_file)
    return flagged_lines.withColumn("line", line).drop("_starts_file")


def is_first_row_in_partition() -> Column:
    return monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )


def _create_writer(rows: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    return rows.write.options(**committer_options, maxRecordsPerFile=0).partitionBy(*by)


def write_text(lines: DataFrame, folder: Folder, by: Sequence[str] = ()) -> None:
    """Write the `line` column byte for byte as `.txt` files, partitioned by the `by` columns.

    Unpartitioned writes apply `escape_leading_bom`. Partitioned writes leave that to the caller,
    since only the caller knows which lines start a file.
    """
    lines = lines.select("line", *by)
    _create_writer(
        lines if by else escape_leading_bom(lines, is_first_row_in_partition()), by
    ).text(folder.path)


def write_csv(lines: DataFrame, folder: Folder) -> None:
    """Write non-empty, already delimited `line` values as headerless CSV, escaping leading BOMs."""
    lines = escape_leading_bom(lines.select("line"), is_first_row_in_partition())
    _create_writer(lines, ()).options(**_RAW_CSV_OPTIONS).csv(folder.path)


def write_parquet(
    rows: DataFrame, folder: Folder, by: Sequence[str] = (), **options: str
) -> None:
    """Write Parquet files, partitioned by the `by` columns."""
    _create_writer(rows, by).options(**options).parquet(folder.path)


def publish_text(lines: DataFrame, folder: Folder, by: Sequence[str] = ()) -> None:
    """Write the `line` column as text files and mark the folder complete, unless it already is."""
    folder.write_once(lambda target: write_text(lines, target, by))


def publish_table(rows: DataFrame, folder: Folder, by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table and mark it complete, unless it already is, then read it back."""
    folder.write_once(lambda target: write_parquet(rows, target, by))
    return (
        folder.spark.read.schema(rows.schema).parquet(folder.path).select(*rows.columns)
    )
