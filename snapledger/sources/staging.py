"""Staging folders that preserve input order.

Deduplication runs after staging and keeps the extract's first row per key, but Spark reads file
blocks in no particular order. Each row therefore gets two sort keys: its block's byte offset if all
input files were concatenated in name order, and its position within the task that read it. Parquet
staging stores these as columns. Text staging must leave lines unchanged, so it instead assigns
blocks to part files by offset, and the physical order of the output encodes both sort keys. In both
formats the staging folder has no subfolders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    split_part,
    xxhash64,
)

from snapledger.session import get_shuffle_partitions
from snapledger.sources.files import (
    list_files,
    read_lines,
    write_csv,
    write_parquet,
    write_text,
)
from snapledger.sources.folders import Folder

INPUT_ORDER = _BLOCK, _POSITION = ("_input_block", "_input_position")

_INPUT_BYTES = "_input_bytes"
_BYTES_PER_PART = 1 << 40


def with_input_order(scan_df: DataFrame, path: str) -> DataFrame:
    """Add the `INPUT_ORDER` columns to an untransformed scan of the files at a path or glob.

    The offsets table has three numbers per entry in the file listing that Spark already holds to
    plan the scan, so it is small enough to broadcast whenever the scan can be planned.
    """
    # An always-true partition key puts all files in one window without the no-partition warning.
    file_window = Window.partitionBy(col("length") >= 0).orderBy("file")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = list_files(scan_df.sparkSession, path).select(
        xxhash64("file").alias("_file"),
        (F.sum("length").over(file_window) - col("length")).alias("_file_start"),
        F.sum("length").over(full_window).alias(_INPUT_BYTES),
    )
    position_columns = {
        "_file": xxhash64("_metadata.file_path"),
        _BLOCK: col("_metadata.file_block_start"),
        _POSITION: monotonically_increasing_id(),
    }
    joined_df = scan_df.withColumns(position_columns).join(
        broadcast(offsets_df), "_file", "left"
    )
    file_offset = coalesce(
        "_file_start", raise_error("an input file changed while it was read")
    )
    return joined_df.withColumn(_BLOCK, file_offset + col(_BLOCK)).drop(
        "_file", "_file_start"
    )


def stage_lines(
    df: DataFrame, line: Column, folder: Folder, may_be_empty: bool
) -> None:
    """Stage the output of `with_input_order` as `.csv` files, numbered in input order.

    Spark's CSV writer cannot write empty lines, so `.txt` files are written if `may_be_empty`.
    """
    write_fn = write_text if may_be_empty else write_csv
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = least(
        floor(col(_BLOCK) / col(_INPUT_BYTES) * n_partitions), lit(n_partitions - 1)
    )
    lines_df = df.select(
        line.alias("line"), *INPUT_ORDER, partition_id.cast("int").alias("part")
    )
    write_fn(
        lines_df.repartitionById(n_partitions, "part").sortWithinPartitions(
            *INPUT_ORDER
        ),
        folder,
    )


def stage_parquet(
    df: DataFrame, columns: Sequence[Column | str], folder: Folder
) -> None:
    """Stage the output of `with_input_order` as Parquet, without a shuffle."""
    write_parquet(df.select(*columns, *INPUT_ORDER), folder)


def read_staged_lines(folder: Folder) -> DataFrame:
    """Read the staged `line` column with `INPUT_ORDER` columns that reproduce the input order."""
    partition_id = split_part("_metadata.file_name", lit("-"), lit(2)).cast("long")
    block_offset = partition_id * _BYTES_PER_PART + col("_metadata.file_block_start")
    order_columns = {_BLOCK: block_offset, _POSITION: monotonically_increasing_id()}
    return read_lines(folder.spark, folder.path).withColumns(order_columns)


def read_staged_parquet(folder: Folder, schema: str) -> DataFrame:
    """Read staged Parquet data, including its `INPUT_ORDER` columns."""
    reader = folder.spark.read.schema(f"{schema}, {_BLOCK} bigint, {_POSITION} bigint")
    return reader.parquet(folder.path)
