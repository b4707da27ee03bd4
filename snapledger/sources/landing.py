"""Helpers that restore archived extracts and results as input files for file jobs."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, row_number

from snapledger.functions.columns import nested_literal, is_true
from snapledger.operators.dedup import first_per_key
from snapledger.session import get_shuffle_partitions
from snapledger.sources.files import (
    escape_leading_bom,
    is_first_row_in_partition,
    starts_with_bom,
    write_parquet,
    write_text,
)
from snapledger.sources.folders import Folder
from snapledger.sources.small import collect_bounded

# Part file numbers are padded to five digits, so beyond this limit their names sort out of order.
_MAX_PARTITIONS = 100_000


def _range_sort(rows: DataFrame, *sort_cols: str) -> DataFrame:
    if get_shuffle_partitions(rows.sparkSession) <= _MAX_PARTITIONS:
        return rows.orderBy(*sort_cols)
    return rows.repartitionByRange(_MAX_PARTITIONS, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def land_lines(
    lines: DataFrame, sort_col: str, folder: Folder, by: Sequence[str] = ()
) -> Folder:
    """Write `line` as text files that, read in name order, are sorted by the unique `sort_col`."""
    lines = lines.select("line", sort_col, *by)
    if not by:
        write_text(_range_sort(lines, sort_col), folder)
        return folder
    bom_first_lines = first_per_key(lines, by, [sort_col]).filter(starts_with_bom())
    keys_to_escape = [
        row[sort_col]
        for row in collect_bounded(bom_first_lines.select(sort_col), "folders")
    ]
    is_first_in_file = is_first_row_in_partition() | col(sort_col).isin(keys_to_escape)
    escaped_lines = escape_leading_bom(
        _range_sort(lines, *by, sort_col), is_first_in_file
    )
    write_text(escaped_lines.sortWithinPartitions(*by, sort_col), folder, by)
    return folder


def land_unordered(lines: DataFrame, folder: Folder, by: Sequence[str]) -> Folder:
    """Write the `line` column partitioned by the `by` columns, avoiding a shuffle for most rows.

    The few lines that start with a byte order mark are shuffled into separate files.
    """
    lines = lines.select("line", *by)
    is_first = row_number().over(Window.partitionBy(*by).orderBy("line")) == 1
    bom_lines = escape_leading_bom(lines.filter(starts_with_bom()), is_first)
    write_text(lines.filter(~is_true(starts_with_bom())).union(bom_lines), folder, by)
    return folder


def land_rows(
    rows: DataFrame, sort_col: str, folder: Folder, by: Sequence[str] = ()
) -> Folder:
    """Write Parquet files that, read in name order, are sorted by `sort_col`, which is dropped."""
    write_parquet(_range_sort(rows, *by, sort_col).drop(sort_col), folder, by)
    return folder


def land_runs(listing: DataFrame, lines: DataFrame, root: Folder) -> Folder:
    """Restore a new result root from its listing (folder, finished) and lines (folder, line)."""
    folders = collect_bounded(
        listing.filter(~col("folder").isin("", ".", "..")), "run folders"
    )
    folder_names = nested_literal([entry.folder for entry in folders], "array<string>")
    indexed_lines = lines.withColumn(
        "entry", array_position(folder_names, col("folder"))
    )
    land_unordered(indexed_lines.filter("entry > 0"), root, by=["entry"])
    for index, entry in enumerate(folders, start=1):
        source = root.partition("entry", index)
        target = root / quote(entry.folder, safe="")
        source.create()
        source.move_to(target)
        if entry.finished:
            target.mark_finished()
    return root
