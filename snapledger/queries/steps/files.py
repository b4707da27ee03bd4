"""The load's individual read and write steps. Each sink query returns the data it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapledger.operators.calendar import DATE
from snapledger.operators.changelog import build_initial_load
from snapledger.operators.validation import check_lines, is_valid_row
from snapledger.plans.load import LoadRun
from snapledger.plans.results import ResultFiles
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    PRODUCT_ROW,
    read_product_rows,
    read_table,
    format_timestamps,
)
from snapledger.queries.sites import create_load_job, restore_results
from snapledger.queries.steps.capture import product_row_changelog
from snapledger.sources import files
from snapledger.sources.folders import Folder
from snapledger.sources.landing import land_lines
from snapledger.sources.runs import newest_run
from snapledger.sources.scratch import scratch_folder

_ANY_RUN_GLOB = "[0-9]" * 4 + "_[0-9][0-9]" * 5
_TEXT_RESULTS = ResultFiles(PRODUCT_LINE, files.CSV, typed=False)


def _land_all_extracts(spark: SparkSession, data_dir: str, site: Folder) -> Folder:
    return land_lines(
        read_table(spark, data_dir, "product_lines"), "line_id", site / "inbox"
    )


def scan_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered text files by glob, treating headers as ordinary lines."""
    inbox = _land_all_extracts(spark, data_dir, scratch_folder(spark, "scan"))
    return files.read_lines(spark, f"{inbox.path}/*.txt")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet extracts with their declared schema."""
    return read_product_rows(spark, data_dir)


def _create_staged_run(
    spark: SparkSession, data_dir: str, staging_format: str
) -> LoadRun:
    """Create a load run with all extracts validated and staged."""
    site = scratch_folder(spark, "staged")
    run = LoadRun(
        spark,
        create_load_job(site, PRODUCT_LINE, staging_format=staging_format),
        datetime.now(),
    )
    run.stage(_land_all_extracts(spark, data_dir, site).path)
    return run


def scan_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage all extracts, then read the typed rows from the staging folder."""
    return (
        _create_staged_run(spark, data_dir, files.QUOTED_CSV)
        .read_staging()
        .select(*PRODUCT_LINE.names)
    )


def scan_existing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product fields of previous results as a load does: by glob, without validation."""
    root = restore_results(scratch_folder(spark, "existing"), data_dir)
    if not root.matching(_ANY_RUN_GLOB):
        return files.read_lines(spark)
    previous = _TEXT_RESULTS.read_previous(
        spark, (root / _ANY_RUN_GLOB).path, live_only=False
    )
    return previous.rows.select("line")


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the latest completed run, found by listing the result root."""
    run = newest_run(restore_results(scratch_folder(spark, "latest"), data_dir))
    run_name, paths = (run.name, [run.path]) if run else ("", [])
    return files.read_lines(spark, *paths).select(
        lit(run_name).alias("run_name"), "line"
    )


def sink_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid product lines unchanged as CSV."""
    return files.read_lines(
        spark, _create_staged_run(spark, data_dir, files.CSV).staging.path
    )


def sink_staging_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid product lines as typed Parquet."""
    return (
        _create_staged_run(spark, data_dir, files.PARQUET)
        .read_staging()
        .select(*PRODUCT_LINE.names)
    )


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid product lines with their rejection reasons, as a load does."""
    return files.read_lines(
        spark, _create_staged_run(spark, data_dir, files.CSV).rejects.path
    )


def sink_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all valid lines to headerless CSV as inserts stamped with their extract's run time."""
    lines = check_lines(read_table(spark, data_dir, "product_lines"), PRODUCT_LINE)
    versions = build_initial_load(
        lines.filter(is_valid_row()), col(DATE).cast("timestamp_ntz")
    )
    output = scratch_folder(spark, "result") / "csv"
    output.write_once(lambda folder: _TEXT_RESULTS.write(versions, folder))
    return files.read_lines(spark, output.path)


def sink_result_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changelog of the Parquet extracts as Parquet, including its audit columns."""
    output = scratch_folder(spark, "result") / "parquet"
    result_files = ResultFiles(PRODUCT_ROW, files.PARQUET, typed=True)
    output.write_once(
        lambda folder: result_files.write(
            product_row_changelog(spark, data_dir), folder
        )
    )
    return format_timestamps(result_files.read(spark, output.path))
