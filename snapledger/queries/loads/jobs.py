"""Daily load jobs for each supported format, replayed on archived deliveries.

Each query restores the delivered files, runs the production job on them in a scratch folder,
and returns the job's output.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from snapledger.functions.times import format_audit_timestamp
from snapledger.operators.calendar import DATE
from snapledger.operators.changelog import AUDIT_COLUMNS
from snapledger.operators.result_lines import parse_raw_result_lines, with_audit_columns
from snapledger.operators.validation import get_field_text
from snapledger.plans.backfill import backfill
from snapledger.plans.load import NEWEST_RUN, LoadRun
from snapledger.queries.inputs import (
    PRODUCT_LINE,
    PRODUCT_ROW,
    read_feeds_with_catalog,
    read_table,
    format_timestamps,
)
from snapledger.queries.sites import (
    get_daily_paths,
    land_first_and_last_extracts,
    deliver_first_extract,
    get_earliest_extract,
    create_load_job,
    load_parquet_extracts,
    restore_results,
)
from snapledger.session import run_concurrently
from snapledger.sources.files import CSV, PARQUET, publish_text, read_lines
from snapledger.sources.folders import Folder
from snapledger.sources.landing import land_lines, land_rows
from snapledger.sources.runs import filter_finished_runs, newest_run
from snapledger.sources.scratch import scratch_folder


def _prepare_incremental_load(work_dir: Folder, data_dir: str) -> tuple[str, datetime]:
    steps = (deliver_first_extract, restore_results)
    return run_concurrently(
        work_dir.spark, [partial(step, work_dir, data_dir) for step in steps]
    )[0]


def _read_result_lines(spark: SparkSession, *runs: LoadRun) -> DataFrame:
    return parse_raw_result_lines(read_lines(spark, *(run.result.path for run in runs)))


def first_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, writing each valid line of the earliest extract as an open insert."""
    work_dir = scratch_folder(spark, "first-load")
    run = create_load_job(work_dir, PRODUCT_LINE).run(
        spark, *deliver_first_extract(work_dir, data_dir)
    )
    return read_lines(spark, run.result.path).select(
        lit(run.name).alias("run_name"), "line"
    )


def daily_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest extract incrementally against the latest run's open and closed rows."""
    work_dir = scratch_folder(spark, "daily-load")
    inbox, run_time = _prepare_incremental_load(work_dir, data_dir)
    latest_run = newest_run(work_dir / "results")
    previous = f"{latest_run.path}/*" if latest_run else NEWEST_RUN
    job = create_load_job(work_dir, PRODUCT_LINE, live_only=False)
    return _read_result_lines(spark, job.run(spark, inbox, run_time, previous))


def load_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a feed's CSV results to typed Parquet, comparing with the latest run's live rows."""
    work_dir = scratch_folder(spark, "csv-to-parquet")
    inbox, run_time = _prepare_incremental_load(work_dir, data_dir)
    job = create_load_job(
        work_dir,
        PRODUCT_LINE,
        staging_format=PARQUET,
        result_format=PARQUET,
        previous_format=CSV,
    )
    return format_timestamps(job.run(spark, inbox, run_time, NEWEST_RUN).read_result())


def load_parquet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from Parquet to unquoted CSV; read it back to show values round-trip."""
    work_dir = scratch_folder(spark, "parquet-to-csv")
    rows, run_time = get_earliest_extract(read_table(spark, data_dir, "product_rows"))
    inbox = land_rows(rows, "row_id", work_dir / "inbox")
    run = create_load_job(work_dir, PRODUCT_ROW, input_format=PARQUET).run(
        spark, inbox.path, run_time
    )
    formatted_timestamps = {
        name: format_audit_timestamp(col(name)) for name in ("valid_from", "valid_to")
    }
    return run.read_result().withColumns(formatted_timestamps)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted before its result is marked finished, then rerun to recover."""
    work_dir = scratch_folder(spark, "resumed-load")
    inbox, run_time = _prepare_incremental_load(work_dir, data_dir)
    job = create_load_job(work_dir, PRODUCT_LINE)
    interrupted_run = LoadRun(spark, job, run_time)
    interrupted_run.stage(inbox)
    interrupted_run.write_result(NEWEST_RUN)
    job.run(spark, inbox, run_time, NEWEST_RUN)
    # A scheduler may retry a finished run, so rerunning it must be a no-op.
    return _read_result_lines(spark, job.run(spark, inbox, run_time, NEWEST_RUN))


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every CSV extract in date order and return the rows of all runs."""
    work_dir = scratch_folder(spark, "backfill")
    lines = read_table(spark, data_dir, "product_lines")
    inbox = land_lines(lines, "line_id", work_dir / "inbox", by=[DATE])
    runs = backfill(
        spark, create_load_job(work_dir, PRODUCT_LINE), get_daily_paths(inbox, lines)
    )
    return _read_result_lines(spark, *runs)


def daily_load_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial and incremental loads using Parquet for input, staging and results."""
    return load_parquet_extracts(
        spark, data_dir, staging_format=PARQUET, result_format=PARQUET
    )


def configured_feed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed that declares a key, load its latest extract with the earliest as baseline."""
    work_dir = scratch_folder(spark, "feed-loads")
    lines, catalog = read_feeds_with_catalog(spark, data_dir)
    extracts = land_first_and_last_extracts(
        work_dir, lines.filter(catalog.with_keys().is_declared())
    )

    def load_feed(feed: str) -> DataFrame:
        job = create_load_job(work_dir.partition("feed", feed), catalog.contracts[feed])
        _, second_run = backfill(spark, job, extracts[feed])
        return _read_result_lines(spark, second_run).select(
            lit(feed).alias("feed"), "*"
        )

    results = run_concurrently(spark, [partial(load_feed, feed) for feed in extracts])
    empty_result = _read_result_lines(spark).select(lit("").alias("feed"), "*")
    return reduce(DataFrame.unionByName, results, empty_result)


def _read_latest_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest finished run's archived lines, scanning only that run's data."""
    runs = filter_finished_runs(read_table(spark, data_dir, "run_folders"))
    latest_folder = runs.agg(F.max("folder")).first()[0]
    return read_table(spark, data_dir, "run_lines").filter(
        col("folder") == lit(latest_folder)
    )


def read_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run's raw product fields and audit columns, quarantining malformed lines."""
    lines = with_audit_columns(_read_latest_run_lines(spark, data_dir), PRODUCT_LINE)
    publish_text(
        lines.filter("NOT whole"), scratch_folder(spark, "latest-run") / "damaged"
    )
    product_columns = [
        get_field_text(field).alias(field.name) for field in PRODUCT_LINE.fields
    ]
    well_formed = lines.filter("whole").select(
        "line_id", "folder", *product_columns, *AUDIT_COLUMNS, "live"
    )
    return format_timestamps(well_formed)
