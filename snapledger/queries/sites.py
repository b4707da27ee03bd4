"""Helpers that set up a working directory for running file jobs on archived extracts and results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, col

from snapledger.contract import Contract
from snapledger.functions.columns import nested_literal
from snapledger.functions.times import start_of_day
from snapledger.operators.calendar import DATE, Calendar
from snapledger.plans.backfill import backfill
from snapledger.plans.load import LoadJob
from snapledger.queries.inputs import PRODUCT_ROW, read_table, format_timestamps
from snapledger.sources.files import PARQUET
from snapledger.sources.folders import Folder
from snapledger.sources.landing import land_lines, land_rows, land_runs
from snapledger.sources.scratch import scratch_folder
from snapledger.sources.small import collect_bounded


def create_load_job(site: Folder, contract: Contract, **options: str | bool) -> LoadJob:
    """Create a load job with its staging, rejects and results folders under `site`."""
    roots = (site / name for name in ("staging", "rejects", "results"))
    return LoadJob(contract, *(root.path for root in roots), **options)


def get_model_folder(spark: SparkSession, model_root: str | None, name: str) -> Folder:
    """Return a model's folder under `model_root`, or a scratch folder if no root is given."""
    return (
        Folder(spark, model_root) / name if model_root else scratch_folder(spark, name)
    )


def get_earliest_extract(df: DataFrame) -> tuple[DataFrame, datetime]:
    """Return the earliest extract's rows and run time, using today's date if `df` is empty."""
    extract_date = df.agg(F.min(DATE)).first()[0] or date.today()
    return df.filter(col(DATE) == extract_date).drop(DATE), start_of_day(extract_date)


def deliver_first_extract(site: Folder, data_dir: str) -> tuple[str, datetime]:
    """Restore the earliest product extract as text files and return their path and run time."""
    lines, run_time = get_earliest_extract(
        read_table(site.spark, data_dir, "product_lines")
    )
    return land_lines(lines, "line_id", site / "inbox").path, run_time


def land_first_and_last_extracts(
    site: Folder, lines: DataFrame
) -> dict[str, dict[datetime, str]]:
    """Restore each feed's earliest and latest extracts and return `{feed: {run_time: path}}`."""
    date_ranges = collect_bounded(
        lines.groupBy("feed").agg(F.min(DATE), F.max(DATE)), "feeds"
    )
    dates_by_feed = {feed: (earliest, latest) for feed, earliest, latest in date_ranges}
    feed_dates = nested_literal(dates_by_feed, "map<string, array<date>>")[lines.feed]
    feed_no = array_position(
        nested_literal(list(dates_by_feed), "array<string>"), lines.feed
    )
    selected = lines.filter(array_contains(feed_dates, col(DATE))).withColumn(
        "feed_no", feed_no
    )
    inbox = land_lines(selected, "line_id", site / "inbox", by=["feed_no", DATE])
    extracts = {}
    for index, (feed, (earliest, latest)) in enumerate(dates_by_feed.items(), start=1):
        folder = inbox.partition("feed_no", index)
        # A feed with a single extract still produces two runs, which need distinct run names.
        first_run_time = min(
            start_of_day(earliest), start_of_day(latest) - timedelta(seconds=1)
        )
        extracts[feed] = {
            first_run_time: folder.partition(DATE, earliest).path,
            start_of_day(latest): folder.partition(DATE, latest).path,
        }
    return extracts


def restore_results(site: Folder, data_dir: str) -> Folder:
    """Restore the result root of previous runs, including unrelated and incomplete folders."""
    listing = read_table(site.spark, data_dir, "run_folders")
    return land_runs(
        listing, read_table(site.spark, data_dir, "run_lines"), site / "results"
    )


def get_daily_paths(inbox: Folder, df: DataFrame) -> dict[datetime, str]:
    """Map each extract's run time to its date partition path under `inbox`."""
    return {
        start_of_day(day): inbox.partition(DATE, day).path
        for day in Calendar.of(df).dates
    }


def load_parquet_extracts(
    spark: SparkSession, data_dir: str, **formats: str
) -> DataFrame:
    """Backfill the Parquet extracts in date order with the given formats and return all results."""
    site = scratch_folder(spark, "parquet-loads")
    rows = read_table(spark, data_dir, "product_rows")
    inbox = land_rows(rows, "row_id", site / "inbox", by=[DATE])
    job = create_load_job(site, PRODUCT_ROW, input_format=PARQUET, **formats)
    runs = backfill(spark, job, get_daily_paths(inbox, rows))
    return format_timestamps(
        job.read_results(spark, *(run.result.path for run in runs))
    )
