"""Run folders: each run writes into a folder named after its run time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from snapledger.functions.patterns import TimePattern
from snapledger.sources.folders import Folder

# The run name format, as a Spark datetime pattern and as a Python strftime format.
_NAME_PATTERN = TimePattern("yyyy_MM_dd_HH_mm_ss")
_NAME_FORMAT = "%Y_%m_%d_%H_%M_%S"


def format_run_name(run_time: datetime) -> str:
    """Format a run time as a run folder name."""
    return run_time.strftime(_NAME_FORMAT).zfill(len(_NAME_PATTERN.pattern))


def is_run_name(name: str) -> bool:
    """Return whether the entire name is a valid timestamp, ruling out hidden or unrelated folders."""
    try:
        return format_run_name(datetime.strptime(name, _NAME_FORMAT)) == name
    except ValueError:
        return False


def newest_run(root: Folder, other_than: str | None = None) -> Folder | None:
    """Return the latest finished run under `root` by folder name, or None if there is none."""
    names = (
        name
        for name in reversed(root.names())
        if name != other_than and is_run_name(name)
    )
    return next((root / name for name in names if (root / name).is_finished()), None)


def parse_run_time(name: Column) -> Column:
    """Parse a folder name into a timestamp, or null if it is not a valid run name."""
    return _NAME_PATTERN.parse(name)


def filter_finished_runs(listing_df: DataFrame) -> DataFrame:
    """Filter a folder listing with the columns (folder, finished) to the finished runs."""
    return listing_df.filter(col("finished") & _NAME_PATTERN.matches(col("folder")))
