"""Helpers for validity timestamps and their string formats.

All timestamps are timezone-naive (`timestamp_ntz`). `date_format` and `date_trunc` convert through
the session time zone, which shifts values in a daylight-saving gap. This module avoids both, so
no result depends on `spark.sql.session.timeZone`.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    when,
)

# Sentinel end timestamp for a version that is still current.
OPEN_END = "9999-12-31 23:59:59"


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given date."""
    return datetime.combine(day, time.min)


def timestamp_literal(value: datetime | date | str) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def open_end() -> Column:
    """Return the sentinel end timestamp for a version that is still current."""
    return timestamp_literal(OPEN_END)


def is_open(valid_to: str = "valid_to") -> Column:
    """Check whether a version is still current."""
    return col(valid_to) == open_end()


def format_timestamp_millis(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS."""
    text = ts.cast("string")
    fraction = rpad(regexp_extract(text, r"\.([0-9]+)", 1), 3, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def format_audit_timestamp(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd_HH:mm:ss for result files. `OPEN_END` keeps its space."""
    formatted = replace(ts.cast("string"), lit(" "), lit("_"))
    return when(ts == open_end(), OPEN_END).otherwise(formatted)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, treating every day as 86,400 seconds."""
    return (end - start).cast("bigint")


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(lit(0), hour(ts))
