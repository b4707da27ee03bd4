"""Collect small tables, such as calendars and schemas, to the driver with a row limit check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

MAX_COLLECT_ROWS = 100_000


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect all rows of a control table whose size does not grow with the job's data volume.

    Raises:
        ValueError: if the row count exceeds `MAX_COLLECT_ROWS`; the result is never truncated.
    """
    rows = df.take(MAX_COLLECT_ROWS + 1)
    if len(rows) > MAX_COLLECT_ROWS:
        raise ValueError(f"more than {MAX_COLLECT_ROWS:,} {description}")
    return rows
