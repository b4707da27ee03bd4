"""End-to-end daily loads, from input files to result files."""

from snapledger.queries.loads.jobs import (
    configured_feed_loads,
    daily_load_csv,
    daily_load_parquet,
    first_load_csv,
    load_csv_to_parquet,
    load_parquet_to_csv,
    read_latest_run,
    replay_daily_loads,
    resume_stopped_load,
)

__all__ = [
    "first_load_csv",
    "daily_load_csv",
    "daily_load_parquet",
    "load_csv_to_parquet",
    "load_parquet_to_csv",
    "configured_feed_loads",
    "replay_daily_loads",
    "resume_stopped_load",
    "read_latest_run",
]
