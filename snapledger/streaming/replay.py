"""Replay an archived table through a streaming job in its original arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from snapledger.functions.times import open_end, seconds_between
from snapledger.session import run_concurrently
from snapledger.sources.files import write_parquet
from snapledger.streaming.job import StreamJob, read_parquet_stream


def replay(job: StreamJob, archive_df: DataFrame, waves: int = 3) -> DataFrame:
    """Replay the rows in `waves` time buckets by `arrived_at` and return the job's final result.

    The job stops after each bucket and resumes from its checkpoint for the next.
    """
    arrival_seconds = seconds_between(open_end(), col("arrived_at"))
    start, end = archive_df.agg(
        zeroifnull(F.min(arrival_seconds)), zeroifnull(F.max(arrival_seconds))
    ).first()
    bucket = floor((arrival_seconds - start) * waves / (end - start + 1))
    pending_folders = [job.site / "pending" / f"wave-{i}" for i in range(waves)]
    write_tasks = [
        partial(write_parquet, archive_df.filter(bucket == i), pending_folders[i])
        for i in range(waves)
    ]
    run_concurrently(archive_df.sparkSession, write_tasks)
    input_folder = job.site / "inbox"
    input_folder.create()
    stream_df = read_parquet_stream(input_folder, archive_df.schema.toDDL())
    for folder in pending_folders:
        folder.move_to(input_folder / folder.name)
        job.catch_up(stream_df)
    return job.result()
