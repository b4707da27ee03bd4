"""Backfill the daily load over a series of extracts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from snapledger.plans.load import LoadJob, LoadRun
from snapledger.session import run_concurrently


def backfill(
    spark: SparkSession, job: LoadJob, extract_paths: Mapping[datetime, str]
) -> list[LoadRun]:
    """Load extracts in run time order, comparing each with the previous run's written result.

    The earliest extract is an initial load. Staging does not depend on earlier runs, so all
    extracts are staged concurrently. A restarted backfill resumes after its last finished run.
    """
    runs = {
        run_time: LoadRun(spark, job, run_time) for run_time in sorted(extract_paths)
    }
    pending = [
        run_time for run_time, run in runs.items() if not run.result.is_finished()
    ]
    run_concurrently(
        spark,
        [
            partial(runs[run_time].stage, extract_paths[run_time])
            for run_time in pending
        ],
    )
    previous_path = None
    for run_time in runs:
        previous_path = job.run(
            spark, extract_paths[run_time], run_time, previous_path
        ).result.path
    return list(runs.values())
