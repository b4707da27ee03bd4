"""Tests for streaming change data capture reads and writes on small and large batches."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapledger.queries.inputs import PRODUCT_LINE
from snapledger.sources.folders import Folder
from snapledger.streaming import table
from snapledger.streaming.job import read_parquet_stream
from snapledger.streaming.lines import ChangeCaptureJob
from tests.compare import assert_same_rows
from tests.tables import make_df

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (3, 4, 5))
SCHEMA = "line_id bigint, extract_date date, line string"


def run_change_capture(job_dir: Folder, *batches: list[tuple]) -> ChangeCaptureJob:
    """Write each batch to a Parquet file and process it with a new job instance."""
    input_dir = job_dir / "inbox"
    input_dir.create()
    for batch_index, rows in enumerate(batches):
        path = Path(input_dir.path, f"{batch_index}.parquet")
        pq.write_table(make_df(job_dir.spark, SCHEMA, rows).toArrow(), path)
        job = ChangeCaptureJob(job_dir, PRODUCT_LINE)
        job.catch_up(read_parquet_stream(input_dir, SCHEMA))
    return job


def test_large_batch_is_scanned_once(strained_spark, tmp_path, monkeypatch):
    plans = []
    write_ordered = table.write_ordered
    near_values = table.near_values

    def record_plan_and_write(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write_ordered(df, *args, **kwargs)

    def fail_on_batch_scan(batch_df, *args):
        return near_values(
            batch_df.filter("raise_error('the batch was read') IS NULL"), *args
        )

    monkeypatch.setattr(table, "write_ordered", record_plan_and_write)
    monkeypatch.setattr(table, "near_values", fail_on_batch_scan)
    batches = (
        [(n, day, f"{n},A,x,{day.day}") for n in range(500)] for day in (FIRST, SECOND)
    )
    job = run_change_capture(Folder(strained_spark, str(tmp_path)), *batches)
    assert sorted(job.result().groupBy("op").count().collect()) == [
        ("I", 500),
        ("U", 500),
    ]
    first_plan, second_plan = plans
    assert (
        "FileScan" not in first_plan
        and "partial_min_by" in first_plan.rpartition("Exchange ")[2]
    )
    assert [
        second_plan.count(node) for node in ("FileScan", "Exchange ", "Sort [")
    ] == [2, 1, 1]


def test_dirty_and_late_lines_update_only_affected_keys(either_spark, tmp_path):
    # The invalid, duplicate and null-date lines are synthetic test data.
    invalid_rows = [(90, FIRST, None), (91, FIRST, ""), (92, FIRST, ",A,x,1")]
    on_time_rows = [
        (10, FIRST, "1,A,x,1"),
        (30, THIRD, "1,A,x,1"),
        (11, FIRST, "2,,,2"),
    ]
    on_time_rows += [
        (21, SECOND, "3,A,x,3"),
        (22, SECOND, "3,A,x,9"),
        (31, THIRD, "3,A,x,4"),
    ]
    on_time_rows += [(1, None, "4,A,x,4")]
    late_rows = [
        (20, SECOND, "01,A,x,5"),
        (19, SECOND, "3,A,x,4"),
        (12, FIRST, "4,A,x,6"),
        on_time_rows[0],
    ]
    job_dir = Folder(either_spark, str(tmp_path))
    job = run_change_capture(job_dir, on_time_rows * 2, invalid_rows, [], late_rows * 2)
    assert_same_rows(
        job.result().select("id", "extract_date", "op", "price", "old.price").collect(),
        [
            (1, FIRST, "I", 1.0, None),
            (1, SECOND, "U", 5.0, 1.0),
            (1, THIRD, "U", 1.0, 5.0),
            (2, FIRST, "I", 2.0, None),
            (3, SECOND, "I", 4.0, None),
            (4, None, "I", 4.0, None),
            (4, FIRST, "U", 6.0, 4.0),
        ],
    )
    assert_same_rows(job.appended("quarantine").drop("reasons").collect(), invalid_rows)
    last_commit_df = either_spark.read.parquet(
        (job_dir / "sightings").matching("*")[-1].path
    )
    assert sorted(row.line_id for row in last_commit_df.collect() if row.id != 1) == [
        12,
        19,
        31,
    ]
