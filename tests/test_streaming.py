"""Test that streaming jobs produce the same result regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snapledger.queries import get_reference_sql, streams
from snapledger.queries.inputs import PRODUCT_LINE, PRODUCT_ROW, read_table
from snapledger.queries.streams import replays
from snapledger.session import run_concurrently
from snapledger.streaming import job as job_module
from snapledger.streaming import lines, orders, records
from snapledger.streaming.job import read_parquet_stream, read_text_stream
from snapledger.streaming.once_log import DeduplicatedLog
from snapledger.streaming.replay import replay
from snapledger.streaming.table import StreamTable
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.tables import make_df


@pytest.fixture
def stopped_sinks(monkeypatch):
    """Fail each sink once, after its second batch is written but before Spark commits it."""
    failed_sinks = set()
    original_each_batch = job_module.each_batch

    def each_batch_with_failure(stream_df, process_batch):
        def process_then_fail(batch_df, label):
            process_batch(batch_df, label)
            sink_id = (process_batch.__qualname__, *batch_df.columns)
            if label.endswith("1") and sink_id not in failed_sinks:
                failed_sinks.add(sink_id)
                raise RuntimeError("stopped on purpose")

        return original_each_batch(stream_df, process_then_fail)

    for module in (job_module, lines, records, orders):
        monkeypatch.setattr(module, "each_batch", each_batch_with_failure)
    return failed_sinks


def replay_out_of_order(job, archive):
    """Replay rows split round-robin across three files, so that duplicates span batches."""
    table = archive.toArrow()
    input_folder = job.site / "inbox"
    input_folder.create()
    for i in range(3):
        pq.write_table(table[i::3], Path(input_folder.path) / f"{i}.parquet")
    stream_df = read_parquet_stream(
        input_folder, archive.schema.toDDL(), files_per_batch=1
    )
    try:
        job.catch_up(stream_df)
    except StreamingQueryException as exc:
        assert "stopped on purpose" in str(exc)
    job.catch_up(stream_df)
    return job.result()


def test_handles_out_of_order_data_and_restarts(
    spark, awkward_dir, monkeypatch, stopped_sinks
):
    monkeypatch.setattr(replays, "replay", replay_out_of_order)

    def check_query(query):
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )

    run_concurrently(
        spark,
        [partial(check_query, getattr(streams, name)) for name in streams.__all__],
    )
    assert len(stopped_sinks) == len(streams.__all__) - 1


def test_unusable_records_are_quarantined(spark, site, awkward_dir):
    job = records.ChangeLogJob(site, PRODUCT_ROW)
    replay(job, read_table(spark, awkward_dir, "product_changes"), waves=2)
    unusable_sql = "SELECT change_id FROM product_changes ANTI JOIN usable_changes USING (change_id)"
    actual = job.appended("quarantine").select("change_id").collect()
    assert sorted(actual) == sorted(
        fetch_sql_rows(awkward_dir, unusable_sql, uses="usable_changes")
    )


def test_key_is_stale_only_when_inactivity_exceeds_timeout(spark, site):
    start = datetime(2025, 3, 1)
    timeout = timedelta(hours=96)
    arrivals = [
        (start, "1,A,x,1"),
        (start + timeout, "01,A,x,1"),
        (start, "2,A,x,1"),
        (start + timeout + timedelta(seconds=1), "not a product"),
    ]
    job = lines.StaleKeyJob(site, PRODUCT_LINE, timeout)
    stale_df = replay(
        job, make_df(spark, "arrived_at timestamp_ntz, line string", arrivals), waves=2
    )
    assert stale_df.collect() == [(2, start, None)]


def test_text_files_are_validated_on_arrival(site):
    input_folder = site / "inbox"
    job = lines.ValidationJob(site, PRODUCT_LINE)
    input_folder.create()
    # The malformed line is synthetic test data.
    for name, text in [("a.csv", "1,A,x,1.50\n1x,A,x,2"), ("b.csv", "2,B,y,3")]:
        Path(input_folder.path, name).write_text(text)
        job.catch_up(read_text_stream(input_folder))
    assert sorted(job.staged().select("file_name", "id", "price").collect()) == [
        ("a.csv", 1, 1.5),
        ("b.csv", 2, 3),
    ]
    rejected = job.rejected().select("line", "reasons").collect()
    assert rejected == [("1x,A,x,2", "id-int DataTypeError")]
    assert (site / "lines").matching("outcome=*") and len(
        (site / "checkpoints").names()
    ) == 1


def count_scanned_rows(df):
    """Run a query and count the rows decoded by its scans. The plan must have no exchange."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("n_stored", [30_000, 300_000])
def test_small_batch_scans_one_page_per_key_regardless_of_table_size(
    spark, site, n_stored
):
    table = StreamTable(site, ["key"], lookup_by="key")
    table.merge(
        spark.range(n_stored).selectExpr(f"id * 7919 % {n_stored} AS key", "id"),
        "first",
    )
    pruned_df = table.read_near(
        make_df(spark, "key bigint", [(5,), (12_345,), (29_000,), (None,)])
    )
    assert pruned_df.count() == 3 and count_scanned_rows(pruned_df) <= 3_500


def test_cleanup_bounds_folder_count_and_retains_previous_run(spark, site):
    StreamTable(site, ["id"]).merge(spark.range(1), "earlier")
    table = StreamTable(site, ["id"], compact_after=2)
    for i in range(1, 10):
        table.merge(spark.range(i, i + 1), f"batch-{i}")
        assert len(site.names()) <= 7
    assert site.names()[0].endswith("earlier") and table.read().count() == 10


def test_log_deduplicates_after_compaction_and_restart(spark, site):
    DeduplicatedLog(site, "id").append(spark.range(1), "batch-00")
    log = DeduplicatedLog(site, "id", fold_after=2)
    for i in range(1, 12):
        assert log.append(spark.range(i + 1), f"batch-{i:02}").collect() == [(i,)]
    assert len(site.names()) <= 7 and site.names()[0] == "batch-00.ids_0_0"
    restarted_log = DeduplicatedLog(site, "id", fold_after=2)
    assert restarted_log.append(spark.range(12), "batch-11").collect() == [(11,)]
    assert restarted_log.append(spark.range(13), "batch-12").collect() == [(12,)]
    assert sorted(restarted_log.read().collect()) == spark.range(13).collect()


def test_interrupted_compaction_loses_no_rows(spark, site):
    log = DeduplicatedLog(site, "id", fold_after=2)
    for i, label in enumerate("ab"):
        log.append(spark.range(i, i + 1), label)
    (site / "b.ids_0_1.2_since_a").create()
    assert log.read().count() == 2
    assert log.append(spark.range(3), "c").collect() == [(2,)]
    assert (site / "b.ids_0_1.2_since_a").is_finished() and log.read().count() == 3
