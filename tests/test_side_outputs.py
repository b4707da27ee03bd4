"""Test query side outputs: staging, rejects, quarantine and held extracts."""

from __future__ import annotations

import sys
from datetime import datetime

import pytest

from snapledger.queries import changes, checks, loads, quality, get_reference_sql
from snapledger.sources.files import read_lines
from tests import tables
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows

REJECTS_SQL = """
    SELECT line || ',error,' || reasons, extract_date FROM checked_lines WHERE reasons > ''"""


@pytest.fixture
def run(spark, site, awkward_dir, monkeypatch):
    """Run a query on the edge-case tables, redirecting its output to `site`."""

    def run_query(query):
        monkeypatch.setattr(
            sys.modules[query.__module__], "scratch_folder", lambda *_: site
        )
        return query(spark, awkward_dir)

    return run_query


@pytest.fixture
def assert_lines(spark, site, awkward_dir):
    def assert_output_matches_sql(name, sql, uses):
        assert (site / name).is_finished()
        written_rows = read_lines(spark, (site / name).path).collect()
        assert_same_rows(written_rows, fetch_sql_rows(awkward_dir, sql, uses))

    return assert_output_matches_sql


def test_each_product_line_is_staged_or_rejected_by_extract_date(run, assert_lines):
    run(checks.validate_extracts)
    assert_lines("staging", "SELECT line, extract_date FROM valid_lines", "valid_lines")
    assert_lines("rejects", REJECTS_SQL, "checked_lines")


def test_each_feed_line_is_routed_to_staging_rejects_or_undeclared(run, assert_lines):
    run(checks.validate_feeds)
    sql_template = (
        "SELECT {}, feed, extract_date FROM checked_feeds WHERE len(errors) {} 0"
    )
    reject_line_expr = "line || ',error,' || array_to_string(errors, '|')"
    undeclared_sql = """
        SELECT line, nullif(feed, ''), extract_date
        FROM feed_lines ANTI JOIN feed_columns USING (feed)"""
    assert_lines("staging", sql_template.format("line", "="), "checked_feeds")
    assert_lines("rejects", sql_template.format(reject_line_expr, ">"), "checked_feeds")
    assert_lines("undeclared", undeclared_sql, "")


def test_each_parquet_row_is_staged_or_rejected_as_one_line(spark, site, run):
    row_counts = dict(
        run(checks.validate_parquet_extracts).groupBy("good").count().collect()
    )
    assert spark.read.parquet((site / "staging").path).count() == row_counts[True]
    assert read_lines(spark, (site / "rejects").path).count() == row_counts[False]


def test_writes_date_partitioned_changes_and_rejects(site, run, assert_lines):
    n_dates = run(changes.changed_rows_only).select("extract_date").distinct().count()
    assert len((site / "changes").matching("extract_date=*")) == n_dates
    assert_lines("rejects", REJECTS_SQL, "checked_lines")


def test_malformed_result_lines_are_quarantined(run, assert_lines):
    run(loads.read_latest_run)
    assert_lines("damaged", "SELECT line FROM newest_run WHERE NOT whole", "newest_run")


def test_unrepairable_lines_are_quarantined_unchanged(spark, site, run, awkward_dir):
    repaired_by_id = dict(
        run(quality.repair_rejects).select("line_id", "repaired").collect()
    )
    raw_rows = fetch_sql_rows(
        awkward_dir, "SELECT line_id, extract_date, line FROM product_lines"
    )
    quarantined = spark.read.parquet((site / "quarantine").path).collect()
    assert_same_rows(
        quarantined, [row for row in raw_rows if repaired_by_id.get(row[0]) is False]
    )
    assert (
        spark.read.parquet((site / "staging").path).count()
        == sum(repaired_by_id.values())
        > 0
    )


def test_quality_gate_publishes_only_accepted_extracts(
    spark, site, run, assert_lines, awkward_dir
):
    decisions = dict(
        run(quality.gated_daily_loads).select("extract_date", "decision").collect()
    )
    assert set(decisions.values()) == {"accepted", "held_rejects", "held_deletes"}
    accepted_dates = ", ".join(
        f"'{day}'" for day in decisions if decisions[day] == "accepted"
    )
    held_sql = f"SELECT line, extract_date FROM product_lines WHERE extract_date NOT IN ({accepted_dates})"
    published_sql = f"""
        SELECT id, prod, descr, price, extract_date
        FROM snapshots WHERE extract_date IN ({accepted_dates})"""
    assert_lines("held", held_sql, "")
    written_rows = spark.read.parquet((site / "published").path).collect()
    assert_same_rows(
        written_rows, fetch_sql_rows(awkward_dir, published_sql, "snapshots")
    )


@pytest.mark.parametrize("finished", [True, False], ids=["run without lines", "no run"])
def test_initial_load_inserts_each_key_once(spark, tmp_path, finished):
    day = datetime(2025, 3, 3)
    rows_by_table = {
        "product_lines": [(n, day.date(), "s", "f", day, f"1,A,x,{n}") for n in (2, 1)],
        "run_folders": [("2025_03_01_00_00_00", finished)],
    }
    data_dir = tables.write(tmp_path, rows_by_table)
    result = loads.daily_load_csv(spark, data_dir)
    assert [(row.payload, row.op) for row in result.collect()] == [("1,A,x,1", "I")]
    assert_matches_sql(result, get_reference_sql(loads.daily_load_csv), data_dir)
