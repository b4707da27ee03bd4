"""Tests for history maintenance jobs: side outputs, idempotency and recovery after interruption."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from snapledger.functions.times import start_of_day
from snapledger.operators import change_records, history
from snapledger.plans import maintenance
from snapledger.queries.history import merge_extract_into_history
from snapledger.queries.inputs import PRODUCT_ROW, read_table
from snapledger.sources.keyed_table import KeyedTable
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import OPEN_END_TIME

KEYS = ["id"]


@pytest.fixture
def versions(spark, awkward_dir):
    return read_table(spark, awkward_dir, "product_history")


@pytest.fixture
def changes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "product_changes")


def create_keyed_table(base_dir, df, keys=("version_id",)):
    table = KeyedTable(base_dir / "table", keys)
    table.replace(df, "start")
    return table


def simulate_sequential_merges(data_dir):
    """Merge extracts in date order and return (stored_id, id, *values, valid_from, valid_to, op) rows."""
    history_rows = fetch_sql_rows(
        data_dir, "FROM product_history ORDER BY valid_from, version_id"
    )
    table = [[row[0], row[1], row[2:5], *row[5:]] for row in history_rows]
    extract_rows = fetch_sql_rows(data_dir, "FROM product_rows ORDER BY row_id DESC")
    for day in sorted({row[1] for row in extract_rows}):
        non_null_rows = [
            row for row in extract_rows if row[1] == day and None not in row
        ]
        incoming = {row[2]: row[3:] for row in non_null_rows if math.isfinite(row[5])}
        open_versions_by_key = {key: [] for key in incoming}
        for version in table:
            if version[4] == OPEN_END_TIME:
                open_versions_by_key.setdefault(version[1], []).append(version)
        for key, open_versions in open_versions_by_key.items():
            current = (
                open_versions[-1][2]
                if open_versions and open_versions[-1][5] != "D"
                else None
            )
            if current != incoming.get(key):
                op = "I" if current is None else "U" if key in incoming else "D"
                table.append(
                    [
                        None,
                        key,
                        incoming.get(key, current),
                        start_of_day(day),
                        OPEN_END_TIME,
                        op,
                    ]
                )
                for version in open_versions:
                    version[4] = start_of_day(day)
    return [
        (stored_id, key, *values, str(start), str(end), op)
        for stored_id, key, values, start, end, op in table
    ]


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample_dir"), ("strained_spark", "awkward_dir")]
)
def test_batch_merge_matches_sequential_merges(request, session, tables):
    data_dir = request.getfixturevalue(tables)
    merged = merge_extract_into_history(
        request.getfixturevalue(session), data_dir
    ).collect()
    assert_same_rows([row[1:] for row in merged], simulate_sequential_merges(data_dir))
    max_stored_id = max(row.stored_id for row in merged if row.stored_id is not None)
    assert len({row.version_id for row in merged}) == len(merged)
    assert all(
        row.version_id > max_stored_id for row in merged if row.stored_id is None
    )
    assert all(row.stored_id in (None, row.version_id) for row in merged)


def test_merging_unchanged_extract_is_noop(spark, site, versions, awkward_dir):
    table = create_keyed_table(site, versions)
    extract_df = read_table(spark, awkward_dir, "product_rows")
    maintenance.merge_extract(
        table, extract_df, PRODUCT_ROW, datetime(2025, 4, 1), site / "bad"
    )
    first_run_rows = table.read().collect()
    for day in (1, 2):
        maintenance.merge_extract(
            table, extract_df, PRODUCT_ROW, datetime(2025, 4, day), site / "bad"
        )
    assert_same_rows(table.read().collect(), first_run_rows)
    ((n_valid,),) = fetch_sql_rows(
        awkward_dir, "SELECT count(*) FROM valid_rows", uses="valid_rows"
    )
    assert (
        spark.read.parquet(f"{site.path}/bad/*04_01*").count()
        == extract_df.count() - n_valid
    )


@pytest.mark.parametrize(
    "job", [maintenance.upsert_changes, maintenance.splice_changes]
)
def test_applying_changes_is_idempotent(spark, site, versions, changes, job):
    if job is maintenance.upsert_changes:
        table = create_keyed_table(
            site, change_records.get_current_state(versions, PRODUCT_ROW), KEYS
        )
    else:
        table = create_keyed_table(
            site, change_records.with_origin(versions), change_records.ORIGIN_COLUMNS
        )
    job(table, changes, PRODUCT_ROW, site / "bad", "first")
    first_run_rows = table.read().collect()
    job(table, changes, PRODUCT_ROW, site / "bad", "again")
    assert_same_rows(table.read().collect(), first_run_rows)
    assert spark.read.parquet(f"{table.folder.path}/*.again").count() == 0
    n_invalid = (
        changes.count()
        - change_records.filter_usable_changes(changes, PRODUCT_ROW).count()
    )
    assert spark.read.parquet(f"{site.path}/bad/first").count() == n_invalid > 0


def test_repair_fixes_intervals_without_data_loss(spark, site, versions):
    repaired_df = maintenance.repair(versions, KEYS, site).drop("mended")
    dropped_df = spark.read.parquet((site / "dropped").path)
    assert (
        history.find_interval_errors(versions, KEYS).count()
        > 0
        == history.find_interval_errors(repaired_df, KEYS).count()
    )
    assert history.repair_intervals(repaired_df, KEYS).filter("mended").count() == 0
    all_ids_df = repaired_df.unionByName(dropped_df).select("version_id")
    assert_same_rows(all_ids_df.collect(), versions.select("version_id").collect())


def test_compaction_is_idempotent(versions):
    compacted_df = history.compact_versions(versions, PRODUCT_ROW).drop("n_versions")
    assert (
        history.compact_versions(compacted_df, PRODUCT_ROW).count()
        == compacted_df.count()
        < versions.count()
    )


def test_rollback_saves_removed_versions(spark, site, versions):
    table = create_keyed_table(site, versions)
    cutoff = datetime(2024, 8, 1)
    for label in ("first", "again"):
        restored_df = maintenance.roll_back(table, cutoff, site / "removed", label)
        assert (restored_df.filter("reopened").count() > 0) == (label == "first")
        assert_same_rows(table.read().collect(), restored_df.drop("reopened").collect())
    removed_df = spark.read.parquet(f"{site.path}/removed/*")
    assert_same_rows(
        removed_df.collect(), [v for v in versions.collect() if v.valid_from > cutoff]
    )
    assert table.read().count() + removed_df.count() == versions.count()


def test_archive_recovers_from_interruption_between_writes(site, versions, monkeypatch):
    table = create_keyed_table(site, versions)
    cutoff = datetime(2024, 9, 1)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(table, "replace", raise_interrupted)
        maintenance.archive(table, KEYS, cutoff, site / "archive")
    for _ in range(2):
        archived_df = maintenance.archive(table, KEYS, cutoff, site / "archive")
        combined_df = table.read().unionByName(archived_df.drop("archive_month"))
        assert_same_rows(combined_df.collect(), versions.collect())
    (folder,) = (site / "archive").matching("*")
    assert len(folder.matching("archive_month=2024-0?")) > 1


def test_adding_placeholders_is_idempotent(spark, site, versions, awkward_dir):
    table = create_keyed_table(site, versions)
    orders_df = read_table(spark, awkward_dir, "product_orders")
    n_added = maintenance.add_placeholders(
        table, orders_df, KEYS, "ordered_at", "first"
    ).count()
    assert (
        maintenance.add_placeholders(
            table, orders_df, KEYS, "ordered_at", "again"
        ).count()
        == 0
    )
    added_df = table.read().join(versions, "version_id", "left_anti")
    assert (
        added_df.select("prod", "descr", "price", "op").collect()
        == [(None, None, None, "I")] * n_added
    )
    assert (
        table.read().select("version_id").distinct().count()
        == versions.count() + n_added
    )
