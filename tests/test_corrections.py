"""Tests for late-arriving data corrections, which compare each key only on dates around late rows."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.sql.functions import col, lit

from snapledger import Contract
from snapledger.operators.calendar import Calendar
from snapledger.operators.snapshots import Snapshots, compute_late_corrections
from tests.compare import assert_same_rows
from tests.metrics import measure_shuffle_rows
from tests.tables import DATES, make_df

CONTRACT = Contract.of({"id": "int", "name": "string"}, ["id"])
SCHEMA = "line_id bigint, extract_date date, id int, name string, late boolean"


def test_reshuffles_only_dates_around_late_rows(spark):
    indexed_pairs = enumerate(product(DATES, [*range(100), *[7] * 25]))
    rows = [
        (line_id, day, key, "x", (day, key) == (DATES[4], 7))
        for line_id, (day, key) in indexed_pairs
    ]
    corrections_df = compute_late_corrections(
        make_df(spark, SCHEMA, rows), CONTRACT, Calendar(tuple(DATES)), col("late")
    )
    *later_shuffle_rows, first_shuffle_rows = measure_shuffle_rows(corrections_df)
    assert first_shuffle_rows < 110 * len(DATES) and sum(later_shuffle_rows) < 20
    assert sorted(corrections_df.collect()) == [
        (DATES[4], 7, "retract", "D", "x"),
        (DATES[5], 7, "retract", "I", "x"),
    ]


def test_corrections_match_diff_of_full_change_logs(spark):
    # Synthetic scenarios for one key on one date, as lists of (line_id, name, late).
    scenarios = [
        [],
        [(1, "a", False)],
        [(1, "a", True), (1, "a", True)],
        [(1, None, None)],
        [(1, "", True), (2, "a", False)],
        [(1, "", False), (1, "", False), (2, "a", True)],
        [(None, "a", True), (1, None, False)],
    ]
    days = DATES[1:5]
    rows = [
        (line_id, day, key, name, is_late)
        for key, key_history in enumerate(product(scenarios, repeat=len(days)))
        for day, lines in zip(days, key_history)
        for line_id, name, is_late in lines
    ]
    rows += [(1, day, None, "a", day == days[1]) for day in days]
    valid_df = make_df(spark, SCHEMA, rows)
    calendar = Calendar(tuple(days))

    def collect_changes(condition: str) -> set:
        return set(
            Snapshots.of(valid_df.filter(condition), CONTRACT, calendar)
            .changes()
            .collect()
        )

    published = collect_changes("NOT late")
    recomputed = collect_changes("true")
    expected = [(*row[:2], "retract", *row[2:]) for row in published - recomputed]
    expected += [(*row[:2], "add", *row[2:]) for row in recomputed - published]
    assert_same_rows(
        compute_late_corrections(valid_df, CONTRACT, calendar, col("late")).collect(),
        expected,
    )
    assert (
        compute_late_corrections(valid_df, CONTRACT, calendar, lit(False)).collect()
        == []
    )
