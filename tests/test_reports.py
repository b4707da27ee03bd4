"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from snapledger import Contract
from snapledger.functions.times import start_of_day
from snapledger.operators.calendar import Calendar
from snapledger.operators.change_records import filter_usable_changes, with_version_ends
from snapledger.operators.changelog import AUDIT_SCHEMA
from snapledger.operators.feeds import FeedCatalog
from snapledger.operators.field_changes import find_changed_fields
from snapledger.operators.history import repair_intervals
from snapledger.operators.snapshots import Snapshots
from snapledger.operators.validation import valid_rows
from snapledger.queries import get_all_queries, steps
from tests import tables
from tests.compare import assert_same_rows
from tests.tables import OPEN_END_TIME, make_df

DAYS = FIRST, SECOND, THIRD = [date(2025, 3, day) for day in (3, 4, 5)]


def test_columns_named_like_internal_columns_keep_their_values(spark):
    contract = Contract.of(
        {"id": "int", "place": "string", "differs": "int", "age": "int"}, ["id"]
    )
    rows = [(1, FIRST, "1,Oslo,7,30"), (2, SECOND, "1,Oslo,7,30")]
    lines = make_df(spark, "line_id bigint, extract_date date, line string", rows)
    valid_df = valid_rows(lines, contract)
    changes = Snapshots.of(valid_df, contract, Calendar.of(lines)).changes()
    assert changes.collect() == [(FIRST, 1, "I", "Oslo", 7, 30)]
    cdc_cols = {
        "effective_at": col("extract_date").cast("timestamp_ntz"),
        "change_id": lit(1),
    }
    versions = with_version_ends(
        filter_usable_changes(changes.withColumns(cdc_cols), contract), contract
    )
    assert versions.select("age", "valid_to").collect() == [(30, OPEN_END_TIME)]


@pytest.mark.parametrize("name", ["old", "Mended", "reasons", "_place"])
def test_rejects_reserved_column_names(spark, name):
    with pytest.raises(ValueError, match=name):
        valid_rows(
            make_df(spark, "line string", []),
            Contract.of({"id": "int", name: "string"}),
        )


def test_repair_intervals_rejects_existing_mended_column(spark):
    schema = "version_id bigint, id int, mended string, " + AUDIT_SCHEMA
    with pytest.raises(ValueError, match="mended"):
        repair_intervals(make_df(spark, schema, []), ["id"])


def test_scd2_changelog_matches_latest_job_run(spark, tmp_path):
    day_keys = [
        (day, key)
        for day, keys in zip(DAYS, ([1, 2, 3], [1, 4], [1, 3]))
        for key in keys
    ]
    rows = [
        (row_id, day, key, "A", "x", 1.0) for row_id, (day, key) in enumerate(day_keys)
    ]
    data_dir = tables.write(tmp_path, {"product_rows": rows})
    for query in (steps.scd2_changelog, steps.scd2_job):
        open_df = query(spark, data_dir).filter(
            f"valid_from >= '{THIRD}' AND valid_to = '{OPEN_END_TIME}'"
        )
        assert sorted(open_df.select("id", "op").collect()) == [
            (1, "U"),
            (3, "I"),
            (4, "D"),
        ]


def test_field_changes_handle_many_feed_extracts(spark):
    day = date_add(lit(FIRST), col("id").cast("int")).alias("extract_date")
    line = when(col("id") == 0, "1,a").otherwise("1,b").alias("line")
    feed = lit("f").alias("feed")
    lines = spark.range(100_010).select(col("id").alias("line_id"), feed, day, line)
    catalog = FeedCatalog({"f": Contract.of({"id": "int", "name": "string"}, ["id"])})
    assert find_changed_fields(lines, catalog).collect() == [
        ("f", SECOND, "1", "name", "a", "b")
    ]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write the input tables for the hand-calculated results.

    On the second day, id 1 is rejected, id 2 is missing, `south` fails and `west` is late.
    """
    on_time = [(FIRST, "north", f"{key},A,x,{key}") for key in (1, 2, 3, 4)]
    on_time += [(FIRST, "south", "5,B,x,5"), (FIRST, "west", "6,C,x,6")]
    on_time += [
        (SECOND, "north", line) for line in ("1,A,x,bad", "3,A,x,3", "4,A,x,40")
    ]
    arrivals = [(*row, start_of_day(row[0])) for row in on_time]
    arrivals.append((SECOND, "west", "6,C,x,7", start_of_day(THIRD)))
    jan, feb, mar, apr = (datetime(2024, month, 1) for month in (1, 2, 3, 4))
    mid_january = datetime(2024, 1, 15)
    end_of_january = datetime(2024, 1, 31)
    order_data = [
        (1, 2, jan),
        (1, 3, feb),
        (1, 1, apr),
        (1, 1, datetime(2023, 1, 1)),
        (9, 1, feb),
    ]
    order_data += [(None, 1, feb), (1, 5, end_of_january)]
    orders = [(order_id, *order, apr) for order_id, order in enumerate(order_data, 1)]
    rows_by_table = {
        "product_lines": [
            (line_id, day, sender, sender, arrived_at, line)
            for line_id, (day, sender, line, arrived_at) in enumerate(arrivals)
        ],
        "product_history": [
            (1, 1, "OLD", "x", 10.0, jan, mar, "I"),
            (2, 1, "NEW", "x", 20.0, feb, mar, "U"),
            (3, 1, "NEW", "x", 20.0, mar, OPEN_END_TIME, "D"),
        ],
        "product_orders": [*orders, orders[0]],
        "product_changes": [(7, 1, "U", "OLD", "x", 11.0, mid_january, apr)],
    }
    return tables.write(tmp_path_factory.mktemp("worked"), rows_by_table)


EXPECTED_ROWS = {
    "explain_deletes": [
        (SECOND, 1, "north", "rejected", 6),
        (SECOND, 2, "north", "removed", None),
        (SECOND, 5, "south", "sender_failed", None),
    ],
    "late_file_corrections": [
        (SECOND, 6, "retract", "D", "C", "x", 6.0),
        (SECOND, 6, "add", "U", "C", "x", 7.0),
    ],
    "delivery_calendar": [
        (FIRST, "north", 1, 4, start_of_day(FIRST), 3.5, "ok"),
        (FIRST, "south", 1, 1, start_of_day(FIRST), 1.0, "ok"),
        (FIRST, "west", 1, 1, start_of_day(FIRST), 1.0, "ok"),
        (SECOND, "north", 1, 3, start_of_day(SECOND), 3.5, "ok"),
        (SECOND, "south", 0, 0, None, 1.0, "missing"),
        (SECOND, "west", 1, 1, start_of_day(THIRD), 1.0, "late"),
    ],
    "price_drift": [(SECOND, "A", 4, 2, 0.5), (SECOND, "C", 1, 1, 1.0)],
    "price_orders_as_of": [
        (1, 1, "matched", 1, "OLD", 10.0, 20.0),
        (2, 1, "matched", 2, "NEW", 20.0, 60.0),
        (3, 1, "deleted", None, None, None, None),
        (4, 1, "uncovered", None, None, None, None),
        (5, 9, "unknown", None, None, None, None),
        (6, None, "incomplete", None, None, None, None),
        (7, 1, "matched", 1, "OLD", 10.0, 50.0),
    ],
    "revenue_as_was_as_is": [
        (date(2024, 1, 1), "OLD", "NEW", 2, 70.0),
        (date(2024, 2, 1), "NEW", "NEW", 1, 60.0),
    ],
    "reprice_after_corrections": [(7, 1, 7, 10.0, 11.0)],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(
        get_all_queries()[name](spark, worked_dir).collect(), EXPECTED_ROWS[name]
    )
