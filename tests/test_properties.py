"""Property-based tests that check invariants on generated lines and rows."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger import Contract
from snapledger.operators.calendar import Calendar
from snapledger.operators.changelog import build_changelog
from snapledger.operators.dedup import first_per_key
from snapledger.operators.snapshots import Snapshots
from snapledger.operators.validation import check_lines
from tests.tables import make_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

ID_VALUE_CONTRACT = Contract.of({"id": "int", "value": "double"}, ["id"])
number_like = st.text("0019.+-e ", max_size=7) | st.from_regex(
    r"[0-9]{1,3}", fullmatch=True
)
csv_lines = st.lists(
    st.lists(number_like, min_size=2, max_size=3).map(",".join), min_size=40
)
keyed_values = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 2)), max_size=12)


def is_valid(line: str) -> bool:
    if not re.fullmatch(r"[+-]?\d+,[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?,*", line):
        return False
    _, digits, exponent = Decimal(line.split(",")[1]).as_tuple()
    return len(digits) <= 2 or -exponent <= 2


@few_examples
@given(csv_lines)
def test_line_validation_matches_decimal_reference(spark, lines):
    validated_df = check_lines(
        make_df(spark, "line string", [(line,) for line in lines]), ID_VALUE_CONTRACT
    )
    actual = Counter((row.line, row.reasons is None) for row in validated_df.collect())
    assert actual == Counter((line, is_valid(line)) for line in lines)


@few_examples
@given(keyed_values, keyed_values, st.integers(1, 5))
def test_changelog_covers_every_previous_row_and_new_key(
    strained_spark, old_rows, new_rows, n_partitions
):
    previous_df = make_df(strained_spark, "id int, value int", old_rows).repartition(
        n_partitions
    )
    indexed_rows = [(*row, position) for position, row in enumerate(new_rows)]
    extract_df = make_df(strained_spark, "id int, value int, place int", indexed_rows)
    incoming_df = first_per_key(extract_df.repartition(n_partitions), ["id"], ["place"])
    changelog = build_changelog(
        previous_df, incoming_df, ["id"], datetime(2025, 3, 3)
    ).collect()

    first_by_key = dict(reversed(new_rows))
    closed = [(key, value, "U", False) for key, value in old_rows]
    opened = [
        (
            key,
            first_by_key.get(key, old_value),
            "U" if key in first_by_key else "D",
            True,
        )
        for key, old_value in old_rows
    ]
    inserted = [
        (key, value, "I", True)
        for key, value in first_by_key.items()
        if key not in dict(old_rows)
    ]
    actual = [
        (row.id, row.value, row.op, row.valid_to > row.valid_from) for row in changelog
    ]
    assert Counter(actual) == Counter(closed + opened + inserted)


@few_examples
@given(st.lists(keyed_values, min_size=1, max_size=6))
def test_replaying_changes_rebuilds_every_snapshot(spark, extracts):
    days = [date(2025, 3, 3) + timedelta(days=2 * n) for n in range(len(extracts))]
    rows = [
        (day, *row, n)
        for day, rows in zip(days, extracts)
        for n, row in enumerate(rows)
    ]
    valid_df = make_df(spark, "extract_date date, id int, value int, line_id int", rows)
    changes = (
        Snapshots.of(valid_df, ID_VALUE_CONTRACT, Calendar(tuple(days)))
        .changes()
        .collect()
    )
    state = {}
    for day, extract in zip(days, extracts):
        for _, key, op, value in (
            change for change in changes if change.extract_date == day
        ):
            assert op == (
                "I" if key not in state else "D" if state[key] == value else "U"
            )
            state[key] = value
            if op == "D":
                del state[key]
        assert state == dict(reversed(extract))
