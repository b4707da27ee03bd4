"""Test the result writer with multiple extracts in a single call."""

from __future__ import annotations

from datetime import date, datetime

from snapledger.queries import steps
from tests import tables


def test_every_extract_is_written_with_its_own_run_time(either_spark, tmp_path):
    # Synthetic deliveries; one line is intentionally malformed.
    deliveries = [
        (3, "1,SAW,saw,9"),
        (4, "1,SAW,saw,9"),
        (4, "broken"),
        (9, "2,AWL,awl,3"),
    ]
    lines = [
        (
            line_id,
            date(2025, 3, day),
            "shop",
            f"{day}.txt",
            datetime(2025, 3, day, 6),
            line,
        )
        for line_id, (day, line) in enumerate(deliveries)
    ]
    result = steps.sink_result_csv(
        either_spark, tables.write(tmp_path, {"product_lines": lines})
    )
    assert sorted(row.line for row in result.collect()) == [
        "1,SAW,saw,9,2025-03-03_00:00:00,9999-12-31 23:59:59,I",
        "1,SAW,saw,9,2025-03-04_00:00:00,9999-12-31 23:59:59,I",
        "2,AWL,awl,3,2025-03-09_00:00:00,9999-12-31 23:59:59,I",
    ]
