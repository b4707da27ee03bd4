"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from snapledger.queries import get_all_queries

EXPECTED_SHUFFLES = {
    "validate_extracts": 0,
    "validate_feeds": 0,
    "validate_quoted_extracts": 0,
    "check_date_fields": 0,
    "dedup_composite_key": 1,
    "products_as_of": 1,
    "history_diff": 1,
    "audit_history": 1,
    "scd2_changelog": 2,
    "deletes_with_grace": 2,
    "key_lifecycle": 2,
    "changed_columns": 2,
    "current_products": 2,
}
EXPECTED_BROADCASTS = {"changed_columns": 1}


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(query_name: str) -> str:
        with redirect_stdout(StringIO()) as output:
            get_all_queries()[query_name](session, sample_dir).explain()
        return output.getvalue()

    return explain


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plans_are_jvm_only_with_expected_shuffles(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("BroadcastExchange ") == EXPECTED_BROADCASTS.get(name, 0)
    assert plan.count("Exchange ") == shuffles + EXPECTED_BROADCASTS.get(name, 0)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicate_keys_are_partially_aggregated_before_first_shuffle(plan_of):
    assert "partial_min_by" in plan_of("deletes_with_grace").rpartition("Exchange ")[2]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_price_moves"))


def test_each_line_is_split_once(plan_of):
    assert (
        sum(
            "split(line" in operator
            for operator in plan_of("cast_to_contract").splitlines()
        )
        == 1
    )


def test_scan_pushes_down_date_filter_and_prunes_columns(plan_of):
    (scan,) = re.findall("FileScan.*", plan_of("sample_any"))
    assert "GreaterThanOrEqual(extract_date" in scan
    assert scan.endswith("struct<line_id:bigint,extract_date:date,line:string>")
