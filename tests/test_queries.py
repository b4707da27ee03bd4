"""Test every query against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from snapledger.queries import Query, get_all_queries, get_reference_sql
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
CASES = [
    (tables, name)
    for tables in ("sample", "awkward", "empty")
    for name, query in QUERIES.items()
    if get_reference_sql(query) or tables == "empty"
]


def check(query: Query, spark: SparkSession, data_dir: str) -> None:
    result = query(spark, data_dir)
    if sql := get_reference_sql(query):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(
    request, spark, strained_spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict]:
    """Run the selected cases concurrently, since small queries leave most cores idle."""
    dataset_args = {
        "sample": (spark, sample_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected = [(case["tables"], case["name"]) for case in cases]
    pool = ThreadPoolExecutor(6)
    yield {
        (tables, name): pool.submit(check, QUERIES[name], *dataset_args[tables])
        for tables, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(
    checks: dict[tuple, Future], tables: str, name: str
) -> None:
    checks[tables, name].result()
