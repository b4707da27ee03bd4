"""Tests that candidate key counts are exact without materializing every column pair per record."""

from __future__ import annotations

from datetime import date
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, when

from snapledger import Contract
from snapledger.operators.feeds import FeedCatalog
from snapledger.operators.profiling import profile_candidate_keys
from tests.compare import assert_same_rows
from tests.metrics import measure_shuffle_rows
from tests.tables import make_df

DAY = date(2025, 3, 3)


def make_string_contract(column_names: str) -> Contract:
    return Contract.of(dict.fromkeys(column_names, "string"))


def test_shuffle_size_is_bounded_for_unique_and_skewed_values(spark):
    n, row_id = 2_000, col("id")
    skewed_col = when(row_id % 5 == 0, -1).otherwise(row_id)
    lines_df = spark.range(n, numPartitions=2).select(
        lit("f").alias("feed"),
        lit(DAY).alias("extract_date"),
        concat_ws(
            ",", row_id, row_id * 3, -row_id, skewed_col, row_id % 2, row_id % 3
        ).alias("line"),
    )
    profile_df = profile_candidate_keys(
        lines_df, FeedCatalog({"f": make_string_contract("abcdef")})
    )
    assert max(measure_shuffle_rows(profile_df)) < 6 * n
    n_keys = {
        row.first_col + row.second_col: row.n_keys for row in profile_df.collect()
    }
    assert [n_keys[pair] for pair in ("aa", "ad", "dd", "de", "ef")] == [
        n,
        n,
        1_601,
        1_602,
        6,
    ]


@pytest.mark.parametrize("digests_collide", [False, True])
def test_counts_are_exact_for_edge_case_lines(spark, monkeypatch, digests_collide):
    if digests_collide:
        monkeypatch.setattr(F, "hash", lambda *_: length("feed") % 2)
    # Synthetic lines covering duplicates, empty fields, and fields that collide when concatenated.
    base_lines = [
        "1,x,y",
        "1,x,y",
        "1,x,z",
        "2,,y",
        ",2,y",
        ",,y",
        "1x,,y",
        "x,1,y",
        "3,3,3",
    ]
    valid = [("wide", day, line) for day in (DAY, None) for line in base_lines]
    valid += [
        ("wide", date(2025, 3, 4), "1,x,y"),
        ("wide", None, "3,3,4"),
        ("twin", DAY, "1,x,y"),
    ]
    valid += [("tag", DAY, ""), ("tag", DAY, ""), ("tag", DAY, "1")]
    ignored = [
        ("wide", DAY, None),
        ("wide", DAY, "1,x"),
        (None, DAY, "1"),
        ("other", DAY, "1"),
    ]
    schema = "line_id bigint, feed string, extract_date date, line string"
    lines_df = make_df(spark, schema, [(1, *row) for row in valid + ignored])
    feed_columns = {"wide": "abc", "twin": "abc", "tag": "a", "silent": "ab"}
    expected = []
    for feed in {row[0] for row in valid}:
        records = {
            (day, *line.split(",")) for row_feed, day, line in valid if row_feed == feed
        }
        for (i, a), (j, b) in combinations_with_replacement(
            enumerate(feed_columns[feed], 1), 2
        ):
            n_keys = len({(record[0], record[i], record[j]) for record in records})
            expected.append((feed, a, b, len(records), n_keys, n_keys == len(records)))
    catalog = FeedCatalog(
        {feed: make_string_contract(names) for feed, names in feed_columns.items()}
    )
    assert_same_rows(profile_candidate_keys(lines_df, catalog).collect(), expected)
    assert profile_candidate_keys(lines_df.limit(0), catalog).collect() == []
    assert profile_candidate_keys(lines_df, FeedCatalog({})).collect() == []
