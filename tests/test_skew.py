"""Test that splitting hot keys distributes their rows without changing results."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from snapledger.operators import timeline
from snapledger.operators.components import connected_components
from snapledger.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_slice_boundaries,
    find_hot_keys,
    lookup,
    tiled_join,
)
from snapledger.operators.spans import build_effective_spans
from snapledger.queries.inputs import SCHEMAS
from tests import tables
from tests.compare import assert_same_rows


def make_skewed_df(spark, n_rows):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(n_rows).select(
        key.alias("key"), (col("id") % 2).alias("at"), "id"
    )


def test_only_skewed_key_is_detected_as_hot(spark):
    df = make_skewed_df(spark, 900_000)
    hot_keys = find_hot_keys(df, ["key"])
    assert df.filter(hot_keys.matches).select("key").distinct().collect() == [(-1,)]
    assert hot_keys.n_rows == pytest.approx(300_000, rel=0.3)
    assert find_hot_keys(df, ["id"]) is None


def test_slices_are_balanced_despite_timestamp_ties(spark):
    df = make_skewed_df(spark, 900_000)
    boundaries = find_slice_boundaries(
        df, ["key"], ["at", "id"], find_hot_keys(df, ["key"])
    )
    slice_counts = (
        boundaries.assign(df, "slice", "at", "id").groupBy("key", "slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 300_000 / 16


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(strained_spark, how):
    keys = (
        [("matched", 1)] * 20
        + [("alone", 1)] * 20
        + [(None, 1)] * 20
        + [("a", 1), ("a", 2)]
    )
    skewed_rows = [(*key, i) for i, key in enumerate(keys)]
    skewed_df = tables.make_df(strained_spark, "k string, n int, i int", skewed_rows)
    lookup_rows = [
        ("matched", 1, "m"),
        (None, 1, "null"),
        ("a", 1, "a"),
        ("unused", 1, "u"),
    ]
    lookup_df = tables.make_df(
        strained_spark, "k string, n int, value string", lookup_rows
    )
    assert find_hot_keys(skewed_df, ["k", "n"]).n_rows == 60
    expected = skewed_df.join(lookup_df, ["k", "n"], how)
    assert_same_rows(
        lookup(skewed_df, lookup_df, ["k", "n"], how).collect(), expected.collect()
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="different types"):
        lookup(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_timeline_window_functions_match_python_reference(either_spark):
    rng = Random(5)
    keys = rng.choices(["hot", None, "a", "b", "c"], [30, 20, 1, 1, 1], k=400)
    rows = [
        (key, ts, rng.choice([None] * 20 + [1, 5, 9])) for ts, key in enumerate(keys)
    ]
    time_col, value_col = col("at"), col("value")
    result = timeline.Timeline.of(
        tables.make_df(either_spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
    ).add(
        before=timeline.lag_value(time_col),
        after=timeline.lead_value(time_col),
        known=timeline.last_non_null(value_col),
        greatest=timeline.preceding_max(value_col),
        running=timeline.running_sum(time_col),
        total=timeline.key_total(time_col),
    )
    expected = []
    for key in set(keys):
        _, times, values = zip(*(row for row in rows if row[0] == key))
        for i, (lag, lead) in enumerate(zip([None, *times], [*times[1:], None])):
            last_value = next(filter(None, reversed(values[: i + 1])), None)
            prior_max = max(filter(None, values[:i]), default=None)
            sums = (sum(times[: i + 1]), sum(times))
            expected.append(
                (key, times[i], values[i], lag, lead, last_value, prior_max, *sums)
            )
    assert_same_rows(result.rows.collect(), expected)


def make_nested_versions():
    midpoint = datetime(2024, 6, 1)
    offsets = [timedelta(days=n) for n in range(1, 150)]
    intervals = [(midpoint - offset, midpoint + offset) for offset in offsets]
    return [
        (n, 1, "A", "", 1.0, *interval, "U") for n, interval in enumerate(intervals)
    ]


@pytest.mark.parametrize(
    "versions", [tables.history(Random(8)), make_nested_versions()]
)
def test_spans_contain_exactly_the_effective_version(either_spark, versions):
    session = either_spark.newSession()
    for name, value in either_spark.conf.getAll.items():
        if name.startswith("spark.snapledger"):
            session.conf.set(name, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    history = tables.make_df(session, SCHEMAS["product_history"], versions)
    spans = build_effective_spans(history, ["id"]).collect()
    assert all(span.since < span.until for span in spans)
    for key, ts in {(version[1], ts) for version in versions for ts in version[5:7]}:
        covering = [(v[5], v[0]) for v in versions if v[1] == key and v[5] <= ts < v[6]]
        actual = [
            s.version.version_id
            for s in spans
            if s.id == key and s.since <= ts < s.until
        ]
        assert actual == [version_id for _, version_id in sorted(covering)[-1:]]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(1000, 1200), 200)
    star = [(7, leaf) for leaf in range(8, 60)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges = tables.make_df(
        spark, "a int, b int", [*zip(chain, chain[1:]), *star, *cycle]
    )
    components = [chain, range(7, 60), [-1, -2, -3]]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert_same_rows(connected_components(edges).collect(), expected)


def test_tiled_join_distributes_many_to_many_hot_key_across_partitions(spark):
    df = make_skewed_df(spark, 12_000)
    joined_df = tiled_join(df.select("key", "id"), df.select("key", "at"), ["key"])
    row_counts = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 4_000**2 + 8_000 and max(row_counts) < sum(row_counts) / 3


def test_every_key_exceeding_partition_size_is_hot(strained_spark):
    session = strained_spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.shuffle.partitions", "600")
    df = session.range(0, 5_500, 1, 1).select((col("id") % 1_100).alias("key"))
    assert df.filter(~find_hot_keys(df, ["key"]).matches).isEmpty()
