"""Tests for queries with no single expected output, checked against exact results within error bounds."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, floor

from snapledger.operators import sketches
from snapledger.operators.calendar import Calendar
from snapledger.operators.rejects import sample_per_stratum
from snapledger.queries import checks, estimates, quality
from snapledger.queries.inputs import PRODUCT_LINE
from tests.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, n_key_cols):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[:n_key_cols])].append(tuple(row[n_key_cols:]))
    return groups


def select(data_dir, columns, view):
    return fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM {view}", uses=view.split()[0]
    )


def test_distinct_keys(spark, data_dir):
    lines = select(data_dir, "prod, extract_date, id", "valid_lines")
    exact = group_rows(lines + [(prod, None, key) for prod, _, key in lines], 2)
    actual = estimates.approx_distinct_keys(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(exact))
    for row in actual:
        assert row.n_lines == len(exact[row[:2]])
        assert row.n_ids == pytest.approx(len(set(exact[row[:2]])), rel=0.05, abs=2)


def test_price_quantiles(spark, data_dir):
    exact = group_rows(select(data_dir, "extract_date, prod, price", "snapshots"), 2)
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(exact))
    for row in actual:
        prices = sorted(exact[row[:2]])
        assert row.n_products == len(prices)
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            min_rank = max(1, math.floor((quantile - 0.01) * len(prices)))
            assert (estimate,) in prices[
                min_rank - 1 : math.ceil((quantile + 0.01) * len(prices))
            ]


def test_change_volume(spark, data_dir):
    def jaccard(old, new, n_cols):
        left, right = (
            {row[:n_cols] for row in rows_by_date[day]} for day in (old, new)
        )
        return len(left & right) / len(left | right) if left | right else 1

    rows_by_date = group_rows(
        select(data_dir, "extract_date, id, prod, descr, price", "valid_lines"), 1
    )
    actual = sorted(estimates.approx_change_volume(spark, data_dir).collect())
    date_pairs = list(
        combinations(sorted(select(data_dir, "extract_date", "dates")), 2)
    )
    assert [row[:2] for row in actual] == [old + new for old, new in date_pairs]
    for row, (old, new) in zip(actual, date_pairs):
        assert row[2:] == pytest.approx(
            (jaccard(old, new, 1), jaccard(old, new, 4)), abs=0.03
        )


def test_hot_keys(spark, data_dir):
    counts = Counter(select(data_dir, "extract_date, id", "valid_lines"))
    totals = Counter(day for day, _ in counts.elements())
    actual = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    shares = {key: count / totals[key[0]] for key, count in counts.items()}
    assert {key for key, share in shares.items() if share >= 0.01} <= set(actual)
    for key, row in actual.items():
        assert shares[key] >= 0.005 and row.n_valid == totals[row.extract_date]
        assert abs(row.n_lines - counts[key]) <= 0.005 * row.n_valid


def test_sketches_stay_accurate_beyond_capacity(spark):
    rows_per_day = 600_000
    df = spark.range(2 * rows_per_day).selectExpr(
        f"date_add(DATE'2025-03-03', int(id div {rows_per_day})) AS extract_date",
        f"int(if(id % 50 = 0, -1, id % {rows_per_day} + id div {rows_per_day} * {rows_per_day // 2})) AS id",
        "'A' AS prod",
        "'' AS descr",
        "1D AS price",
    )
    counts = [
        row.n_keys
        for row in sketches.estimate_distinct_keys(df, ["id"], "prod").collect()
    ]
    assert sorted(counts) == pytest.approx(
        [0.98 * rows_per_day, 0.98 * rows_per_day, 1.47 * rows_per_day], rel=0.05
    )
    (overlap,) = sketches.estimate_extract_overlaps(
        df, PRODUCT_LINE, Calendar.of(df)
    ).collect()
    assert overlap[2:] == pytest.approx((1 / 3, 1 / 3), abs=0.03)
    heavy_hitters = sketches.find_heavy_hitters(df, "id", 0.01).collect()
    assert [row.id for row in heavy_hitters] == [-1, -1]
    assert all(
        abs(row.n_lines - rows_per_day / 50) <= 0.005 * rows_per_day
        for row in heavy_hitters
    )


def test_key_bitmap_can_be_extended(spark):
    keys_df = spark.range(-200, 200)
    bitmap = sketches.build_key_bitmap(keys_df.filter("id % 3 = 0"), "id")
    bitmap = sketches.build_key_bitmap(
        keys_df.filter("id % 5 = 0"), "id", extending=bitmap
    )
    new_keys = sketches.anti_join_bitmap(keys_df, "id", bitmap).collect()
    assert sorted(new_keys) == [
        (key,) for key in range(-200, 200) if key % 3 and key % 5
    ]


def test_rows_round_trip_through_json(spark, data_dir):
    parsed_rows = []
    for row in checks.rows_to_json(spark, data_dir).collect():
        doc = json.loads(row.doc, parse_constant=pytest.fail)
        assert list(doc) == ["id", "prod", "descr", "price"] and not set(row.doc) & set(
            "\r\n"
        )
        price = doc["price"] if doc["price"] is None else float(doc["price"])
        parsed_rows.append((*row[:2], doc["id"], doc["prod"], doc["descr"], price))
    assert_same_rows(parsed_rows, fetch_sql_rows(data_dir, "FROM product_rows"))


def test_preview_returns_rows_from_latest_snapshot(spark, data_dir):
    latest = select(
        data_dir, "id, prod, descr, price", "snapshots WHERE date_after IS NULL"
    )
    preview = checks.sample_any(spark, data_dir).collect()
    assert len(preview) == len(set(preview)) == 20 and set(preview) <= set(latest)


def test_fingerprints_match_iff_groups_are_equal(spark, data_dir):
    rows_by_group = group_rows(
        select(data_dir, "extract_date, prod, id, prod, descr, price", "snapshots"), 2
    )
    contents = {group: frozenset(rows) for group, rows in rows_by_group.items()}
    previous_dates = dict(select(data_dir, "extract_date, date_before", "dates"))
    actual = quality.snapshot_fingerprints(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(list(contents))
    fingerprint_pairs = {(row.fingerprint, contents[row[:2]]) for row in actual}
    assert (
        len(fingerprint_pairs)
        == len(set(contents.values()))
        == len({row.fingerprint for row in actual})
    )
    for day, prod, n_products, _, unchanged in actual:
        assert n_products == len(contents[day, prod])
        assert unchanged == (
            contents[day, prod] == contents.get((previous_dates[day], prod))
        )


def test_reject_sample_covers_every_stratum(spark, data_dir):
    error_types = {
        "NO_COLUMN-column count doesnt match": "field_count",
        "id-int DataTypeError": "id",
        "price-double DataTypeError": "price",
        "id-int DataTypeError|price-double DataTypeError": "id_and_price",
    }
    columns = "extract_date, reasons, line_id, line"
    rejects = select(data_dir, columns, "checked_lines WHERE reasons IS NOT NULL")
    strata = group_rows(
        [(day, error_types[reasons], *rest) for day, reasons, *rest in rejects], 2
    )
    sample_df = quality.sample_rejects(spark, data_dir)
    samples = group_rows(
        [
            (day, error_type, line_id, *rest)
            for line_id, day, error_type, *rest in sample_df.collect()
        ],
        2,
    )
    assert set(samples) == set(strata)
    for stratum, rows in strata.items():
        assert len(samples[stratum]) == len(set(samples[stratum])) == min(20, len(rows))
        assert set(samples[stratum]) <= {(*row, len(rows)) for row in rows}


def test_samples_are_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).withColumn("stratum", floor(col("id") / 100))
    sample, repartitioned_sample = (
        sorted(sample_per_stratum(input_df, ["stratum"], "id", 20).collect())
        for input_df in (df, df.orderBy(desc("id")).repartition(5))
    )
    assert sample == repartitioned_sample
    decile_counts = Counter(row.id % 100 // 10 for row in sample)
    assert list(decile_counts.values()) == pytest.approx([800] * 10, rel=0.12)
