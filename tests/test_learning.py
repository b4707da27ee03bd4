"""Tests for the learned data quality checks, evaluated on held-out rows."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit

from snapledger import Contract
from snapledger.learning.code_classifier import CodeClassifier
from snapledger.learning.reject_causes import assign_causes, rank_causes
from snapledger.operators.feeds import FeedCatalog
from snapledger.queries import estimates, learned
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from tests import tables
from tests.compare import assert_same_rows, fetch_sql_rows

MODELS = [
    learned.learn_price_bounds,
    learned.predict_price_changes,
    learned.suggest_prod_codes,
]
LEARNED_COLUMNS = {
    learned.learn_price_bounds: ["low", "high"],
    learned.predict_price_changes: ["chance"],
}


def query_snapshots(data_dir, sql):
    return fetch_sql_rows(data_dir, sql, uses="snapshots")


def make_feed_row(line_id, day, line):
    return line_id, date(2025, 3, day), "sender", "file", datetime(2025, 3, day), line


def test_price_bounds_accept_valid_prices_and_flag_outliers(spark, sample_dir):
    rows = learned.learn_price_bounds(spark, sample_dir).collect()
    scaled_checks = [
        [row.low <= row.price * factor <= row.high for factor in (20, 1 / 20)]
        for row in rows
    ]
    assert mean(row.suspect for row in rows) <= 0.05
    assert mean(not any(in_bounds) for in_bounds in scaled_checks) >= 0.9


def test_price_change_probabilities_meet_auc_and_calibration_thresholds(
    spark, sample_dir
):
    rows = (
        learned.predict_price_changes(spark, sample_dir)
        .where("changed IS NOT NULL")
        .collect()
    )
    probs, changed = (
        pd.Series([row[name] for row in rows]) for name in ("chance", "changed")
    )
    area_under_curve = (probs.rank()[changed].mean() - (changed.sum() + 1) / 2) / (
        ~changed
    ).sum()
    assert area_under_curve >= 0.7
    assert probs.mean() == pytest.approx(changed.mean(), abs=0.05)


def test_code_suggestions_generalize_to_unseen_descriptions(spark, sample_dir):
    unseen = (
        learned.suggest_prod_codes(spark, sample_dir)
        .where("unseen AND prod != ''")
        .collect()
    )
    assert (
        len(unseen) >= 100 and mean(row.suggested == row.prod for row in unseen) >= 0.7
    )


def test_every_edge_case_row_gets_price_bounds(spark, awkward_dir):
    rows = learned.learn_price_bounds(spark, awkward_dir).collect()
    latest = query_snapshots(
        awkward_dir, "SELECT id, price FROM snapshots WHERE date_after IS NULL"
    )
    assert_same_rows([row[:2] for row in rows], latest)
    assert all(row.low <= row.high for row in rows)
    assert all(row.suspect != (row.low <= row.price <= row.high) for row in rows)


def test_every_edge_case_row_gets_a_change_probability(spark, awkward_dir):
    outcomes_sql = """
        SELECT id, old.price, old.price <> new.price
        FROM snapshots old LEFT JOIN (FROM snapshots WHERE date_after IS NULL) new USING (id)
        WHERE old.date_after = (SELECT max(extract_date) FROM product_lines)"""
    rows = learned.predict_price_changes(spark, awkward_dir).collect()
    expected = query_snapshots(awkward_dir, outcomes_sql)
    assert_same_rows([(row.id, row.price, row.changed) for row in rows], expected)
    assert all(0 <= row.chance <= 1 for row in rows)


def test_every_edge_case_row_gets_a_known_code(spark, awkward_dir):
    train_sql = "FROM snapshots WHERE date_no = 1 AND prod <> ''"
    latest_sql = f"""
        SELECT id, prod, descr NOT IN (SELECT descr {train_sql})
        FROM snapshots WHERE date_after IS NULL"""
    rows = learned.suggest_prod_codes(spark, awkward_dir).collect()
    assert_same_rows(
        [(r.id, r.prod, r.unseen) for r in rows],
        query_snapshots(awkward_dir, latest_sql),
    )
    known_codes = query_snapshots(awkward_dir, f"SELECT prod {train_sql}")
    assert all((row.suggested,) in known_codes for row in rows)


@pytest.mark.parametrize("query", MODELS)
def test_model_output_is_independent_of_partitioning(
    spark, strained_spark, awkward_dir, query
):
    expected, actual = (
        query(session, awkward_dir).collect() for session in (spark, strained_spark)
    )
    assert sorted(expected) == sorted(actual)


@pytest.mark.parametrize(("query", "learned_columns"), LEARNED_COLUMNS.items())
def test_latest_prices_do_not_leak_into_training(
    spark, tmp_path_factory, query, learned_columns
):
    def run_query(latest_price):
        prices = {3: "{}", 4: "{}", 5: "2", 6: latest_price}
        lines = [
            make_feed_row(day * 10 + key, day, f"{key},A,x,{price.format(key)}")
            for day, price in prices.items()
            for key in range(1, 6)
        ]
        data_dir = tables.write(
            tmp_path_factory.mktemp("prices"), {"product_lines": lines}
        )
        return sorted(query(spark, data_dir).select("id", *learned_columns).collect())

    assert run_query("2") == run_query("{}00") != []


def test_every_rejected_line_is_assigned_one_cause(strained_spark, awkward_dir):
    rejected_sql = """
        SELECT 'product_lines', line_id FROM checked_lines WHERE reasons IS NOT NULL
        UNION ALL SELECT feed, line_id FROM feed_lines
        WHERE line_id NOT IN (SELECT line_id FROM checked_feeds WHERE len(errors) = 0)"""
    expected = fetch_sql_rows(
        awkward_dir, rejected_sql, uses="checked_lines checked_feeds"
    )
    causes_df = learned.cluster_reject_causes(strained_spark, awkward_dir)
    assert_same_rows([row[:2] for row in causes_df.collect() if row.cause], expected)
    assert sum(cause.n_lines for cause in rank_causes(causes_df).collect()) == len(
        expected
    )


def test_same_reject_cause_is_grouped_across_feeds_and_columns(spark):
    # The malformed lines are synthetic test data.
    causes = {
        ("sales", "1,2.50"): None,
        ("sales", "1 ,2.50"): '" " added at the end',
        ("sales", "2,31.25 "): '" " added at the end',
        ("sales", "3 ,$1.00"): '" " added at the end',
        ("sales", "3,$1.00"): '"$" added at the start',
        ("sales", "4,1.234"): "too many decimals",
        ("sales", "4;1.25"): "separated by semicolon",
        ("sales", "id,price"): "header line",
        ("days", "2024-02-03"): None,
        ("days", "2024-02-03 "): '" " added at the end',
        ("days", "2024-02-30"): "impossible date or time",
        ("unknown", "1"): "feed has no contract",
    }
    catalog = FeedCatalog(
        {
            "sales": Contract.of({"id": "int", "price": "double"}),
            "days": Contract.of({"on": "date<yyyy-MM-dd>"}),
        }
    )
    rows = [(line_id, *line) for line_id, line in enumerate(causes)]
    lines_df = tables.make_df(spark, "line_id bigint, feed string, line string", rows)
    causes_df = assign_causes(lines_df, catalog)
    actual = {row.line_id: row.cause for row in causes_df.collect()}
    assert [actual.get(line_id) for line_id in range(len(causes))] == list(
        causes.values()
    )
    assert rank_causes(causes_df).first()[:4] == ('" " added at the end', 4, 3, 2)


def test_codes_stay_separable_at_high_cardinality(spark, site):
    code = col("id").cast("string")
    train_df = spark.range(100_100).select(
        code.alias("prod"),
        format_string("the a%s b%s", code, code).alias("descr"),
        lit(9.0).alias("price"),
    )
    model = CodeClassifier(site / "model", "descr", "price").fit(train_df, "prod")
    test_df = train_df.withColumn("descr", format_string("the new b%s", "prod"))
    assert model.suggest(test_df).where("NOT suggested <=> prod").isEmpty()


def test_predictive_words_with_noisy_labels_outweigh_a_rare_misleading_word(
    spark, site
):
    # The products are synthetic test data.
    rows = [("SAW", "steel pull saw", 9.0)] * 60 + [("C0", "x17", 9.0)]
    for i in range(40):
        rows += [(f"C{i}", descr, 9.0) for descr in ["steel pull saw", *[f"w{i}"] * 20]]
    train_df = tables.make_df(spark, "prod string, descr string, price double", rows)
    model = CodeClassifier(site / "model", "descr", "price").fit(train_df, "prod")
    test_df = tables.make_df(
        spark, "descr string, price double", [("steel pull saw x17", 9.0)]
    )
    assert model.suggest(test_df).first().suggested == "SAW"


def test_pruning_agrees_with_ranking_all_codes(spark, site):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(150)]

    def make_descr(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / n for n in range(1, 151)], k=n_words)
        )

    # Each code has a single price, so the price spread stays at its minimum of 0.1.
    rows = [
        (f"C{n}", make_descr(4), 2.0 + n % 9)
        for n in range(80)
        for _ in range(2 + 90 // (n + 1))
    ]
    train_df = tables.make_df(spark, "prod string, descr string, price double", rows)
    model = CodeClassifier(site / "model", "descr", "price").fit(train_df, "prod")
    codes = spark.read.parquet((model.folder / "codes").path).collect()
    weight_rows = spark.read.parquet((model.folder / "weights").path).collect()
    weights = {(word, code): weight for word, code, weight in weight_rows}

    def get_rank_key(row, code) -> tuple[bool, float, str]:
        price_bucket = f"#{math.floor(math.log(row.price) * 2)}" if row.price else "#"
        matches = weights.keys() & {
            (word, code.code) for word in [*row.descr.split(), price_bucket]
        }
        total_weight = sum(weights[pair] for pair in matches)
        distance = (math.log(row.price) - code.centre) / 0.1 if row.price else 0
        score = (
            math.log(code.n_rows)
            + float(total_weight)
            - 2.5 * math.log1p(distance**2 / 4)
        )
        return bool(matches), round(score, 9), code.code

    prices = [None, 0.0, *(math.exp(step / 20) for step in range(1, 90, 6))]
    test_rows = [
        (make_descr(n % 6) + " new" * (n % 2), rng.choice(prices)) for n in range(600)
    ]
    actual = model.suggest(
        tables.make_df(spark, "descr string, price double", test_rows)
    ).collect()
    expected = [max(get_rank_key(row, code) for code in codes)[-1] for row in actual]
    assert (
        len(actual) == len(test_rows) and [row.suggested for row in actual] == expected
    )


def test_many_blocks_and_tiles_agree_with_ranking_all_codes(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("snapledger.learning.code_blocks._MAX_TILE_WORDS", 100)
    test_pruning_agrees_with_ranking_all_codes(
        strained_spark, Folder(strained_spark, str(tmp_path))
    )


def test_falls_back_to_prior_and_price_when_no_word_is_known(spark, site):
    # The products are synthetic test data.
    rows = [("SAW", "pull saw", 9.0), ("AWL", "scratch awl", 300.0)]
    train_df = tables.make_df(spark, "prod string, descr string, price double", rows)
    model = CodeClassifier(site / "model", "descr", "price").fit(train_df, "prod")
    test_df = tables.make_df(
        spark, "descr string, price double", [("nut", 1.0), (None, 9000.0)]
    )
    actual = model.suggest(test_df).select("price", "suggested").collect()
    assert sorted(actual) == [(1.0, "SAW"), (9000.0, "AWL")]


def max_operator_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return max_operator_output_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return max_operator_output_rows(plan.plan())
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_counts = [
        max_operator_output_rows(children.apply(i)) for i in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def test_words_shared_by_all_codes_do_not_cause_row_explosion(spark, site, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(30)]
    rows = [
        (f"C{n % 100}", " ".join(rng.sample(vocabulary, 5)), 9.0) for n in range(2_000)
    ]
    train_df = tables.make_df(spark, "prod string, descr string, price double", rows)
    model = CodeClassifier(site / "model", "descr", "price").fit(train_df, "prod")
    peak_row_counts = []

    def measure_and_publish(df, folder):
        df.collect()
        peak_row_counts.append(
            max_operator_output_rows(df._jdf.queryExecution().executedPlan())
        )
        return publish_table(df, folder)

    monkeypatch.setattr("snapledger.sources.scratch.publish_table", measure_and_publish)
    assert model.suggest(train_df).where("suggested IS NOT NULL").count() == len(rows)
    assert len(rows) <= max(peak_row_counts) <= 10 * len(rows)


@pytest.mark.parametrize(
    "query",
    [learned.learn_price_bounds, learned.suggest_prod_codes, estimates.screen_new_keys],
)
def test_new_session_reuses_saved_model_without_old_extracts(
    spark, tmp_path_factory, query
):
    model_root = str(tmp_path_factory.mktemp("models"))
    old = [
        make_feed_row(1, 3, "1,SAW,pull saw,9"),
        make_feed_row(2, 3, "2,AWL,scratch awl,300"),
    ]
    recent = [make_feed_row(3, 4, "3,NUT,wing nut,1")]
    latest = [
        make_feed_row(4, 5, "2,,awl,3"),
        make_feed_row(5, 5, "3,,saw,9"),
        make_feed_row(6, 5, "4,,saw,9"),
    ]
    for session, lines in (
        (spark, old + recent),
        (spark.newSession(), recent + latest),
    ):
        data_dir = tables.write(
            tmp_path_factory.mktemp("tables"), {"product_lines": lines}
        )
        rows = sorted(query(session, data_dir, model_root=model_root).collect())
    if query is learned.learn_price_bounds:
        assert rows[0].suspect and rows[0].low < 300 < rows[0].high
    elif query is learned.suggest_prod_codes:
        assert [row.suggested for row in rows] == ["AWL", "SAW", "SAW"]
    else:
        assert [row.id for row in rows] == [4]
