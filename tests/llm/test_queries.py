"""Tests for the built-in queries on sample, edge-case and empty tables."""

from __future__ import annotations

import html
import random
import re
import zlib
from importlib.resources import files

import pyarrow as pa
import pytest

from snapledger.llm import queries
from snapledger.llm.queries import extraction, scoring, selection
from snapledger.llm.queries.inputs import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, connect, generate_prose, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    text = generate_prose(random.Random(1), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text,
        text + " more",
        f"{text}\n{text}\n{text}",
    ]
    tables = {
        "documents": [
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
        "benchmark": [
            (10, text),
            (9, text),
            (9, text),
            (2, "ONE"),
            (3, None),
            (None, "x"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


def run_reference_sql(data_dir: str, query_name: str, **views: pa.Table) -> pa.Table:
    with connect(data_dir) as connection:
        for view_name, table in views.items():
            connection.register(view_name, table)
        return pa.table(
            connection.sql((files(queries) / f"{query_name}.sql").read_text())
        )


@pytest.mark.parametrize(
    "query, sql",
    [
        (selection.near_duplicate_components, "near_duplicate_components"),
        (selection.benchmark_overlap, "benchmark_overlap"),
        (selection.quality_verdicts, "base_quality_counts"),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    expected = run_reference_sql(data_dir, sql)
    actual = query(spark, data_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def test_base_scores_match_reference_sql(spark, data_dir):
    actual = (
        scoring.lattice_likelihoods(spark, data_dir)
        .sort("doc_id")
        .toArrow()
        .to_pydict()
    )
    held_out_ids = [
        doc_id
        for doc_id in actual["doc_id"]
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    id_table = pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
    expected = run_reference_sql(
        data_dir, "add_one_word_scores", held_out_ids=id_table
    ).sort_by("doc_id")
    for column, values in expected.to_pydict().items():
        assert actual[column] == pytest.approx(values, rel=1e-9)
    assert max(actual["score"]) < 0


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (scoring.quality_scores, "quality", 0.97),
        (selection.toxicity_scores, "toxic", 0.93),
    ],
)
def test_classifiers_meet_min_accuracy_on_held_out_documents(
    spark, sample_dir, query, label, accuracy
):
    scored_df = query(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.predicted == row[label] for row in rows) >= accuracy * len(rows) > 0


def test_source_mix_approximates_targets_without_python_udfs(spark, data_dir):
    mix_df = selection.source_mix(spark, data_dir)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()
    mix_pdf = mix_df.toArrow().to_pandas()
    by_source = mix_pdf.groupby("source", dropna=False)
    assert by_source["target"].max().sum() == pytest.approx(mix_pdf["size"].sum())
    assert all(
        abs(by_source["taken"].sum() - by_source["target"].max())
        <= by_source["size"].max() / 2
    )
    assert all(mix_pdf["taken"] <= 3 * mix_pdf["size"])


def test_extracts_article_text_from_each_sample_page(spark, sample_dir):
    actual = dict(
        extraction.page_texts(spark, sample_dir).select("page_id", "text").collect()
    )
    for page in read_table(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id] == "\n".join(
            " ".join(words) for words in blocks if words
        )


@pytest.mark.parametrize(
    "query",
    [
        selection.quality_verdicts,
        selection.toxicity_scores,
        selection.near_duplicate_components,
        selection.benchmark_overlap,
        selection.source_mix,
        scoring.quality_scores,
        scoring.token_length_histogram,
        scoring.lattice_likelihoods,
        extraction.page_texts,
        lambda *args: extraction.audit_text_conversations(
            read_table(*args, "conversations")
        ),
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
