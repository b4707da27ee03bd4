"""End-to-end tests on a synthetic corpus that exercises all five pipeline stages."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from snapledger.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_junk_text,
    generate_prose,
    with_insults,
    write_tables,
)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        n: generate_prose(rng, 200_000 if n == 500 else 100)
        for n in [*range(501), None]
    }
    low_quality = dict(
        enumerate(
            [*(generate_junk_text(rng, 60) for _ in range(100)), *EDGE_CASE_TEXTS], 1000
        )
    )
    toxic = {n: with_insults(rng, generate_prose(rng, 100)) for n in range(2000, 2100)}
    duplicates = {3000: clean[1], 3001: clean[2] + " more"}
    item, prefix, suffix = (generate_prose(rng, 30) for _ in range(3))
    texts = (
        clean | low_quality | toxic | duplicates | {4000: f"{prefix} {item} {suffix}"}
    )
    rows = [
        (n, text, None, rng.choice(["a", "b", None]), None) for n, text in texts.items()
    ]
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n in texts if n and n % 4
    ]
    data_dir = write_tables(
        tmp_path,
        {"documents": rows + rows[:3], "labels": labels, "benchmark": [(1, item)]},
    )
    input_table = pq.read_table(tmp_path / "documents.parquet")
    for name in ("score", "kept", "label", "size", "component_id"):
        input_table = input_table.append_column(name, [[name] * len(input_table)])
    pq.write_table(input_table, tmp_path / "documents.parquet")

    checkpoint_dir = Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = checkpoint_dir.names()
    mixed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    assert checkpoint_dir.names() == initial_checkpoints

    expected_ids = set(texts)
    for (name, _), removed in zip(
        corpus_pipeline.STAGES, (low_quality, toxic, duplicates, {})
    ):
        stage_output = pq.read_table(tmp_path / "out" / name)
        expected_ids -= set(removed)
        assert set(stage_output["doc_id"].to_pylist()) == expected_ids
        assert (
            stage_output.schema.remove_metadata()
            == input_table.schema.remove_metadata()
        )
    final_docs = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in stage_output.to_pylist()
    }
    decontaminated = f"{prefix} \n {suffix}"
    assert len(stage_output) == len(final_docs)
    assert final_docs == {n: (text, None) for n, text in clean.items()} | {
        4000: (decontaminated, len(decontaminated))
    }
    assert all(
        row.text == final_docs[row.doc_id][0] and row.score == "score" for row in mixed
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 3

    # A rerun skips completed stages, so emptying the input does not affect the result.
    rerun_result = corpus_pipeline.run(
        spark, write_tables(tmp_path, {}), str(tmp_path / "out")
    )
    assert rerun_result.count() == len(mixed)


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {})).collect() == []
