"""Test folders, keyed tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from snapledger.sources import small
from snapledger.sources.keyed_table import KeyedTable
from snapledger.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.tables import make_df


def rows(spark, **values):
    return make_df(spark, "key string, value int", list(values.items()))


def test_merge_upserts_and_deletes_rows(spark, site):
    table = KeyedTable(site, ["key"])
    table.merge(rows(spark, a=1, b=1, c=1), "one")
    first_snapshot = table.read()
    table.merge(rows(spark, b=2, d=2), "two", removed=rows(spark, c=0))
    table.merge(rows(spark, c=3, d=None), "three", removed=rows(spark, b=0))
    assert dict(KeyedTable(site, ["key"]).read().collect()) == {
        "a": 1,
        "c": 3,
        "d": None,
    }
    assert dict(first_snapshot.collect()) == {"a": 1, "b": 1, "c": 1}


def test_merge_is_idempotent_per_label(spark, site):
    table = KeyedTable(site, ["key"])
    for value, label in [(1, "day 1/2"), (2, "day 2/2"), (3, "day 1/2")]:
        table.merge(rows(spark, a=value), label)
    assert table.read().collect() == [("a", 2)]


def test_failed_merge_is_not_committed_and_can_be_retried(spark, site):
    table = KeyedTable(site, ["key"])
    table.merge(rows(spark, a=1), "one")
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, "two")
    assert table.read().collect() == [("a", 1)] and not table.has_applied("two")
    table.merge(rows(spark, a=2), "two")
    assert table.read().collect() == [("a", 2)]


def test_deltas_are_compacted_into_full_snapshot(spark, site):
    table = KeyedTable(site, ["key"], compact_after=2)
    for i in range(4):
        table.merge(rows(spark, shared=i, **{f"own{i}": i}), str(i))
    assert dict(table.read().collect()) == {
        "shared": 3,
        "own0": 0,
        "own1": 1,
        "own2": 2,
        "own3": 3,
    }
    assert [folder.name.split(".")[1:] for folder in table.superseded()] == [
        ["full", "0"],
        ["edits", "1"],
        ["edits", "2"],
    ]


def test_small_deltas_are_compacted_without_rewriting_large_table(spark, site):
    table = KeyedTable(site, ["key"], compact_after=2)
    expected = {f"k{n}": 0 for n in range(200)}
    table.replace(rows(spark, **expected), "start")
    for i in range(1, 4):
        table.merge(rows(spark, k0=i), str(i), removed=rows(spark, **{f"k{i}": 0}))
        del expected[f"k{i}"]
    assert dict(KeyedTable(site, ["key"]).read().collect()) == expected | {"k0": 3}
    active_names = sorted(
        set(site.names()) - {folder.name for folder in table.superseded()}
    )
    assert [name.split(".")[1:] for name in active_names] == [
        ["full", "start"],
        ["folded", "3"],
    ]


def test_partition_values_cannot_cause_path_traversal(site):
    assert Path(site.partition("feed", "../*").path).parent == Path(site.path)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_folder = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folder = scratch_folder(spark, "test")
        assert scoped_folder.exists()
    assert outer_folder.exists() and not scoped_folder.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than"):
        small.collect_bounded(spark.range(small.MAX_COLLECT_ROWS + 1), "dates")
