"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder, TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch folders")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application.

    Only a local session may do without that setting; it then uses the machine's temporary folder.
    """
    temp_folder = TemporaryFolder(
        Folder(spark, _get_scratch_root(spark)), f"snapledger-{purpose}"
    )
    _scoped_folders.get([]).append(temp_folder)
    return temp_folder.folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch folders on exit, so long-running jobs do not accumulate them."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table so it can be reused without recomputation.

    This truncates lineage like a checkpoint, and later reads still benefit from column pruning and
    predicate pushdown.
    """
    return publish_table(df, scratch_folder(df.sparkSession, "step") / "rows")
