"""Maintain a persisted bitmap of all keys seen so far, updated incrementally by each run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapledger.operators.calendar import DATE
from snapledger.operators.sketches import build_key_bitmap
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder


def build_prior_keys_bitmap(
    df: DataFrame, key: str, cutoff_date: date, root: Folder
) -> DataFrame:
    """Build a bitmap of all keys seen before `cutoff_date`.

    The bitmap is stored in the `before=<cutoff_date>` partition under `root`. It extends the latest
    finished earlier bitmap, if any, without rereading the extracts that bitmap covers.
    """
    target_dir = root.partition("before", cutoff_date)
    incremental_df = df.filter(col(DATE) < cutoff_date)
    prior_bitmap_df = None
    prior_dirs = [
        folder for folder in root.matching("before=*") if folder.name < target_dir.name
    ]
    if latest_dir := next(filter(Folder.is_finished, reversed(prior_dirs)), None):
        incremental_df = incremental_df.filter(
            col(DATE) >= date.fromisoformat(latest_dir.name.partition("=")[2])
        )
        prior_bitmap_df = root.spark.read.parquet(latest_dir.path)
    return publish_table(
        build_key_bitmap(incremental_df, key, prior_bitmap_df), target_dir
    )
