"""Validate multiple extracts in one pass, writing staging and reject partitions for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from snapledger.contract import Contract
from snapledger.operators.calendar import DATE
from snapledger.operators.validation import check_lines, is_valid_row, rejects
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table, publish_text, read_lines
from snapledger.sources.folders import Folder


def quarantine_rejects(
    checked_df: DataFrame,
    output_dir: Folder,
    by: Sequence[str],
    line: Column | str = "line",
) -> None:
    """Write each rejected row and its reasons as one line to `rejects` under `output_dir`."""
    publish_text(rejects(checked_df, line), output_dir / "rejects", by)


def stage_raw_lines(
    checked_df: DataFrame, output_dir: Folder, by: Sequence[str]
) -> None:
    """Write valid lines unchanged to `staging` and quarantine the rest."""
    run_concurrently(
        output_dir.spark,
        [
            lambda: publish_text(
                checked_df.filter(is_valid_row()), output_dir / "staging", by
            ),
            lambda: quarantine_rejects(checked_df, output_dir, by),
        ],
    )


def validate_inbox(input_dir: Folder, contract: Contract, output_dir: Folder) -> None:
    """Stage or quarantine lines from headerless text files in `extract_date=...` partitions."""
    if input_dir.matching(f"{DATE}=*"):
        stage_raw_lines(
            check_lines(read_lines(input_dir.spark, input_dir.path), contract),
            output_dir,
            [DATE],
        )


def verify_written_counts(expected_df: DataFrame, output_dir: Folder) -> None:
    """Reconcile staged and rejected line counts per date with the `good` flags in `expected_df`.

    Raises `RuntimeError` on a mismatch.
    """
    deltas_df = expected_df.select(DATE, "good", lit(1).alias("balance"))
    for subdir, is_valid in (("staging", True), ("rejects", False)):
        if (output_dir / subdir).matching(f"{DATE}=*"):
            written_df = read_lines(
                output_dir.spark, (output_dir / subdir).path
            ).select(col(DATE).cast("date"))
            deltas_df = deltas_df.union(written_df.select(DATE, lit(is_valid), lit(-1)))
    count_diffs_df = deltas_df.groupBy(DATE, "good").agg(
        F.sum("balance").alias("unwritten")
    )
    if mismatch := count_diffs_df.filter("unwritten != 0").orderBy(DATE).first():
        raise RuntimeError(
            f"the folders under {output_dir.path} disagree with the verdicts: {mismatch}"
        )


def stage_typed(
    checked_df: DataFrame,
    columns: Sequence[Column | str],
    output_dir: Folder,
    by: Sequence[str],
    line: Column | str = "line",
) -> DataFrame:
    """Write the given columns of valid rows to `staging` as Parquet and quarantine invalid rows.

    Returns the staged table, read back from storage.
    """
    valid_df = checked_df.filter(is_valid_row()).select(*columns, *by)
    staged_df, _ = run_concurrently(
        output_dir.spark,
        [
            lambda: publish_table(valid_df, output_dir / "staging", by),
            lambda: quarantine_rejects(checked_df, output_dir, by, line),
        ],
    )
    return staged_df
