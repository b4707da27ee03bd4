"""Build an SCD Type 2 change log by comparing a full extract with the previous run's rows.

With T as the run time, each pair of previous and incoming rows produces:

    previous   incoming   values from   valid_from   valid_to   op
    absent     present    incoming      T            open       I
    present    present    incoming      T            open       U
                          previous      T            T          U
    present    absent     previous      T            open       D
                          previous      T            T          U

Values are not compared, so every run restates the whole table. See `operators.snapshots` for
value-level diffs and `operators.history` for actual validity intervals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from snapledger.functions.times import is_open, timestamp_literal, open_end
from snapledger.operators.skew import lookup

INSERT, UPDATE, DELETE = "I", "U", "D"
OPS = (INSERT, UPDATE, DELETE)
AUDIT_COLUMNS = ("valid_from", "valid_to", "op")
AUDIT_SCHEMA = "valid_from timestamp_ntz, valid_to timestamp_ntz, op string"


def is_live() -> Column:
    """Check whether a version row is open and is not a delete."""
    return is_open() & (col("op") != DELETE)


def drop_audit_columns(versions_df: DataFrame) -> DataFrame:
    """Drop the audit columns, leaving only the business columns."""
    return versions_df.drop(*AUDIT_COLUMNS)


def build_initial_load(df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Mark every row as an open insert, keeping duplicate keys. `run_time` may be a per-row column."""
    valid_from = (
        run_time if isinstance(run_time, Column) else timestamp_literal(run_time)
    )
    audit_columns = {
        "valid_from": valid_from,
        "valid_to": open_end(),
        "op": lit(INSERT),
    }
    return df.withColumns(audit_columns)


def join_snapshots(
    previous_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Join two snapshots on `keys` into the structs `old` and `new`; an unmatched side is null.

    `previous_df` may contain duplicate keys; `incoming_df` must have one row per key.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_columns = [column for column in previous_df.columns if column not in keys]
        return df.select(*keys, struct(*value_columns).alias(name))

    return lookup(
        pack_values(previous_df, "old"), pack_values(incoming_df, "new"), keys, how
    )


def _build_version_rows(
    joined_df: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    old, new = col("old"), col("new")

    def build_version(values: Column, valid_to: Column, op: Column) -> Column:
        return struct(
            values.alias("_values"), valid_to.alias("valid_to"), op.alias("op")
        )

    op = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    open_version = build_version(coalesce(new, old), open_end(), op)
    closed_version = build_version(old, timestamp_literal(run_time), lit(UPDATE))
    versions = when(old.isNull(), array(open_version)).otherwise(
        array(open_version, closed_version)
    )
    return joined_df.select(*keys, inline(versions)).select(
        *keys,
        "_values.*",
        timestamp_literal(run_time).alias("valid_from"),
        "valid_to",
        "op",
    )


def build_changelog(
    previous_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Build a run's version rows with a single join. `incoming_df` must have one row per key."""
    versions_df = _build_version_rows(
        join_snapshots(previous_df, incoming_df, keys), keys, run_time
    )
    return versions_df.select(*previous_df.columns, *AUDIT_COLUMNS)


def build_inserts(
    previous_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Build the change log rows for new keys. Only the key columns of `previous_df` are shuffled."""
    existing_keys_df = previous_df.select(*keys).distinct()
    return build_initial_load(
        incoming_df.join(existing_keys_df, list(keys), "left_anti"), run_time
    )


def build_updates(
    previous_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Build the change log rows for keys present in both snapshots."""
    return _build_version_rows(
        join_snapshots(previous_df, incoming_df, keys, "inner"), keys, run_time
    )


def build_deletes(
    previous_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Build the change log rows for keys missing from the incoming snapshot."""
    joined_df = join_snapshots(previous_df, incoming_df, keys, "left")
    return _build_version_rows(joined_df.filter(col("new").isNull()), keys, run_time)
