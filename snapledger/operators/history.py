"""Validate, repair and update a stored SCD Type 2 history.

A history has a unique `version_id`, key and value columns, `valid_from`, an exclusive `valid_to`,
and `op`, which is D while the key is deleted. Nothing else is assumed: intervals may overlap, have
gaps or be reversed, a key may have multiple open versions, and keys may be heavily skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from snapledger.contract import Contract
from snapledger.functions.columns import is_true, require_column_absent
from snapledger.functions.times import is_open, timestamp_literal, open_end
from snapledger.operators.changelog import DELETE, INSERT, UPDATE
from snapledger.operators.dedup import last_per_key
from snapledger.operators.skew import lookup
from snapledger.operators.timeline import (
    Timeline,
    lead_value,
    preceding_max,
    last_non_null,
    lag_value,
)

# Of two versions of a key, the one that comes later in this order takes precedence.
VERSION_ORDER = ("valid_from", "version_id")

_NUM_ID_BUCKETS = 4_096


def is_deleted() -> Column:
    return col("op") == DELETE


def get_current_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest open version of each key, which may be a tombstone."""
    return last_per_key(history.filter(is_open()), keys, VERSION_ORDER)


def find_interval_errors(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a (version_id, fault, keys) row for each validity interval error.

    `fault` is one of `empty`, `reversed`, `overlap`, `gap` or `extra_open`.
    """
    start = col("valid_from")
    end = col("valid_to")
    intervals = history.select(*keys, *VERSION_ORDER, "valid_to")
    timeline = Timeline.of(intervals.filter(start < end), keys, VERSION_ORDER).add(
        _covered_until=preceding_max(end), _next_start=lead_value(start)
    )
    covered_until = col("_covered_until")
    faults = array(
        when(start < covered_until, "overlap").when(start > covered_until, "gap"),
        when(is_open() & col("_next_start").isNotNull(), "extra_open"),
    )
    continuity_errors = timeline.rows.select(
        "version_id", explode(faults).alias("fault"), *keys
    )
    bounds_fault = when(start == end, "empty").otherwise("reversed").alias("fault")
    bounds_errors = intervals.filter(start >= end).select(
        "version_id", bounds_fault, *keys
    )
    return continuity_errors.filter(col("fault").isNotNull()).unionByName(bounds_errors)


def recompute_valid_to(
    versions: DataFrame, keys: Sequence[str], skewed_like: DataFrame | None = None
) -> DataFrame:
    """Set `valid_to` to the start of the key's next version, flagging changed rows in `mended`.

    `valid_from` must be unique within each key.
    """
    require_column_absent(versions, "mended")
    timeline = Timeline.of(versions, keys, ["valid_from"], skewed_like)
    end = coalesce("_next_start", open_end())
    return (
        timeline.add(_next_start=lead_value(col("valid_from")))
        .rows.withColumns({"valid_to": end, "mended": ~end.eqNullSafe(col("valid_to"))})
        .drop("_next_start")
    )


def repair_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild contiguous intervals per key, treating `valid_from` as authoritative.

    Versions with the same key and start are deduplicated, keeping the highest `version_id`.
    """
    deduplicated = last_per_key(history, [*keys, "valid_from"], ["version_id"])
    return recompute_valid_to(deduplicated, keys, skewed_like=history).select(
        *history.columns, "mended"
    )


def compact_versions(history: DataFrame, contract: Contract) -> DataFrame:
    """Drop empty intervals and merge contiguous unchanged versions, counted in `n_versions`."""
    contract.require_free_names()
    content = struct(is_deleted().alias("_deleted"), *contract.value_names).alias(
        "content"
    )
    non_empty = history.filter("valid_from < valid_to")
    extends_previous = is_true(
        col("_before") == struct(col("valid_from").alias("valid_to"), content)
    )
    timeline = (
        Timeline.of(non_empty, contract.keys, VERSION_ORDER)
        .add(_before=lag_value(struct("valid_to", content)))
        .add(_head=last_non_null(when(~extends_previous, struct(*VERSION_ORDER, "op"))))
    )
    return (
        timeline.rows.select(*contract.names, "_head.*", "valid_to")
        .groupBy(*contract.names, *VERSION_ORDER, "op")
        .agg(F.max("valid_to").alias("valid_to"), count("*").alias("n_versions"))
        .select(
            "version_id", *contract.names, "valid_from", "valid_to", "op", "n_versions"
        )
    )


def roll_back_versions(
    history: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the history as of `cutoff`, with a `reopened` flag, and the removed versions."""
    require_column_absent(history, "reopened")
    ends_later = col("valid_to") > timestamp_literal(cutoff)
    starts_later = col("valid_from") > timestamp_literal(cutoff)
    restored_columns = {
        "valid_to": when(ends_later, open_end()).otherwise(col("valid_to")),
        "reopened": ends_later & ~is_open(),
    }
    return history.filter(~starts_later).withColumns(restored_columns), history.filter(
        starts_later
    )


def get_archivable_versions(
    history: DataFrame, keys: Sequence[str], closed_before: datetime
) -> DataFrame:
    """Return versions that ended before `closed_before`, excluding each key's latest version."""
    is_expired = col("valid_to") < timestamp_literal(closed_before)
    latest = last_per_key(
        history.select(*keys, *VERSION_ORDER, "valid_to"), keys, VERSION_ORDER
    )
    return history.filter(is_expired).join(
        latest.filter(is_expired), "version_id", "left_anti"
    )


def build_new_versions(
    history: DataFrame, incoming: DataFrame, contract: Contract, effective_at: datetime
) -> DataFrame:
    """Diff a full extract against the history and return the new open versions, without ids.

    `incoming` must have one row per key.
    """
    contract.require_free_names()
    keys = list(contract.keys)
    values = struct(*contract.value_names)
    active_versions = get_current_versions(history, keys).filter(~is_deleted())
    old, new = col("old"), col("new")
    op = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    return (
        active_versions.select(*keys, values.alias("old"))
        .join(incoming.select(*keys, values.alias("new")), keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, coalesce(new, old).alias("_values"), op.alias("op"))
        .select(*keys, "_values.*", "op")
        .withColumns(
            {"valid_from": timestamp_literal(effective_at), "valid_to": open_end()}
        )
    )


def close_superseded_versions(
    history: DataFrame,
    new_versions: DataFrame,
    keys: Sequence[str],
    effective_at: datetime,
) -> DataFrame:
    """Return all open versions of the keys in `new_versions`, closed at `effective_at`."""
    superseded = lookup(
        history.filter(is_open()), new_versions.select(*keys), keys, "left_semi"
    )
    return superseded.withColumn("valid_to", timestamp_literal(effective_at))


def build_placeholder_versions(
    history: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Build a placeholder interval for each key with early-arriving facts.

    These facts precede their key's first version, or reference a key missing from the history.
    `n_facts` counts them after removing duplicate rows.
    """
    first_starts = history.groupBy(*keys).agg(F.min("valid_from").alias("_known_from"))
    return (
        lookup(facts.dropna(subset=[*keys, time_col]), first_starts, keys)
        .filter(~is_true(col(time_col) >= col("_known_from")))
        .distinct()
        .groupBy(*keys)
        .agg(
            F.min(time_col).alias("valid_from"),
            coalesce(F.min("_known_from"), open_end()).alias("valid_to"),
            count("*").alias("n_facts"),
        )
    )


def with_version_ids(
    versions: DataFrame, keys: Sequence[str], history: DataFrame
) -> DataFrame:
    """Assign ids above the history's maximum to new versions, which must be unique by key.

    Keys are hashed into buckets that are numbered in parallel, so the ids are nearly dense and
    deterministic across task retries.
    """
    max_id = history.agg(F.max("version_id")).first()[0] or 0
    bucket = pmod(xxhash64(*keys), lit(_NUM_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint") - 1
    )
    return versions.withColumn(
        "version_id", row_index * _NUM_ID_BUCKETS + bucket + max_id + 1
    )
