"""Apply CDC inserts, updates and deletes that may be late, duplicated or out of order.

A record has a `change_id`, key and value columns, an `op` and an `effective_at` time. Records
with the same id are duplicates. The result depends only on their content, not on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from snapledger.contract import Contract
from snapledger.functions.columns import all_of, is_true
from snapledger.functions.times import open_end
from snapledger.operators.changelog import OPS
from snapledger.operators.dedup import last_per_key
from snapledger.operators.history import (
    recompute_valid_to,
    get_current_versions,
    is_deleted,
)
from snapledger.operators.timeline import Timeline, lead_value, preceding_max

# Sort order for a key's records; the later record takes precedence.
CHANGE_ORDER = ("effective_at", "change_id")
# Columns that identify a version when stored versions and change records share a table.
ORIGIN_COLUMNS = ("origin", "origin_id")


def is_usable(contract: Contract) -> Column:
    """Check that a record has non-null keys and `effective_at`, and a valid `op`. Never null."""
    contract.require_free_names()
    has_required_fields = all_of(
        col(name).isNotNull() for name in (*contract.keys, "effective_at")
    )
    return has_required_fields & is_true(col("op").isin(*OPS))


def filter_usable_changes(changes_df: DataFrame, contract: Contract) -> DataFrame:
    """Return the usable records with only the columns needed to apply them."""
    return changes_df.filter(is_usable(contract)).select(
        *contract.names, "op", *CHANGE_ORDER
    )


def get_current_state(history_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each key's current version as a change record with a null id, including deletes."""
    return get_current_versions(history_df, contract.keys).select(
        *contract.names,
        "op",
        col("valid_from").alias("effective_at"),
        lit(None).cast("bigint").alias("change_id"),
    )


def get_newer_records(
    state_df: DataFrame, records: DataFrame, contract: Contract
) -> DataFrame:
    """Return each key's latest record if the key is new or the record supersedes its state row."""
    keys = list(contract.keys)
    sort_key = struct(*CHANGE_ORDER)
    existing_df = state_df.select(*keys, sort_key.alias("_held"))
    latest_df = last_per_key(records, keys, CHANGE_ORDER)
    return (
        latest_df.join(existing_df, keys, "left")
        .filter(~is_true(col("_held") >= sort_key))
        .drop("_held")
    )


def with_origin(history_df: DataFrame) -> DataFrame:
    """Replace `version_id` in a stored history with `ORIGIN_COLUMNS`."""
    renamed_df = history_df.withColumnRenamed("version_id", "origin_id")
    return renamed_df.select(lit("stored").alias("origin"), "*")


def merge_into_history(
    history_df: DataFrame, records: DataFrame, contract: Contract
) -> DataFrame:
    """Merge change records into each key's version history; `mended` flags new or changed rows.

    Ties on `valid_from` go to a change record over a stored version, then to the higher id.
    """
    renamed_df = records.withColumnsRenamed(
        {"effective_at": "valid_from", "change_id": "origin_id"}
    )
    incoming_df = renamed_df.withColumn("origin", lit("change"))
    candidates_df = history_df.unionByName(incoming_df, allowMissingColumns=True)
    # An already merged record has a `valid_to`, so it takes precedence over a redelivered copy.
    precedence = [col("origin") == "change", "origin_id", "valid_to"]
    deduplicated_df = last_per_key(
        candidates_df, [*contract.keys, "valid_from"], precedence
    )
    return recompute_valid_to(deduplicated_df, contract.keys, skewed_like=candidates_df)


def with_version_ends(records: DataFrame, contract: Contract) -> DataFrame:
    """Keep the last record per key and effective time, and add its version's `valid_to`.

    A record with the same content as the previous one starts no version and gets a null `valid_to`.
    """
    deduplicated_df = last_per_key(
        records, [*contract.keys, "effective_at"], ["change_id"]
    )
    age = (open_end() - col("effective_at")).cast("decimal(20,6)")
    content = struct(
        when(~is_deleted(), struct(*contract.value_names)).alias("listed_as")
    )
    starts_version = ~content.eqNullSafe(col("_older_content"))
    # In newest-first order the next version starts in a preceding row, so both steps share one sort.
    newest_first = Timeline.of(
        deduplicated_df.withColumn("_age", age), contract.keys, ["_age"], records
    )
    windowed_df = (
        newest_first.add(_older_content=lead_value(content))
        .add(
            _successor=preceding_max(
                when(starts_version, struct("_age", "effective_at"))
            )
        )
        .rows
    )
    valid_to = when(starts_version, coalesce("_successor.effective_at", open_end()))
    return windowed_df.select(*records.columns, valid_to.alias("valid_to"))
