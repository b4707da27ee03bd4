"""Maintenance jobs for stored history and current-state tables.

Each job ends with a single labeled commit to its table. Jobs are idempotent: an interrupted job
can be retried with the same arguments, and rerunning a finished job is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapledger.contract import Contract
from snapledger.functions.times import is_open, timestamp_literal
from snapledger.operators import change_records, history
from snapledger.operators.changelog import INSERT
from snapledger.operators.dedup import first_per_key
from snapledger.operators.skew import lookup
from snapledger.operators.validation import check_rows, is_valid_row
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from snapledger.sources.keyed_table import KeyedTable
from snapledger.sources.runs import format_run_name
from snapledger.sources.scratch import materialize


def merge_extract(
    table: KeyedTable,
    extract_df: DataFrame,
    contract: Contract,
    effective_time: datetime,
    quarantine: Folder,
    order_col: str = "row_id",
) -> None:
    """Merge a full, typed extract into a history table keyed by `version_id`.

    Only newly opened or closed versions are written. Deduplication keeps the first valid row per
    key, ordered by `order_col`.
    """
    label = f"extract-{format_run_name(effective_time)}"
    if table.has_applied(label):
        return
    checked_df = check_rows(extract_df, contract)
    history_df, keys = table.read(), contract.keys
    incoming_df = first_per_key(
        checked_df.filter(is_valid_row()).select(*contract.names, order_col),
        keys,
        [order_col],
    )
    current_df = materialize(history_df.filter(is_open()))
    new_versions_df = history.build_new_versions(
        current_df, incoming_df, contract, effective_time
    )
    opened_df, _ = run_concurrently(
        extract_df.sparkSession,
        [
            lambda: materialize(
                history.with_version_ids(new_versions_df, keys, history_df)
            ),
            lambda: publish_table(
                checked_df.filter(~is_valid_row()), quarantine / label
            ),
        ],
    )
    closed_df = history.close_superseded_versions(
        current_df, opened_df, keys, effective_time
    )
    table.merge(closed_df.unionByName(opened_df, allowMissingColumns=True), label)


def _filter_valid_records(
    changes: DataFrame, contract: Contract, quarantine: Folder
) -> DataFrame:
    publish_table(changes.filter(~change_records.is_usable(contract)), quarantine)
    return change_records.filter_usable_changes(changes, contract)


def upsert_changes(
    table: KeyedTable,
    changes: DataFrame,
    contract: Contract,
    quarantine: Folder,
    label: str,
) -> None:
    """Upsert change records into a table with one row per key, ignoring stale records.

    A deleted key keeps a tombstone row (op D), so an older record cannot reinsert it.
    """
    valid_df = _filter_valid_records(changes, contract, quarantine / label)
    table.merge(
        change_records.get_newer_records(table.read(), valid_df, contract), label
    )


def splice_changes(
    table: KeyedTable,
    changes: DataFrame,
    contract: Contract,
    quarantine: Folder,
    label: str,
) -> None:
    """Merge late-arriving changes into a history table keyed by `change_records.ORIGIN_COLUMNS`.

    Only the affected keys are sorted, and only the changed versions are written.
    """
    if table.has_applied(label):
        return
    valid_df = _filter_valid_records(changes, contract, quarantine / label)
    affected_keys_df = valid_df.select(*contract.keys).distinct()
    history_df = materialize(
        lookup(table.read(), affected_keys_df, contract.keys, "left_semi")
    )
    merged_df = materialize(
        change_records.merge_into_history(history_df, valid_df, contract)
    )
    obsolete_df = history_df.join(merged_df, table.keys, "left_anti")
    table.merge(merged_df.filter("mended").drop("mended"), label, removed=obsolete_df)


def repair(history_df: DataFrame, keys: Sequence[str], output_dir: Folder) -> DataFrame:
    """Repair validity intervals so that each key has a single timeline of versions.

    Writes the result to `repaired` and the discarded versions to `dropped`. Returns the repaired
    table, read back from storage.
    """
    repaired_df = publish_table(
        history.repair_intervals(history_df, keys), output_dir / "repaired"
    )
    publish_table(
        history_df.join(repaired_df, "version_id", "left_anti"), output_dir / "dropped"
    )
    return repaired_df


def roll_back(
    table: KeyedTable, cutoff: datetime, backup_dir: Folder, label: str
) -> DataFrame:
    """Roll back all changes after `cutoff`, saving the removed versions under `backup_dir`.

    Returns the remaining versions, with `reopened` flagging those whose end time this call reset.
    """
    restored_df, removed_df = history.roll_back_versions(table.read(), cutoff)
    publish_table(removed_df, backup_dir / label)
    table.replace(restored_df.drop("reopened"), label)
    return restored_df


def archive(
    table: KeyedTable,
    keys: Sequence[str],
    closed_before: datetime,
    archive_root: Folder,
) -> DataFrame:
    """Move old closed versions to an archive partitioned by `archive_month`.

    Exactly the versions found in the finished archive are removed from the table, so a failure
    between the two writes cannot lose or duplicate a version. Returns the archived versions, read
    back from storage.
    """
    label = f"archive-{format_run_name(closed_before)}"
    history_df = table.read()
    month = col("valid_to").cast("string").substr(1, len("yyyy-MM"))
    archivable_df = history.get_archivable_versions(
        history_df, keys, closed_before
    ).withColumn("archive_month", month)
    archived_df = publish_table(
        archivable_df, archive_root / label, by=["archive_month"]
    )
    is_before_cutoff = col("valid_to") < timestamp_literal(closed_before)
    retained_df = history_df.filter(is_before_cutoff).join(
        archived_df, "version_id", "left_anti"
    )
    table.replace(history_df.filter(~is_before_cutoff).unionByName(retained_df), label)
    return archived_df


def add_placeholders(
    table: KeyedTable,
    facts_df: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    label: str,
) -> DataFrame:
    """Insert and return placeholder versions for late-arriving dimension keys.

    Each key that facts reference before it has a version gets one with no attribute values.
    """
    history_df = table.read()
    placeholders_df = history.build_placeholder_versions(
        history_df, facts_df, keys, event_time_col
    )
    inserts_df = materialize(
        history.with_version_ids(placeholders_df, keys, history_df)
    )
    table.merge(inserts_df.drop("n_facts").withColumn("op", lit(INSERT)), label)
    return inserts_df
