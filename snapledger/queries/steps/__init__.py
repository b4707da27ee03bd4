"""Individual steps of the daily load, for running or benchmarking in isolation."""

from snapledger.queries.steps.capture import (
    scd2_changelog,
    scd2_deletes,
    scd2_initial_load,
    scd2_inserts,
    scd2_job,
    scd2_updates,
    snapshot_full_outer_join,
)
from snapledger.queries.steps.columns import (
    cast_to_contract,
    dq_boolean,
    dq_column_count,
    dq_contract,
    dq_date,
    dq_decimal,
    dq_double,
    dq_error_messages,
    dq_float,
    dq_int,
    dq_long,
    dq_split,
    dq_timestamp,
    key_composite,
    key_single,
    split_fields,
    strip_audit_columns,
)
from snapledger.queries.steps.files import (
    scan_csv_lines,
    scan_existing_snapshot,
    scan_latest_snapshot,
    scan_parquet,
    scan_staged_records,
    sink_rejects,
    sink_result_csv,
    sink_result_parquet,
    sink_staging_csv,
    sink_staging_parquet,
)

__all__ = [
    "snapshot_full_outer_join",
    "scd2_initial_load",
    "scd2_inserts",
    "scd2_updates",
    "scd2_deletes",
    "scd2_changelog",
    "scd2_job",
    "split_fields",
    "cast_to_contract",
    "strip_audit_columns",
    "key_single",
    "key_composite",
    "dq_column_count",
    "dq_int",
    "dq_long",
    "dq_decimal",
    "dq_float",
    "dq_double",
    "dq_boolean",
    "dq_date",
    "dq_timestamp",
    "dq_error_messages",
    "dq_split",
    "dq_contract",
    "scan_csv_lines",
    "scan_parquet",
    "scan_staged_records",
    "scan_existing_snapshot",
    "scan_latest_snapshot",
    "sink_staging_csv",
    "sink_staging_parquet",
    "sink_rejects",
    "sink_result_csv",
    "sink_result_parquet",
]
