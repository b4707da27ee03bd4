"""Validation, type casting and deduplication of full extracts."""

from snapledger.queries.checks.extracts import (
    dedup_by_key,
    dedup_composite_key,
    pair_snapshots,
    rows_to_json,
    sample_any,
    validate_extracts,
    validate_parquet_extracts,
    validate_quoted_extracts,
)
from snapledger.queries.checks.feeds import (
    cast_feed_records,
    check_boolean_fields,
    check_date_fields,
    check_integer_fields,
    check_numeric_fields,
    validate_feeds,
)

__all__ = [
    "validate_extracts",
    "validate_parquet_extracts",
    "validate_quoted_extracts",
    "rows_to_json",
    "dedup_by_key",
    "dedup_composite_key",
    "pair_snapshots",
    "sample_any",
    "validate_feeds",
    "cast_feed_records",
    "check_integer_fields",
    "check_numeric_fields",
    "check_boolean_fields",
    "check_date_fields",
]
