"""Streaming validation and change data capture."""

from snapledger.queries.streams.replays import (
    stream_change_capture,
    stream_dedup_changes,
    stream_history,
    stream_price_orders,
    stream_reject_rates,
    stream_stale_keys,
    stream_upsert_current,
    stream_validate_files,
)

__all__ = [
    "stream_validate_files",
    "stream_reject_rates",
    "stream_change_capture",
    "stream_stale_keys",
    "stream_dedup_changes",
    "stream_upsert_current",
    "stream_history",
    "stream_price_orders",
]
