"""Data quality reports on rejects, deliveries and feeds."""

from snapledger.queries.quality.controls import (
    delivery_calendar,
    explain_deletes,
    gated_daily_loads,
    layout_drift,
    price_drift,
    reconcile_run_counts,
    resent_files,
    snapshot_fingerprints,
)
from snapledger.queries.quality.profiles import (
    candidate_keys,
    infer_feed_types,
    key_collisions,
    profile_feed_columns,
)
from snapledger.queries.quality.rejects import (
    recurring_rejects,
    reject_counts,
    reject_value_shapes,
    repair_rejects,
    sample_rejects,
)

__all__ = [
    "reconcile_run_counts",
    "gated_daily_loads",
    "explain_deletes",
    "resent_files",
    "delivery_calendar",
    "layout_drift",
    "price_drift",
    "snapshot_fingerprints",
    "profile_feed_columns",
    "infer_feed_types",
    "candidate_keys",
    "key_collisions",
    "reject_counts",
    "repair_rejects",
    "recurring_rejects",
    "reject_value_shapes",
    "sample_rejects",
]
