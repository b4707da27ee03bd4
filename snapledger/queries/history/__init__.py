"""Maintenance jobs and queries for the stored SCD Type 2 history."""

from snapledger.queries.history.upkeep import (
    add_missing_products,
    archive_closed_versions,
    compact_history,
    merge_extract_into_history,
    repair_history,
    rollback_history,
    splice_late_changes,
    upsert_current_table,
)
from snapledger.queries.history.views import (
    audit_history,
    current_products,
    daily_catalog_totals,
    history_diff,
    price_orders_as_of,
    products_as_of,
    reprice_after_corrections,
    revenue_as_was_as_is,
    time_weighted_prices,
)

__all__ = [
    "merge_extract_into_history",
    "upsert_current_table",
    "splice_late_changes",
    "repair_history",
    "compact_history",
    "rollback_history",
    "archive_closed_versions",
    "add_missing_products",
    "current_products",
    "products_as_of",
    "history_diff",
    "audit_history",
    "daily_catalog_totals",
    "time_weighted_prices",
    "price_orders_as_of",
    "revenue_as_was_as_is",
    "reprice_after_corrections",
]
