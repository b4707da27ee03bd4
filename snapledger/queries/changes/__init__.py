"""Change detection between extracts, and history tables built from the changes."""

from snapledger.queries.changes.differences import (
    build_history,
    changed_columns,
    changed_rows_only,
    deletes_with_grace,
    history_from_runs,
    key_lifecycle,
    late_file_corrections,
    near_match_rekeys,
    rekey_chains,
    reverted_changes,
    top_price_moves,
)

__all__ = [
    "changed_rows_only",
    "build_history",
    "history_from_runs",
    "changed_columns",
    "deletes_with_grace",
    "late_file_corrections",
    "key_lifecycle",
    "reverted_changes",
    "top_price_moves",
    "rekey_chains",
    "near_match_rekeys",
]
