"""Data quality checks based on trained models."""

from snapledger.queries.learned.models import (
    cluster_reject_causes,
    learn_price_bounds,
    predict_price_changes,
    rank_reject_causes,
    suggest_prod_codes,
)

__all__ = [
    "learn_price_bounds",
    "predict_price_changes",
    "suggest_prod_codes",
    "cluster_reject_causes",
    "rank_reject_causes",
]
