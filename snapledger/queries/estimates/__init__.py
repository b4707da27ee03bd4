"""Approximate queries based on data sketches."""

from snapledger.queries.estimates.sketched import (
    approx_change_volume,
    approx_distinct_keys,
    approx_hot_keys,
    approx_price_quantiles,
    screen_new_keys,
)

__all__ = [
    "approx_distinct_keys",
    "approx_price_quantiles",
    "approx_change_volume",
    "approx_hot_keys",
    "screen_new_keys",
]
