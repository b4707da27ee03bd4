"""Deduplicate rows by key.

Rows are selected with an aggregate, so partial aggregation reduces them before the shuffle and a
hot key costs no more than any other. When ordering by a single column, it must not contain nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, min_by, struct

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ascending `order_by`, with `aggregates` over all its rows."""
    return _one_per_key(df, keys, order_by, min_by, aggregates)


def first_values_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's first row, omitting the `order_by` columns so only one copy is shuffled."""
    values = struct(*(name for name in df.columns if name not in (*keys, *order_by)))
    deduplicated_df = df.groupBy(*keys).agg(
        min_by(values, struct(*order_by)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ascending `order_by`, with `aggregates` over all its rows."""
    return _one_per_key(df, keys, order_by, max_by, aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    selector: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if len(order_by) == 1 and value_columns:
        # Unlike structs, plain columns let Spark use hash aggregation when all are fixed-width.
        selected_values = [
            selector(col(name), order_by[0]).alias(name) for name in value_columns
        ]
        return df.groupBy(*keys).agg(*selected_values, *agg_exprs)
    selected_row = selector(struct(*value_columns), struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order nulls after all other values, including NaN."""
    return [expr for name in columns for expr in (isnull(name), col(name))]


def first_with_conflicts(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return each key's first row, row count (`n_lines`) and distinct value count (`n_variants`)."""
    variants_df = df.groupBy(*keys, *value_columns).agg(
        F.min(order_by).alias(order_by), count("*").alias("n_lines")
    )
    deduplicated_df = first_per_key(
        variants_df, keys, [order_by], n_lines=F.sum("n_lines"), n_variants=count("*")
    )
    return deduplicated_df.select(
        *keys, order_by, *value_columns, "n_lines", "n_variants"
    )
