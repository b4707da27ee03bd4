"""General helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    exists,
    explode,
    from_json,
    lit,
    md5,
    when,
    xxhash64,
)

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a large expression per SparkContext, as building it takes hundreds of JVM calls."""

    @lru_cache(maxsize=256)
    def build_cached(_: SparkContext, *args: object, **kwargs: object) -> T:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> T:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def require_column_absent(df: DataFrame, name: str) -> None:
    """Raise `ValueError` if the DataFrame already has a column that is about to be added."""
    if name in map(str.lower, df.columns):
        raise ValueError(
            f"{name!r} cannot name a column here, because the result has its own"
        )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type, passed to Spark in one call regardless of size."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters do not recompute it.

    Catalyst inlines a projected expression into every predicate that it pushes down. It does not
    push predicates through a generator, so the value is computed once per row.
    """
    return explode(array(value))


def with_codegen_barrier(value: Column) -> Column:
    """Exclude a large expression from whole-stage code generation without changing its value.

    Whole-stage codegen puts a projection into one Java method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A lambda excludes only this projection, which Spark then splits into
    many small methods. This is several times faster for a wide contract.
    """
    return when(exists(array(lit(True)), lambda x: x), value)


def multiset_digest(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent checksum of 32 hex digits.

    Two independent 64-bit row hashes are summed, so duplicates affect the result and Spark can
    partially aggregate before the shuffle.
    """
    sums = [
        F.sum(xxhash64(lit(seed), *columns).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return md5(concat_ws(":", count("*"), *sums))
