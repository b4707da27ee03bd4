"""Helpers for reading runtime metrics from a query's physical plan."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _steps(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _steps(plan.plan())
    for index in range(plan.children().size()):
        yield from _steps(plan.children().apply(index))


def measure_shuffle_rows(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""
    df.collect()
    nodes = _steps(df._jdf.queryExecution().executedPlan())
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]
