"""Predefined jobs and reports over the product tables, each a function of (spark, data_dir).

Most have an accompanying `<name>.sql` file with a DuckDB reference implementation, written for
clarity rather than scale. It documents the query and provides the expected result for the tests.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from snapledger.queries import (
    changes,
    checks,
    estimates,
    history,
    learned,
    loads,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    loads,
    steps,
    checks,
    quality,
    changes,
    history,
    streams,
    estimates,
    learned,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: getattr(package, name)
        for package in QUERY_PACKAGES
        for name in package.__all__
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL statement, or None if it has no single correct result."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package or __name__) / f"{query.__name__}.sql"
    return with_shared_sql(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_sql(sql: str) -> str:
    """Prepend the `shared_sql` views listed in the statement's `-- uses:` line as CTEs."""
    views: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> None:
        for name in " ".join(
            re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        ).split():
            view_sql = (files(__name__) / "shared_sql" / f"{name}.sql").read_text()
            resolve_dependencies(view_sql)
            views.setdefault(name, view_sql)

    resolve_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if views else sql
