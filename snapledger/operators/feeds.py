"""Validate lines from multiple feeds, each against its own declared contract.

The contracts are embedded in the plan as a single literal, and checks are dispatched by declared
type. The table is scanned once, without a shuffle, and the plan does not grow with the feed count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)

from snapledger.contract import FIELD_COUNT_REASON, REASON_SEPARATOR, Contract, Field
from snapledger.field_types import FieldType
from snapledger.functions.columns import (
    with_codegen_barrier,
    nested_literal,
    with_pushdown_barrier,
)
from snapledger.operators.validation import with_fields
from snapledger.sources.small import collect_bounded

_COLUMN_METADATA_SCHEMA = (
    "struct<position:int, col_name:string, col_type:string, reason:string>"
)

FieldFilter = Callable[[Field], bool]


def every_field(field: Field) -> bool:
    return True


def key_field(field: Field) -> bool:
    return field.is_key


def value_field(field: Field) -> bool:
    return not field.is_key


def checked_field(field: Field) -> bool:
    return not field.type.is_text


def _get_field_metadata(field: Field) -> dict[str, int | str]:
    return {
        "position": field.position,
        "col_name": field.name,
        "col_type": field.declared,
        "reason": field.reason(),
    }


@dataclass(frozen=True)
class FeedCatalog:
    """Contracts by feed name, for tables with the columns `feed` and `line`."""

    contracts: Mapping[str, Contract]

    @classmethod
    def from_table(cls, columns: DataFrame) -> FeedCatalog:
        """Read contracts from rows of (column_no, feed, col_name, col_type, is_key)."""
        column_defs = collect_bounded(columns, "declared feed columns")
        column_defs.sort(key=attrgetter("feed", "column_no"))
        contracts = {}
        for feed, group in groupby(column_defs, attrgetter("feed")):
            rows = list(group)
            keys = [row.col_name for row in rows if row.is_key]
            contracts[feed] = Contract.of(
                {row.col_name: row.col_type for row in rows}, keys
            )
        return cls(contracts)

    def with_keys(self) -> FeedCatalog:
        """Return a catalog of only the feeds that declare a key."""
        return FeedCatalog({feed: c for feed, c in self.contracts.items() if c.keys})

    def is_declared(self) -> Column:
        return col("feed").isin(list(self.contracts))

    def layout(self, field_filter: FieldFilter = every_field) -> Column:
        """Return an array of (position, col_name, col_type, reason) for a row's selected fields."""
        layouts = {
            feed: [
                _get_field_metadata(field)
                for field in contract.fields
                if field_filter(field)
            ]
            for feed, contract in self.contracts.items()
        }
        return nested_literal(
            layouts, f"map<string, array<{_COLUMN_METADATA_SCHEMA}>>"
        )[col("feed")]

    def by_type(
        self,
        col_type: Column,
        build_expr: Callable[[FieldType], Column],
        field_filter: FieldFilter,
    ) -> Column:
        """Apply `build_expr` to the type named by `col_type`; null if no selected field has it."""
        types = {
            field.declared: field.type
            for contract in self.contracts.values()
            for field in contract.fields
            if field_filter(field)
        }
        case_expr = when(lit(False), None)
        for type_name, field_type in types.items():
            case_expr = case_expr.when(col_type == type_name, build_expr(field_type))
        return with_codegen_barrier(case_expr)

    def passes(
        self, col_type: Column, text: Column, field_filter: FieldFilter = checked_field
    ) -> Column:
        """Check whether `text` is valid for `col_type`. Types no selected field has always pass."""
        is_valid = self.by_type(
            col_type, lambda field_type: field_type.accepts(text), field_filter
        )
        return coalesce(is_valid, lit(True))

    def check(self, lines: DataFrame) -> DataFrame:
        """Validate declared feeds, adding `fields`, `errors` (an array) and `reasons` (as text)."""
        failed_columns = F.filter(
            self.layout(checked_field),
            lambda column: ~self.passes(
                column["col_type"], get("fields", column["position"])
            ),
        )
        errors = when(self._has_all_fields(), failed_columns["reason"]).otherwise(
            array(lit(FIELD_COUNT_REASON))
        )
        reasons = when(size("errors") > 0, array_join("errors", REASON_SEPARATOR))
        split_lines = with_fields(lines.filter(self.is_declared()))
        return split_lines.withColumn(
            "errors", with_pushdown_barrier(errors)
        ).withColumn("reasons", reasons)

    def valid_lines(self, lines: DataFrame) -> DataFrame:
        """Return the lines that pass validation, with their `fields`."""
        return self.check(lines).filter(size("errors") == 0).drop("errors", "reasons")

    def cells(
        self, lines: DataFrame, field_filter: FieldFilter = every_field
    ) -> DataFrame:
        """Unpivot the selected fields of complete lines into `col_name`, `col_type` and `field`."""
        complete_lines = with_fields(lines.filter(self.is_declared())).filter(
            self._has_all_fields()
        )
        return complete_lines.select("*", inline(self.layout(field_filter))).select(
            *lines.columns,
            "col_name",
            "col_type",
            get("fields", "position").alias("field"),
        )

    def key(self) -> Column:
        """Extract the key values from `fields`, in column order."""
        return transform(
            self.layout(key_field)["position"], lambda pos: get("fields", pos)
        )

    def key_text(self) -> Column:
        """Join the key values with commas. Fields contain no commas, so keys cannot collide."""
        return array_join(self.key(), ",")

    def _has_all_fields(self) -> Column:
        return size("fields") == size(self.layout())
