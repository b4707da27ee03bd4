"""The ordered sequence of extracts, used to find the previous and next extract."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from snapledger.functions.columns import nested_literal
from snapledger.sources.small import collect_bounded

DATE = "extract_date"


@dataclass(frozen=True)
class Calendar:
    """A column's distinct dates or run names in ascending order. Days without data are skipped."""

    dates: tuple[Any, ...]
    column: str = DATE
    data_type: str = "date"

    @classmethod
    def of(cls, df: DataFrame, column: str = DATE) -> Calendar:
        distinct_df = df.select(column).distinct()
        dates = sorted(
            row[0] for row in collect_bounded(distinct_df, f"values of {column}")
        )
        return cls(tuple(dates), column, distinct_df.schema[0].dataType.simpleString())

    def __len__(self) -> int:
        return len(self.dates)

    def as_array(self) -> Column:
        return nested_literal(self.dates, f"array<{self.data_type}>")

    def place(self) -> Column:
        """Return the zero-based index of the row's date in the calendar."""
        return (array_position(self.as_array(), col(self.column)) - 1).cast("int")

    def date_at(self, index: Column) -> Column:
        """Return the date at `index`, or null if it is out of range."""
        return get(self.as_array(), index)

    def is_among(self, date_slice: slice) -> Column:
        """Check whether the row's date is in a calendar slice. Supports predicate pushdown."""
        dates = self.dates[date_slice]
        return col(self.column).between(dates[0], dates[-1]) if dates else lit(False)

    def is_earliest(self) -> Column:
        return self.is_among(slice(1))

    def is_latest(self) -> Column:
        return self.is_among(slice(-1, None))

    def is_before_latest(self) -> Column:
        return self.is_among(slice(-1))
