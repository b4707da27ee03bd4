"""Learn plausible ranges for a positive value to flag outliers, such as a misplaced decimal."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
)

from snapledger.functions.numbers import grid_percentile, is_finite
from snapledger.operators.skew import lookup
from snapledger.operators.snapshots import Snapshots
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import materialize

_COVERAGE = 0.98
_SAFETY_MARGIN = 2.0
# A range spans centre / factor to centre * factor. Below the minimum factor, normal changes would
# be flagged; above the maximum, a 20x error could go undetected.
_LEAST_FACTOR, _GREATEST_FACTOR = 1.5, 4.0


@dataclass(frozen=True)
class PlausibleRanges:
    """A persisted model of ranges around each key's median, with group, then global, fallbacks."""

    folder: Folder
    keys: Sequence[str]
    group: str
    measure: str

    def fit(self, history: Snapshots) -> PlausibleRanges:
        """Learn centres and spreads from past snapshots, unless `folder` already holds a model."""
        self.folder.write_once(lambda _: self._learn(history))
        return self

    def _learn(self, history: Snapshots) -> None:
        value = col(self.measure)
        log_value = log(value)
        grouped = history.rows.filter(is_finite(value) & (value > 0)).groupBy(
            *self.keys
        )
        key_stats = publish_table(
            grouped.agg(
                F.median(log_value).alias("centre"),
                max_by(log_value, history.calendar.column).alias("latest"),
                max_by(self.group, history.calendar.column).alias(self.group),
            ),
            self.folder / "by_key",
        )
        key_half_width = _range_half_width(
            grid_percentile(F.abs(col("latest") - col("centre")), _COVERAGE)
        )
        group_stats = key_stats.groupBy(self.group).agg(
            _aggregate_centre_range().alias("of_group")
        )
        global_stats = key_stats.agg(
            _aggregate_centre_range().alias("of_all"), key_half_width.alias("key_reach")
        )
        run_concurrently(
            self.folder.spark,
            [
                lambda: publish_table(group_stats, self.folder / "by_group"),
                lambda: publish_table(global_stats, self.folder / "overall"),
            ],
        )

    def assess(self, snapshot: DataFrame) -> DataFrame:
        """Add `low`, `high` and `suspect`. No rows are flagged without usable training data."""
        global_range, key_half_width = self._read("overall").first()
        key_stats = self._read("by_key").select(*self.keys, "centre")
        joined = materialize(snapshot.join(key_stats, list(self.keys), "left"))
        centre = coalesce("centre", "of_group.centre", lit(global_range.centre))
        half_width = when(col("centre").isNotNull(), key_half_width).otherwise(
            coalesce("of_group.reach", lit(global_range.reach))
        )
        return (
            lookup(joined, self._read("by_group"), [self.group])
            .select(
                *snapshot.columns,
                coalesce(exp(centre - half_width), lit(-math.inf)).alias("low"),
                coalesce(exp(centre + half_width), lit(math.inf)).alias("high"),
            )
            .withColumn("suspect", ~col(self.measure).between(col("low"), col("high")))
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / table_name).path)


def _range_half_width(typical_deviation: Column) -> Column:
    min_half_width = lit(math.log(_LEAST_FACTOR))
    max_half_width = lit(math.log(_GREATEST_FACTOR))
    return least(
        greatest(typical_deviation * _SAFETY_MARGIN, min_half_width), max_half_width
    )


def _aggregate_centre_range() -> Column:
    quantiles = (1 - _COVERAGE, 0.5, _COVERAGE)
    low, median, high = (
        grid_percentile(col("centre"), quantile) for quantile in quantiles
    )
    return struct(
        median.alias("centre"), _range_half_width((high - low) / 2).alias("reach")
    )
