"""Per-group data drift detection between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lag, lit, struct

from snapledger.functions.columns import is_true, multiset_digest
from snapledger.operators.snapshots import Snapshots
from snapledger.operators.timeline import Timeline, key_total, running_sum
from snapledger.sources.scratch import materialize


def distribution_drift(
    snapshots: Snapshots, group_column: str, measure_column: str
) -> DataFrame:
    """Compute each group's exact Kolmogorov-Smirnov `distance` from the previous snapshot."""
    calendar = snapshots.calendar
    date_column = calendar.column

    def tag_side(comparison_date: Column, is_old: bool) -> Column:
        return struct(comparison_date.alias(date_column), lit(is_old).alias("is_old"))

    sides = array(
        tag_side(col(date_column), False),
        tag_side(calendar.date_at(calendar.place() + 1), True),
    )
    histogram_df = materialize(
        snapshots.rows.select(group_column, measure_column, inline(sides))
        .filter(calendar.is_among(slice(1, None)))
        .groupBy(date_column, group_column, measure_column)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    old_count, new_count = col("old"), col("new")
    cumulative = Timeline.of(
        histogram_df, [date_column, group_column], [measure_column]
    ).add(
        old_below=running_sum(old_count),
        new_below=running_sum(new_count),
        n_old=key_total(old_count),
        n_new=key_total(new_count),
    )
    cdf_diff = F.abs(col("old_below") / col("n_old") - col("new_below") / col("n_new"))
    return (
        cumulative.rows.filter("n_old > 0 AND n_new > 0")
        .groupBy(date_column, group_column, "n_old", "n_new")
        .agg(F.max(cdf_diff).alias("distance"))
    )


def compute_group_fingerprints(snapshots: Snapshots, group_column: str) -> DataFrame:
    """Compute a digest per group and snapshot, and flag those unchanged from the previous one."""
    calendar = snapshots.calendar
    group_window = Window.partitionBy(group_column).orderBy(calendar.column)
    in_previous_snapshot = (
        lag(calendar.place()).over(group_window) == calendar.place() - 1
    )
    fingerprint_matches = lag("fingerprint").over(group_window) == col("fingerprint")
    return (
        snapshots.rows.groupBy(calendar.column, group_column)
        .agg(
            count("*").alias("n_rows"),
            multiset_digest(*snapshots.keys, *snapshots.values).alias("fingerprint"),
        )
        .withColumn("unchanged", is_true(in_previous_snapshot & fingerprint_matches))
    )
