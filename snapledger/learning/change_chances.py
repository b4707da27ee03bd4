"""Estimate the probability that each key's value changes in the next snapshot.

Uses a beta-binomial model fitted by the method of moments. Each key's change rate is shrunk towards
its group's rate, and each group's towards the global rate. Per-key shrinkage is estimated from how
similar the keys within a group are.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, max_by

from snapledger.operators.skew import lookup
from snapledger.operators.snapshots import Snapshots
from snapledger.sources.scratch import materialize

# Weight of the global rate in each group's estimate, in pseudo-observations.
_GROUP_PRIOR_WEIGHT = 20
_CORRELATION_LIMITS = (0.001, 0.999)


def estimate_change_probabilities(
    history: Snapshots, group: str, measure: str
) -> DataFrame:
    """Return `measure` and its change probability (`chance`) per key in the latest snapshot."""
    date_col = history.calendar.column
    is_trial = col("_missed_before") == 0
    key_stats = materialize(
        replace(history, values=[measure])
        .appearances()
        .groupBy(*history.keys)
        .agg(
            count_if(is_trial).alias("trials"),
            count_if(is_trial & col("_differs")).alias("changes"),
            max_by(group, date_col).alias(group),
            max_by(measure, date_col).alias(measure),
            bool_or(history.calendar.is_latest()).alias("listed"),
        )
    )
    group_stats = materialize(_group_rates(key_stats, group))
    weight = _estimate_prior_weight(group_stats)
    probability = (col("changes") + weight * col("rate")) / (col("trials") + weight)
    keys_with_rates = lookup(
        key_stats.filter("listed"), group_stats.select(group, "rate"), [group]
    )
    return keys_with_rates.select(*history.keys, measure, probability.alias("chance"))


def _group_rates(key_stats: DataFrame, group: str) -> DataFrame:
    trials = col("trials")
    changes = col("changes")
    global_rate = key_stats.agg((F.sum(changes) + 0.5) / (F.sum(trials) + 1)).scalar()
    rate = (col("changes") + _GROUP_PRIOR_WEIGHT * global_rate) / (
        trials + _GROUP_PRIOR_WEIGHT
    )
    return (
        key_stats.groupBy(group)
        .agg(
            F.sum(trials).alias("trials"),
            F.sum(changes).alias("changes"),
            F.sum(trials * (trials - 1)).alias("trial_pairs"),
            F.sum(changes * (changes - 1)).alias("change_pairs"),
        )
        .withColumn("rate", rate)
    )


def _estimate_prior_weight(group_stats: DataFrame) -> float:
    """Estimate the weight of the group rate in each key's estimate, in pseudo-observations."""
    rate, pairs = col("rate"), col("trial_pairs")
    moments = (col("change_pairs") - pairs * rate * rate, pairs * rate * (1 - rate))
    # Sum as decimals, because floating-point sums depend on row order.
    cov, var = group_stats.agg(
        *(F.sum(m.cast("decimal(28,6)")) for m in moments)
    ).first()
    min_corr, max_corr = _CORRELATION_LIMITS
    correlation = min(max(float(cov / var), min_corr), max_corr) if var else min_corr
    return 1 / correlation - 1
