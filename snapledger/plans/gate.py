"""Data quality gate that quarantines bad extracts before they cause mass deletes."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    sort_array,
    transform,
)

from snapledger.contract import Contract
from snapledger.functions.columns import nested_literal
from snapledger.operators.accounting import summarize_keys_by_day
from snapledger.operators.calendar import DATE, Calendar
from snapledger.operators.validation import check_lines
from snapledger.session import run_concurrently
from snapledger.sources.files import publish_table, publish_text
from snapledger.sources.folders import Folder
from snapledger.sources.scratch import materialize
from snapledger.sources.small import collect_bounded

ACCEPTED = "accepted"
HELD_REJECTS = "held_rejects"
HELD_DELETES = "held_deletes"

_GATE_RESULTS_SCHEMA = (
    "array<struct<extract_date:date, baseline_date:date, n_lines:bigint, n_rejected:bigint, "
    "n_baseline:bigint, n_deleted:bigint, decision:string>>"
)


class _ExtractStats(NamedTuple):
    place: int
    day: date | None
    n_lines: int
    n_rejected: int
    n_keys: int


_NO_BASELINE = _ExtractStats(-1, None, 0, 0, 0)


@dataclass(frozen=True)
class QualityGate:
    """Thresholds for rejected lines and for keys deleted since the last accepted extract."""

    max_reject_percent: int = 10
    max_delete_percent: int = 20

    def run(
        self, lines_df: DataFrame, contract: Contract, output_dir: Folder
    ) -> DataFrame:
        """Evaluate the extracts in date order and return the decisions.

        Under `output_dir`, writes the snapshots of accepted extracts to `published`, the raw lines
        of the other extracts to `held`, and the returned table to `decisions`.
        """
        spark = lines_df.sparkSession
        daily_keys_df = materialize(
            summarize_keys_by_day(
                check_lines(lines_df, contract), contract, *contract.value_names
            )
        )
        snapshots_df = daily_keys_df.filter("n_valid > 0").select(
            DATE, *contract.keys, "kept.*"
        )
        extracts = _collect_extract_stats(daily_keys_df)
        results = self._verdicts(
            extracts, _count_presence_patterns(snapshots_df, contract, extracts)
        )
        is_accepted = col(DATE).isin(
            [r[DATE] for r in results if r["decision"] == ACCEPTED]
        )
        decisions_df = spark.tvf.inline(nested_literal(results, _GATE_RESULTS_SCHEMA))
        run_concurrently(
            spark,
            [
                lambda: publish_table(
                    snapshots_df.filter(is_accepted),
                    output_dir / "published",
                    by=[DATE],
                ),
                lambda: publish_text(
                    lines_df.filter(~is_accepted), output_dir / "held", by=[DATE]
                ),
            ],
        )
        return publish_table(decisions_df, output_dir / "decisions")

    def _decision(
        self, extract: _ExtractStats, baseline: _ExtractStats, n_deleted: int
    ) -> str:
        if extract.n_rejected * 100 > extract.n_lines * self.max_reject_percent:
            return HELD_REJECTS
        if n_deleted * 100 > baseline.n_keys * self.max_delete_percent:
            return HELD_DELETES
        return ACCEPTED

    def _verdicts(
        self, extracts: list[_ExtractStats], patterns_df: DataFrame
    ) -> list[dict]:
        """Evaluate extracts sequentially, since each baseline depends on earlier decisions."""
        results = []
        baseline = _NO_BASELINE
        delete_counts = None
        for extract in extracts:
            if delete_counts is None:
                delete_counts = self._count_deletes(
                    extracts[extract.place :], baseline, patterns_df
                )
            decision = self._decision(extract, baseline, delete_counts[extract.place])
            results.append(
                {
                    DATE: extract.day,
                    "baseline_date": baseline.day,
                    "n_lines": extract.n_lines,
                    "n_rejected": extract.n_rejected,
                    "n_baseline": baseline.n_keys,
                    "n_deleted": delete_counts[extract.place],
                    "decision": decision,
                }
            )
            if decision == ACCEPTED:
                baseline = extract
            elif decision == HELD_DELETES:
                delete_counts = None
        return results

    def _count_deletes(
        self,
        remaining: list[_ExtractStats],
        baseline: _ExtractStats,
        patterns_df: DataFrame,
    ) -> Counter[int]:
        """Count deletes by extract index, assuming no remaining extract exceeds the delete limit.

        This lets one Spark job cover all dates. Another is needed only after an extract is held
        for too many deletes.
        """
        indices_by_baseline: list[list[int]] = [
            [] for _ in range(remaining[-1].place + 1)
        ]
        for extract in remaining:
            if baseline is not _NO_BASELINE:
                indices_by_baseline[baseline.place].append(extract.place)
            if self._decision(extract, baseline, n_deleted=0) == ACCEPTED:
                baseline = extract
        comparison_lookup = nested_literal(indices_by_baseline, "array<array<int>>")
        expected_indices = flatten(
            transform("places", lambda index: comparison_lookup[index])
        )
        missing_df = patterns_df.withColumn(
            "place", explode(array_except(expected_indices, "places"))
        )
        return Counter(
            dict(collect_bounded(missing_df.groupBy("place").sum("count"), "extracts"))
        )


def _collect_extract_stats(daily_keys_df: DataFrame) -> list[_ExtractStats]:
    stats_df = daily_keys_df.groupBy(DATE).agg(
        F.sum(col("n_valid") + col("n_invalid")),
        F.sum("n_invalid"),
        count_if(col("n_valid") > 0),
    )
    sorted_rows = sorted(collect_bounded(stats_df, "extracts"))
    return [_ExtractStats(index, *row) for index, row in enumerate(sorted_rows)]


def _count_presence_patterns(
    snapshots_df: DataFrame, contract: Contract, extracts: list[_ExtractStats]
) -> DataFrame:
    """Count keys grouped by `places`, the indices of the extracts they appear in.

    Most keys share a small number of patterns.
    """
    extract_index = Calendar(tuple(extract.day for extract in extracts)).place()
    extract_indices = sort_array(collect_list(extract_index)).alias("places")
    return materialize(
        snapshots_df.groupBy(*contract.keys)
        .agg(extract_indices)
        .groupBy("places")
        .count()
    )
