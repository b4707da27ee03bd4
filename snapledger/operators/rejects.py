"""Count, sample and repair rejected lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    explode,
    lit,
    row_number,
    size,
    translate,
    when,
    xxhash64,
)

from snapledger.contract import FIELD_COUNT_REASON, Contract
from snapledger.functions.columns import with_codegen_barrier, with_pushdown_barrier
from snapledger.functions.fields import split_plain
from snapledger.operators.validation import (
    get_field_text,
    is_valid_row,
    build_reject_reasons,
    reasons_as_array,
    with_typed_columns,
)


def count_reject_reasons(
    checked_lines: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the line count, share of the group and first line id per group and reject reason."""
    reason_counts = checked_lines.groupBy(*group_columns, "reasons").agg(
        count("*").alias("n"), F.min("line_id").alias("line_id")
    )
    return (
        reason_counts.withColumn(
            "n_all", F.sum("n").over(Window.partitionBy(*group_columns))
        )
        .withColumn("reason", explode(reasons_as_array()))
        .groupBy(*group_columns, "reason")
        .agg(
            F.sum("n").alias("n_lines"),
            (F.sum("n") / F.max("n_all")).alias("share"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def build_reject_label(contract: Contract) -> Column:
    """Build a short reject label: `field_count`, or the failed column names joined by `_and_`."""
    failed_columns = [
        when(array_contains(reasons_as_array(), field.reason()), field.name)
        for field in contract.fields
    ]
    has_wrong_field_count = col("reasons") == FIELD_COUNT_REASON
    return when(has_wrong_field_count, "field_count").otherwise(
        concat_ws("_and_", *failed_columns)
    )


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample each stratum uniformly, adding its total row count as `stratum_size`.

    Rows are ranked by a hash of their id, so the sample does not depend on order or partitioning.
    Each task keeps only its top-ranked rows per stratum before the shuffle.
    """
    hash_window = Window.partitionBy(*strata).orderBy(
        xxhash64(lit(seed), id_col), id_col
    )
    sampled = df.withColumn("_draw", row_number().over(hash_window)).filter(
        col("_draw") <= sample_size
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_size"))
    return sampled.drop("_draw").join(stratum_sizes, list(strata))


def repair_rejected_lines(checked_lines: DataFrame, contract: Contract) -> DataFrame:
    """Repair and revalidate rejected lines, populating typed columns for those that now pass.

    Replaces semicolons with commas in lines that have no comma, strips padding and quotes from
    typed fields, and rounds excess decimal places. The raw `line` column is unchanged.
    """
    line = col("line")
    normalized_line = when(line.contains(","), line).otherwise(
        translate(line, ";", ",")
    )
    repaired_fields = array(
        *(field.type.mend(get_field_text(field)) for field in contract.fields)
    )
    fields = when(size("fields") == contract.width, repaired_fields).otherwise(
        col("fields")
    )
    revalidated = (
        checked_lines.filter(~is_valid_row())
        .withColumn("fields", with_pushdown_barrier(split_plain(normalized_line)))
        .withColumn("fields", with_pushdown_barrier(with_codegen_barrier(fields)))
        .withColumn("reasons", build_reject_reasons(contract, for_typing=True))
    )
    return with_typed_columns(revalidated, contract)
