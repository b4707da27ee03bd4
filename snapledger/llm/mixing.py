"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document gets a sampling hash. A source is repeated for as many full epochs as fit in its
target, plus a partial epoch of documents whose hash is below a threshold. The threshold comes from
a histogram of tokens by source and hash bucket; only the bucket where the target is reached is
refined. Documents are neither sorted nor shuffled, so sources can be arbitrarily large.

Thresholds for multiple budgets come from the same histograms and are nested: a smaller mix is a
subset of every larger one.

Null is treated as a regular source. A source with no weight or no tokens contributes no rows. Rows
with the same id and text, null or not, get the same hash and the same number of copies. A null or
empty text has size 0, long texts are never truncated, and a document exactly half within the target
is included. Empty input gives empty output. Other columns are kept, except an existing `epoch`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from snapledger.llm.batches import unique_column_name
from snapledger.llm.joins import broadcast_or_salted_join, group_key
from snapledger.llm.words import WORD_PATTERN
from snapledger.sources.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count() -> Column:
    """Count the words in `text`, separated by ASCII whitespace. Null counts as 0."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def sampling_hash(seed: int = 0) -> Column:
    """Return a seeded hash that orders documents pseudorandomly within their source."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS)


def build_inventory(
    docs: DataFrame, token_count: Column, doc_hash: Column
) -> DataFrame:
    """Materialize the columns needed for planning: `doc_id`, `source`, `size` and `draw`."""
    size = coalesce(token_count.cast("long"), lit(0)).alias("size")
    source = col("source").cast("string")
    return materialize(docs.select("doc_id", source, size, doc_hash.alias("draw")))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in weights])[source_index % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    inventory: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Compute `source_size`, `target`, `epochs` and `threshold` for each `source` and `budget`.

    Documents are never split, so a source can miss its target by up to half the size of the
    document at the threshold (including its duplicate rows).

    Args:
        inventory: the result of `build_inventory`.
        weights: `source` and `weight`. Weights are summed per source; null or negative weights
            count as 0.
        budgets: the sizes of the mixes, as multiples of the total corpus size.
        max_epochs: the maximum number of copies of a document. Any shortfall from a capped source
            is redistributed to the other sources by weight.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs a budget, none of them negative, and at least one epoch"
        )
    shift = _HASH_BITS - _BUCKET_BITS
    inventory = inventory.withColumn("key", group_key("source"))
    histogram = materialize(_build_histogram(inventory, shift, "key", "source"))
    source_sizes = histogram.groupBy("key", "source").agg(
        F.sum("tokens").alias("source_size")
    )
    targets = materialize(_allocate_budgets(source_sizes, weights, budgets, max_epochs))
    boundaries = _find_boundary_buckets(
        histogram.join(targets.select("key", "budget", "wanted"), "key")
    )
    while not boundaries.filter("lowest < highest").isEmpty():
        shift -= _BUCKET_BITS
        boundary_docs = broadcast_or_salted_join(
            inventory, boundaries, col("key"), "inner"
        ).filter("draw BETWEEN lowest AND highest")
        boundaries = _find_boundary_buckets(
            _build_histogram(boundary_docs, shift, "key", "budget", "wanted")
        )
    threshold = col("lowest") + (2 * col("wanted") >= col("tokens")).cast("long")
    plan = targets.drop("wanted").join(boundaries, ["key", "budget"], "left")
    plan = plan.withColumn("threshold", coalesce(threshold, lit(0)))
    return plan.select(
        "source", "budget", "source_size", "target", "epochs", "threshold"
    )


def assign_copies(
    df: DataFrame, plan: DataFrame, doc_hash: Column, budget: float = 1.0
) -> DataFrame:
    """Add each row's `source_size`, `target` and number of `copies` in the mix."""
    quota_col = unique_column_name(df, "quota")
    quota_struct = struct("source_size", "target", "epochs", "threshold").alias(
        quota_col
    )
    budget_plan = plan.filter(col("budget") == budget)
    quotas = materialize(
        budget_plan.select(group_key("source").alias("key"), quota_struct)
    )
    quota = col(quota_col)
    copies = coalesce(
        quota["epochs"] + (doc_hash < quota["threshold"]).cast("int"), lit(0)
    )
    output_cols = {
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": copies,
    }
    return (
        broadcast_or_salted_join(df, quotas, group_key("source"))
        .withColumns(output_cols)
        .drop(quota_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row per document copy, numbered from 1 in `epoch`.

    `token_count` defaults to the word count. See `plan_mix` for the other arguments.
    """
    doc_hash = sampling_hash(seed)
    inventory = build_inventory(
        docs, word_count() if token_count is None else token_count, doc_hash
    )
    plan = plan_mix(inventory, weights, [budget], max_epochs)
    packed = docs.drop("epoch").select(
        struct("*").alias("doc"), "source", doc_hash.alias("draw")
    )
    sampled = assign_copies(packed, plan, col("draw"), budget).filter("copies > 0")
    return sampled.select("doc.*", explode(sequence(lit(1), "copies")).alias("epoch"))


def _build_histogram(inventory: DataFrame, shift: int, *group_cols: str) -> DataFrame:
    return inventory.groupBy(
        *group_cols, shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Find the bucket where cumulative tokens exceed `wanted`, and the tokens needed from it."""
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    remaining = histogram.withColumn(
        "wanted", col("wanted") - (cumulative_tokens - col("tokens"))
    )
    boundaries = remaining.filter("wanted >= 0 AND wanted < tokens")
    return materialize(
        boundaries.select("key", "budget", "wanted", "tokens", "lowest", "highest")
    )


def _allocate_budgets(
    source_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int,
) -> DataFrame:
    """Allocate each budget across sources by non-iterative water-filling.

    Sources saturate in order of capacity per unit weight. Each source gives a candidate level
    (tokens per unit weight) that assumes all earlier sources are saturated. The final level is the
    maximum of these.
    """
    weights_by_source = weights.filter("weight > 0").groupBy(
        group_key("source").alias("key")
    )
    sources = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "key",
        "left",
    )
    sources = sources.withColumn(
        "budget", explode(lit(sorted({float(b) for b in budgets})))
    )
    size = col("source_size")
    weight = col("weight")
    capacity = when(weight.isNotNull(), max_epochs * size).otherwise(0)
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(capacity / weight, "key")
    remaining_tokens = col("budget") * F.sum(size).over(budget_window) - (
        F.sum(capacity).over(saturation_window) - capacity
    )
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy(desc(capacity / weight), desc("key"))
    )
    levels = sources.withColumn(
        "level", when(weight.isNotNull(), remaining_tokens / remaining_weight)
    )
    targets = levels.withColumn(
        "target", least(capacity, weight * F.max("level").over(budget_window))
    )
    partial_epoch_tokens = coalesce(try_mod("target", size), lit(0.0))
    epochs = coalesce(
        F.round(try_divide(col("target") - partial_epoch_tokens, size)), lit(0)
    )
    return targets.withColumns(
        {"epochs": epochs.cast("int"), "wanted": partial_epoch_tokens}
    )
