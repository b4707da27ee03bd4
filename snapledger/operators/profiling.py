"""Profile feeds: column statistics, type inference and key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from snapledger.field_types import resolve_field_type
from snapledger.functions.columns import is_true
from snapledger.functions.text import shape
from snapledger.operators.calendar import DATE
from snapledger.operators.feeds import FeedCatalog, checked_field, key_field
from snapledger.operators.validation import with_fields

# Candidate types for inference, narrowest first.
INFERRED_TYPES = (
    "boolean",
    "int",
    "long",
    "double",
    "date<yyyy-MM-dd>",
    "date<dd.MM.yyyy>",
    "timestamp<yyyy-MM-dd HH:mm:ss>",
    "timestamp<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>",
)


def profile_columns(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Compute empty, invalid and distinct counts, lengths and mode per feed, extract and column."""
    text, frequency = col("field"), col("count")
    value_counts = (
        catalog.cells(lines)
        .groupBy("feed", DATE, "col_name", "col_type", "field")
        .count()
    )
    is_invalid = ~catalog.passes(col("col_type"), text)
    return (
        value_counts.withColumn("failed", is_invalid)
        .groupBy("feed", DATE, "col_name")
        .agg(
            F.sum(frequency).alias("n_fields"),
            F.sum(when(text == "", frequency).otherwise(0)).alias("n_empty"),
            F.sum(when(col("failed"), frequency).otherwise(0)).alias("n_failed"),
            count("*").alias("n_distinct"),
            F.min(length(text)).alias("min_length"),
            F.max(length(text)).alias("max_length"),
            F.min(struct(-frequency, text))["field"].alias("top_field"),
            F.max(frequency).alias("top_count"),
        )
    )


def count_failure_patterns(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Count invalid fields by column and character pattern, with the first example of each."""
    return (
        catalog.cells(lines, checked_field)
        .filter(~catalog.passes(col("col_type"), col("field")))
        .groupBy("feed", "col_name", shape(col("field")).alias("shape"))
        .agg(count("*").alias("n_fields"), min_by("field", "line_id").alias("example"))
    )


def infer_types(
    lines: DataFrame, candidates: Sequence[str] = INFERRED_TYPES, min_percent: int = 90
) -> DataFrame:
    """Infer a type for each field position, using lines with the feed's most common field count.

    Picks the first candidate that accepts at least `min_percent` percent of non-empty values.
    All field counts are aggregated in the same pass, so the lines are scanned once.
    """
    text = col("field")
    n_non_empty = col("n_filled")
    exploded_fields = posexplode_outer("fields").alias("place", "field")
    cells = with_fields(lines).select(
        "feed", size("fields").alias("width"), exploded_fields
    )
    pass_counts = [
        count_if(resolve_field_type(name).accepts(text)) for name in candidates
    ]
    field_stats = cells.groupBy("feed", "width", "place").agg(
        count("*").alias("n_lines"),
        count_if(text != "").alias("n_filled"),
        array(*pass_counts).alias("passed"),
    )

    def build_result(name: str, n_passed: Column) -> Column:
        return struct(
            lit(name).alias("col_type"), n_non_empty, n_passed.alias("n_passed")
        )

    inferred = when(n_non_empty == 0, build_result("string", n_non_empty))
    for index, name in enumerate(candidates):
        n_passed = col("passed")[index]
        inferred = inferred.when(
            n_passed * 100 >= n_non_empty * min_percent, build_result(name, n_passed)
        )
    frequency_window = Window.partitionBy("feed").orderBy(desc("n_lines"), "width")
    return (
        field_stats.withColumn("rank", rank().over(frequency_window))
        .filter("rank = 1 AND width > 0")
        .withColumn("chosen", inferred.otherwise(build_result("string", n_non_empty)))
        .select("feed", (col("place") + 1).alias("field_no"), "chosen.*")
    )


def _mask_unique_values(records: DataFrame, n_partitions: int) -> DataFrame:
    """Split each `record` into `fields`, nulling values unique within their column and extract."""

    def build_cell(field: Column, position: Column) -> Column:
        return struct("feed", DATE, position.alias("place"), field.alias("field"))

    def null_if_unique(field: Column, position: Column) -> Column:
        return when(
            ~is_true(array_contains("lone_cells", build_cell(field, position))), field
        )

    fields = split("record", ",")
    # The digest is only a join key. Cells are compared in full, so hash collisions are harmless.
    partitioned = records.withColumn("digest", F.hash(*records.columns)).repartition(
        n_partitions, "digest"
    )
    unique_cells = (
        partitioned.select("*", posexplode(fields).alias("place", "field"))
        .groupBy("feed", DATE, "place", "field")
        .agg(count("*").alias("n_records"), F.min("digest").alias("digest"))
        .filter("n_records = 1")
        .repartition(n_partitions, "digest")
        .groupBy("digest")
        .agg(collect_list(build_cell(col("field"), col("place"))).alias("lone_cells"))
    )
    masked_fields = transform(fields, null_if_unique).alias("fields")
    return partitioned.join(unique_cells, "digest", "left").select(
        "feed", DATE, masked_fields
    )


def profile_candidate_keys(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Measure the cardinality of each column and column pair over a feed's distinct records.

    A unique value stays unique when paired with any other column. Such pairs are only counted,
    under a null key, so only pairs of repeated values need to be stored and compared.
    """
    # Fields contain no commas, so joining them with a comma cannot cause collisions.
    record = array_join("fields", ",").alias("record")
    key = concat("first_field", lit(","), "second_field").alias("key")
    records = catalog.valid_lines(lines).select("feed", DATE, record).distinct()
    # Spark sizes partitions by input, but pairing each field with every column multiplies the rows.
    max_width = max(
        (contract.width for contract in catalog.contracts.values()), default=1
    )
    n_partitions = max(1, lines.rdd.getNumPartitions()) * max_width
    remaining_fields = F.slice("fields", col("first") + 1, size("fields"))
    n_distinct_keys = when(isnull("key"), col("count")).otherwise(1)
    candidate_columns = ["feed", "first", "distance"]
    column_names = catalog.layout()["col_name"]
    return (
        _mask_unique_values(records, n_partitions)
        .select("*", posexplode("fields").alias("first", "first_field"))
        .select("*", posexplode(remaining_fields).alias("distance", "second_field"))
        .groupBy(*candidate_columns, DATE, key)
        .count()
        .groupBy(*candidate_columns)
        .agg(F.sum("count").alias("n_records"), F.sum(n_distinct_keys).alias("n_keys"))
        .select(
            "feed",
            column_names[col("first")].alias("first_col"),
            column_names[col("first") + col("distance")].alias("second_col"),
            "n_records",
            "n_keys",
            (col("n_records") == col("n_keys")).alias("is_unique"),
        )
    )


def find_key_collisions(
    lines: DataFrame, catalog: FeedCatalog, separator: str = "-"
) -> DataFrame:
    """Find distinct keys that collide once integers are normalized and the parts concatenated."""

    def normalize_key_part(column: Column) -> Column:
        text = get("fields", column["position"])
        number = text.try_cast("bigint").cast("string")
        return when(column["col_type"].isin("int", "long"), number).otherwise(text)

    keyed_catalog = catalog.with_keys()
    flat_key = array_join(
        transform(keyed_catalog.layout(key_field), normalize_key_part), separator
    )
    return (
        keyed_catalog.valid_lines(lines)
        .groupBy(
            "feed",
            flat_key.alias("flat_key"),
            keyed_catalog.key_text().alias("raw_key"),
        )
        .count()
        .groupBy("feed", "flat_key")
        .agg(
            sort_array(collect_list("raw_key")).alias("raw_keys"),
            F.sum("count").alias("n_lines"),
        )
        .filter(size("raw_keys") > 1)
    )
