"""Build a field-level audit trail for any declared feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, get, inline, lag, split, struct

from snapledger.operators.calendar import DATE
from snapledger.operators.dedup import first_per_key
from snapledger.operators.feeds import FeedCatalog, value_field
from snapledger.sources.scratch import materialize
from snapledger.sources.small import MAX_COLLECT_ROWS


def _build_feed_calendars(lines: DataFrame) -> DataFrame:
    """Return each feed's extract dates, with the feed's previous date as `preceding_date`."""
    prev_date = (
        lag(DATE).over(Window.partitionBy("feed").orderBy(DATE)).alias("preceding_date")
    )
    calendars = materialize(
        lines.select("feed", DATE).distinct().select("*", prev_date)
    )
    return broadcast(calendars) if calendars.count() <= MAX_COLLECT_ROWS else calendars


def find_changed_fields(lines: DataFrame, catalog: FeedCatalog) -> DataFrame:
    """Find fields whose text changed between a feed's consecutive extracts, for keys in both."""
    keyed_catalog = catalog.with_keys()
    valid_lines = keyed_catalog.valid_lines(lines).select(
        "feed", DATE, keyed_catalog.key_text().alias("key_text"), "line_id", "line"
    )
    deduplicated = first_per_key(valid_lines, ["feed", "key_text", DATE], ["line_id"])
    key_window = Window.partitionBy("feed", "key_text").orderBy(DATE)
    changed_lines = (
        deduplicated.withColumn("old", lag(struct(DATE, "line")).over(key_window))
        .filter(col("old.line") != col("line"))
        .join(
            _build_feed_calendars(lines.filter(keyed_catalog.is_declared())),
            ["feed", DATE],
        )
        .filter(col("old")[DATE] == col("preceding_date"))
        .withColumns(
            {"old_fields": split("old.line", ","), "new_fields": split("line", ",")}
        )
    )
    return (
        changed_lines.select("*", inline(keyed_catalog.layout(value_field)))
        .select(
            "feed",
            DATE,
            "key_text",
            "col_name",
            get("old_fields", "position").alias("old_field"),
            get("new_fields", "position").alias("new_field"),
        )
        .filter("old_field != new_field")
    )
