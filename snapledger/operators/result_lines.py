"""Format and parse version rows as text lines: business fields, then valid_from, valid_to, op."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from snapledger.contract import Contract
from snapledger.functions.columns import built_once, is_true
from snapledger.functions.fields import join_leading_fields
from snapledger.functions.patterns import TimePattern
from snapledger.functions.times import OPEN_END, format_audit_timestamp, open_end
from snapledger.operators.changelog import INSERT, OPS, UPDATE
from snapledger.operators.validation import get_field_text, with_fields

_AUDIT_TIME = TimePattern("yyyy-MM-dd_HH:mm:ss")


def format_result_line(payload: Column) -> Column:
    """Serialize a version row as its payload followed by the audit columns."""
    timestamps = [
        format_audit_timestamp(col(name)) for name in ("valid_from", "valid_to")
    ]
    return concat_ws(",", payload, *timestamps, "op")


def with_audit_columns(
    lines_df: DataFrame, contract: Contract, quoted: bool = False
) -> DataFrame:
    """Split result lines into `fields` and parse the trailing `valid_from`, `valid_to` and `op`.

    Also adds two flags. `whole` is true when a line has all its fields and the audit fields are
    well formed. `live` is true when the version is also open-ended and not a delete.
    """
    return with_fields(lines_df, quoted).withColumns(
        _parse_audit_columns(contract.width)
    )


@built_once
def _parse_audit_columns(width: int) -> dict[str, Column]:
    start, end, op = (try_element_at("fields", lit(index)) for index in (-3, -2, -1))
    audit_cols = {
        "valid_from": _AUDIT_TIME.parse(start),
        "valid_to": when(end == OPEN_END, open_end()).otherwise(_AUDIT_TIME.parse(end)),
        "op": op,
    }
    is_complete = (size("fields") >= width + len(audit_cols)) & _AUDIT_TIME.matches(
        start
    )
    has_valid_end = (end == OPEN_END) | _AUDIT_TIME.matches(end)
    flag_cols = {
        "whole": is_true(op.isin(*OPS) & is_complete & has_valid_end),
        # The `contains` check is redundant, but lets a filter skip closed lines before splitting.
        "live": col("line").contains(OPEN_END)
        & is_true(op.isin(INSERT, UPDATE) & (end == OPEN_END) & is_complete),
    }
    return audit_cols | flag_cols


def payload(contract: Contract) -> Column:
    """Join the contract's fields of a split result line back into text."""
    return join_leading_fields(col("fields"), contract.width)


def get_text_key_names(contract: Contract) -> list[str]:
    """Return the names of the key columns produced by `to_keyed_lines`."""
    return [f"key_{index}" for index in range(len(contract.keys))]


def to_keyed_lines(
    split_df: DataFrame, contract: Contract, line: Column, *extra_cols: str
) -> DataFrame:
    """Select each key field as its own raw text column, followed by `line` and `extra_cols`."""
    key_cols = [
        get_field_text(contract[key]).alias(name)
        for key, name in zip(contract.keys, get_text_key_names(contract))
    ]
    return split_df.select(*key_cols, line.alias("line"), *extra_cols)


def parse_raw_result_lines(lines_df: DataFrame) -> DataFrame:
    """Parse result lines into (payload, valid_from, valid_to, op), keeping each as raw text."""
    audit_suffix = substring_index("line", ",", -3)
    audit_fields = split(audit_suffix, ",")
    return lines_df.select(
        left("line", length("line") - length(audit_suffix) - 1).alias("payload"),
        audit_fields[0].alias("valid_from"),
        audit_fields[1].alias("valid_to"),
        audit_fields[2].alias("op"),
    )
