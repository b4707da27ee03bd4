"""Validate raw lines and typed rows against a contract.

Validation adds a `reasons` column, which is null for a valid row and otherwise lists every
failure in column order. All checks are row-level, require no shuffle, and support streaming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    size,
    when,
)

from snapledger.contract import (
    FIELD_COUNT_REASON,
    REASON_SEPARATOR,
    REJECT_MARKER,
    DELIMITER_REASON,
    Contract,
    Field,
)
from snapledger.functions.columns import (
    built_once,
    with_codegen_barrier,
    with_pushdown_barrier,
)
from snapledger.functions.fields import quote, split_plain, split_quoted

# Maximum number of typed fields to validate or parse in the same codegen method as the scan.
_MAX_FUSED_FIELDS = 2


def with_fields(lines_df: DataFrame, quoted: bool = False) -> DataFrame:
    """Split the `line` column into a new `fields` array column."""
    split = split_quoted if quoted else split_plain
    return lines_df.withColumn("fields", with_pushdown_barrier(split(col("line"))))


def get_field_text(field: Field) -> Column:
    """Return the field's raw text from `fields`, or null if the line has too few fields."""
    return get("fields", field.position)


def _joined(reasons: Iterable[Column]) -> Column:
    return nullif(concat_ws(REASON_SEPARATOR, *reasons), lit(""))


def _split_codegen_if_wide(contract: Contract, expr: Column) -> Column:
    n_typed = sum(not field.type.is_text for field in contract.fields)
    return expr if n_typed <= _MAX_FUSED_FIELDS else with_codegen_barrier(expr)


@built_once
def _parse_fields(contract: Contract) -> dict[str, Column]:
    contract.require_free_names()
    return {
        f.name: _split_codegen_if_wide(contract, f.type.parse(get_field_text(f)))
        for f in contract.fields
    }


@built_once
def type_reasons(contract: Contract, for_typing: bool = False) -> Column:
    """Return the type errors in the leading `fields`, including overflow if `for_typing` is set."""

    def build_failure_reason(field: Field) -> Column:
        is_valid = field.type.accepts(get_field_text(field))
        if for_typing:
            is_valid &= field.type.fits(get_field_text(field))
        return when(~is_valid, field.reason())

    failures = (
        build_failure_reason(field)
        for field in contract.fields
        if not field.type.is_text
    )
    return _split_codegen_if_wide(contract, _joined(failures))


def build_reject_reasons(contract: Contract, for_typing: bool = False) -> Column:
    """Return all reject reasons for `fields`.

    A wrong field count is reported alone, because the values cannot be mapped to columns.
    """
    has_wrong_field_count = size("fields") != contract.width
    return when(has_wrong_field_count, FIELD_COUNT_REASON).otherwise(
        type_reasons(contract, for_typing)
    )


def check_lines(
    lines_df: DataFrame,
    contract: Contract,
    *,
    quoted: bool = False,
    for_typing: bool = False,
) -> DataFrame:
    """Validate the `line` column, adding `fields` and `reasons`."""
    return with_fields(lines_df, quoted).withColumn(
        "reasons", build_reject_reasons(contract, for_typing)
    )


def check_rows(df: DataFrame, contract: Contract) -> DataFrame:
    """Validate typed rows, adding `reasons`. Every field is required and numbers must be finite."""
    contract.require_free_names()
    failures = (
        when(~field.type.is_usable(col(field.name)), field.reason())
        for field in contract.fields
    )
    return df.withColumn("reasons", _joined(failures))


def check_writable(
    checked_df: DataFrame, contract: Contract, delimiters: str
) -> DataFrame:
    """Append reject reasons for text fields containing a delimiter the output cannot escape."""
    failures = [
        when(col(field.name).rlike(f"[{delimiters}]"), field.reason(DELIMITER_REASON))
        for field in contract.fields
        if field.type.is_text
    ]
    return checked_df.withColumn("reasons", _joined([col("reasons"), *failures]))


def is_valid_row() -> Column:
    """Return a predicate that is true for rows with no reject reasons."""
    return col("reasons").isNull()


def reasons_as_array() -> Column:
    """Return `reasons` as an array, which is empty for a valid row."""
    return coalesce(F.split("reasons", f"[{REASON_SEPARATOR}]"), array())


def format_reject_line(line: Column | str = "line") -> Column:
    """Format a reject file record: the original line, the reject marker, and the reasons."""
    return concat(line, lit(REJECT_MARKER), "reasons")


def rejects(checked_df: DataFrame, line: Column | str = "line") -> DataFrame:
    """Return the rejected rows, with `line` formatted for the reject files."""
    return checked_df.filter(~is_valid_row()).withColumn(
        "line", format_reject_line(line)
    )


def parse_typed_columns(contract: Contract) -> list[Column]:
    """Parse the `fields` of a valid line into named, typed columns."""
    return [expr.alias(name) for name, expr in _parse_fields(contract).items()]


def with_typed_columns(checked_df: DataFrame, contract: Contract) -> DataFrame:
    """Add the contract's typed columns to checked lines, using nulls for rejected lines."""
    parsed_cols = _parse_fields(contract)
    return checked_df.withColumns(
        {name: when(is_valid_row(), expr) for name, expr in parsed_cols.items()}
    )


def valid_rows(lines_df: DataFrame, contract: Contract) -> DataFrame:
    """Return only the valid lines, with the contract's typed columns appended."""
    valid_df = check_lines(lines_df, contract, for_typing=True).filter(is_valid_row())
    return valid_df.select(*lines_df.columns, *parse_typed_columns(contract))


def serialize_row(contract: Contract, quoted: bool = False) -> Column:
    """Serialize a typed row to a CSV line that round-trips to the same values."""
    fields = [field.type.render(col(field.name)) for field in contract.fields]
    return concat_ws(",", *(map(quote, fields) if quoted else fields))
