"""Parse and serialize lines in the plain and quoted CSV dialects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    struct,
    to_json,
    transform,
    when,
)

# Possessive quantifiers prevent stack overflows in Java's regex engine on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_plain(line: Column) -> Column:
    """Split on every comma and drop trailing empty fields, preserving quotes and spaces.

    An empty line has one empty field and a line of only commas has none.
    """
    trimmed = rtrim(line, lit(","))
    return (
        when(~line.endswith(","), split(line, ","))
        .when(trimmed != "", split(trimmed, ","))
        .otherwise(array())
    )


def split_quoted(line: Column) -> Column:
    """Split quoted CSV into unquoted fields. Malformed quoting yields an empty array.

    Within a quoted field, commas are literal and quotes are escaped by doubling. Trailing empty
    fields are preserved.
    """
    raw = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.rlike(_WELL_QUOTED_LINE), transform(raw, _unquote)).otherwise(
        array()
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote(field: Column) -> Column:
    """Quote and escape a CSV field only if it contains a comma or a quote."""
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[,"]'), quoted).otherwise(field)


def join_leading_fields(fields: Column, count: int) -> Column:
    """Join the first `count` fields into a comma-separated line."""
    return array_join(F.slice(fields, 1, count), ",")


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON line, preserving column order and null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
