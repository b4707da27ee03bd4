"""Tokenization and pattern profiling for free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)


def distinct_words(text: Column) -> Column:
    """Extract the distinct ASCII alphanumeric tokens, in lowercase."""
    # `lower` would also turn a few other characters, such as the Kelvin sign, into ASCII letters.
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return array_distinct(regexp_extract_all(lowered, lit("([a-z0-9]+)")))


def shape(text: Column) -> Column:
    """Replace each run of ASCII digits with `9` and each run of ASCII letters with `a`."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]++", "a"), "[0-9]++", "9")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
