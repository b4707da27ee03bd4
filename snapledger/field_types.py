"""Contract field types and their validation, parsing and formatting logic."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, replace, when

from snapledger.functions import numbers
from snapledger.functions.columns import all_of
from snapledger.functions.patterns import TimePattern

_DECIMAL_DIGITS, _DECIMAL_PLACES = 38, 18


@dataclass(frozen=True)
class Rules:
    """Configurable validation rules.

    Attributes:
        max_precision, max_scale: a number is rejected when it exceeds both, so by default 12.23
            and 0.007 pass while 12.232 fails.
        limit_digits: set to False to disable the precision and scale check.
        true_only: accept only `true`, and not `false`, as a boolean.
        finite_only: when casting text, reject floats and doubles that overflow to infinity.
        java_patterns: use Java date pattern syntax, so that `Z`, `X`, `H` or `MMM` are pattern
            fields rather than literal text.
    """

    max_precision: int = 2
    max_scale: int = 2
    limit_digits: bool = True
    true_only: bool = False
    finite_only: bool = False
    java_patterns: bool = False


@dataclass(frozen=True)
class FieldType:
    """Base field type, also used for free text. `label` is the type name in reject reasons."""

    label: str
    spark_type: str

    @property
    def is_text(self) -> bool:
        return self.spark_type == "string"

    def accepts(self, text: Column) -> Column:
        """Check whether the text has a valid format for this type."""
        return lit(True)

    def fits(self, text: Column) -> Column:
        """Check whether validated text is representable as `spark_type`."""
        return lit(True)

    def is_usable(self, value: Column) -> Column:
        """Check whether an already typed value is non-null and valid."""
        return value.isNotNull()

    def parse(self, text: Column) -> Column:
        """Parse validated text into a typed value."""
        return text.try_cast(self.spark_type)

    def render(self, value: Column) -> Column:
        """Format the value as text that round-trips through `parse`."""
        return value.cast("string")

    def mend(self, text: Column) -> Column:
        """Repair formatting errors that are safe to fix, such as padding and surrounding quotes."""
        return text if self.is_text else btrim(text, lit(' \t"'))


@dataclass(frozen=True)
class _Integer(FieldType):
    bits: int

    def accepts(self, text: Column) -> Column:
        return numbers.is_integer_within(text, self.bits)


@dataclass(frozen=True)
class _Boolean(FieldType):
    rules: Rules

    def accepts(self, text: Column) -> Column:
        pattern = "true" if self.rules.true_only else "true|false"
        return text.rlike(rf"\A(?i:{pattern})\z")


@dataclass(frozen=True)
class _Number(FieldType):
    rules: Rules

    def accepts(self, text: Column) -> Column:
        if not self.rules.limit_digits:
            return numbers.is_decimal_literal(text)
        return numbers.is_short_decimal(
            text, self.rules.max_precision, self.rules.max_scale
        )

    def mend(self, text: Column) -> Column:
        trimmed = super().mend(text)
        needs_rounding = numbers.is_decimal_literal(trimmed) & ~self.accepts(trimmed)
        rounded = numbers.round_literal(trimmed, self.rules.max_scale)
        return when(needs_rounding, rounded).otherwise(trimmed)


@dataclass(frozen=True)
class _Floating(_Number):
    def fits(self, text: Column) -> Column:
        return (
            numbers.is_finite(self.parse(text)) if self.rules.finite_only else lit(True)
        )

    def is_usable(self, value: Column) -> Column:
        return numbers.is_finite(value)

    def render(self, value: Column) -> Column:
        return replace(value.cast("string"), lit("Infinity"), lit("1e999"))


@dataclass(frozen=True)
class _Decimal(_Number):
    def fits(self, text: Column) -> Column:
        return self.parse(text).isNotNull()

    def parse(self, text: Column) -> Column:
        return numbers.parse_decimal(text, _DECIMAL_DIGITS, _DECIMAL_PLACES)

    def render(self, value: Column) -> Column:
        return regexp_replace(value.cast("string"), r"(\.[0-9]+?)0+(?=E|\z)", "$1")


@dataclass(frozen=True)
class _Time(FieldType):
    patterns: tuple[TimePattern, ...]

    def accepts(self, text: Column) -> Column:
        return all_of(pattern.matches(text) for pattern in self.patterns)

    def parse(self, text: Column) -> Column:
        return self.patterns[0].parse(text).cast(self.spark_type)

    def render(self, value: Column) -> Column:
        return self.patterns[0].render(value)


def resolve_field_type(type_name: str, rules: Rules = Rules()) -> FieldType:
    """Resolve a case-sensitive type name to a `FieldType`. Unknown names default to free text."""
    if re.fullmatch(r"(date|timestamp)<.+>", type_name):
        raw_patterns = re.findall("<([^>]*)>", type_name)
        patterns = tuple(
            TimePattern(pattern, rules.java_patterns) for pattern in raw_patterns
        )
        is_date_only = type_name.startswith("date") and not patterns[0].has_time
        return _Time("date", "date" if is_date_only else "timestamp_ntz", patterns)
    match type_name:
        case "int":
            return _Integer(type_name, "int", 32)
        case "long":
            return _Integer(type_name, "bigint", 64)
        case "float" | "double":
            return _Floating(type_name, type_name, rules)
        case "decimal":
            return _Decimal(
                type_name, f"decimal({_DECIMAL_DIGITS},{_DECIMAL_PLACES})", rules
            )
        case "boolean":
            return _Boolean(type_name, "boolean", rules)
        case _:
            return FieldType(type_name, "string")
