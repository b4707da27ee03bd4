"""Strict parsing and formatting of dates and timestamps using a declared pattern."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    get_json_object,
    lit,
    make_dt_interval,
    timestamp_seconds,
    to_json,
    try_to_timestamp,
    unix_micros,
    when,
)

from snapledger.functions.times import format_timestamp_millis, timestamp_literal


class _PatternField(NamedTuple):
    regex: str
    position: int


# Fixed-width pattern fields, each with its validation regex and position in an ISO timestamp.
_PATTERN_FIELDS = {
    "yyyy": _PatternField("(?!0000)[0-9]{4}", 1),
    "MM": _PatternField("0[1-9]|1[0-2]", 6),
    "dd": _PatternField("[0-3][0-9]", 9),
    "HH": _PatternField("[01][0-9]|2[0-3]", 12),
    "mm": _PatternField("[0-5][0-9]", 15),
    "ss": _PatternField("[0-5][0-9]", 18),
    "SSS": _PatternField("[0-9]{3}", 21),
}
_OFFSET = "XXX"
_OFFSET_REGEX = "Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_QUOTED = "'(?:[^']|'')*'"
_TOKEN = re.compile("|".join([_QUOTED, *_PATTERN_FIELDS, _OFFSET, "."]), re.DOTALL)
_JAVA_TOKEN = re.compile(rf"{_QUOTED}|([A-Za-z])\1*|.", re.DOTALL)
# Matches literal text and the Java pattern letters and widths that Spark can parse.
_JAVA_PARSABLE = re.compile(
    "[GMLz]{1,4}|y{1,6}|D{1,3}|[dhKkHms]{1,2}|a|S{1,9}|VV|O|OOOO|[XxZ]{1,5}"
    f"|{_QUOTED}|[^A-Za-z'#{{}}]"
)


@dataclass(frozen=True)
class TimePattern:
    """A date or timestamp pattern such as `dd.MM.yyyy` or `yyyy-MM-dd'T'HH:mm:ss.SSSXXX`.

    The fields `yyyy MM dd HH mm ss SSS XXX` are matched at exact widths, and everything else is
    literal text. With `java`, all letters follow Java pattern syntax (`d MMM yy`, `H:mm Z`) and
    the text is parsed by Spark, which is lenient about widths.

    Raises:
        ValueError: if the pattern cannot be used to parse a date.
    """

    pattern: str
    java: bool = False

    def __post_init__(self) -> None:
        if self.java:
            depths = accumulate(
                (token == "[") - (token == "]") for token in self._tokens
            )
            if (
                not all(map(_JAVA_PARSABLE.fullmatch, self._tokens))
                or min(depths, default=-1) < 0
            ):
                raise ValueError(
                    f"{self.pattern!r} is not a Java pattern that Spark can use"
                )
        elif any(self._parts.count(part) != 1 for part in ("yyyy", "MM", "dd")):
            raise ValueError(
                f"{self.pattern!r} needs each of yyyy, MM and dd once, or the rule java_patterns"
            )

    @cached_property
    def _tokens(self) -> list[str]:
        tokenizer = _JAVA_TOKEN if self.java else _TOKEN
        return [match.group() for match in tokenizer.finditer(self.pattern)]

    @cached_property
    def _parts(self) -> list[str]:
        return [
            token
            for token in self._tokens
            if token in _PATTERN_FIELDS or token == _OFFSET
        ]

    @property
    def has_time(self) -> bool:
        """Whether the pattern includes a time or offset field."""
        return any(
            part[0] in "HhKkmsSX"
            for part in (self._tokens if self.java else self._parts)
        )

    def matches(self, text: Column) -> Column:
        """Check whether the entire text matches the pattern and is a valid date and time."""
        if self.java:
            return self._parse_with_spark(text).isNotNull()
        return (
            self._fits(text)
            & self._joined(text, "-", "yyyy MM dd").try_cast("date").isNotNull()
        )

    def parse(self, text: Column) -> Column:
        """Parse a timestamp, converting to UTC if it has an offset. Invalid text yields null."""
        if self.java:
            return self._parse_with_spark(text)
        time_text = concat_ws(
            ".", self._joined(text, ":", "HH mm ss"), self._part(text, "SSS")
        )
        iso = concat_ws(" ", self._joined(text, "-", "yyyy MM dd"), time_text)
        ts = iso.try_cast("timestamp_ntz")
        if _OFFSET in self._parts:
            sign = when(self._part(text, _OFFSET, 0, 1) == "-", -1).otherwise(1)
            hours, minutes = (
                self._part(text, _OFFSET, skip, 2).try_cast("int") for skip in (1, 4)
            )
            utc_offset = make_dt_interval(mins=sign * (hours * 60 + minutes))
            ts = when(self._part(text, _OFFSET, 0, 1) == "Z", ts).otherwise(
                ts - utc_offset
            )
        return when(self._fits(text), ts)

    def _fits(self, text: Column) -> Column:
        return text.rlike(r"\A" + "".join(map(_token_regex, self._tokens)) + r"\z")

    def _joined(self, text: Column, separator: str, parts: str) -> Column:
        return concat_ws(separator, *(self._part(text, part) for part in parts.split()))

    def _part(
        self, text: Column, part: str, skip: int = 0, width: int | None = None
    ) -> Column:
        """Extract a field from matching text, or return "0" if it is not in the pattern."""
        if part not in self._parts:
            return lit("0")
        index = self._tokens.index(part)
        widths = [len(_literal_text(token)) for token in self._tokens]
        # A UTC offset has two possible widths, so fields after it are indexed from the end.
        start = (
            -sum(widths[index:])
            if _OFFSET in self._tokens[:index]
            else sum(widths[:index]) + 1
        )
        return text.substr(start + skip, width or len(part))

    def _parse_with_spark(self, text: Column) -> Column:
        pattern = self.pattern
        if not any(token[0] in "VzOXxZ" for token in self._tokens):
            text = concat(text, lit(" Z"))
            pattern = f"{pattern} X"
        epoch_micros = unix_micros(try_to_timestamp(text, lit(pattern)))
        return timestamp_literal("1970-01-01") + epoch_micros * expr(
            "INTERVAL 1 MICROSECOND"
        )

    def render(self, ts: Column) -> Column:
        """Format a timestamp with this pattern so that it round-trips through `parse`."""
        if _OFFSET in self._parts and "mm" not in self._parts:
            raise ValueError(
                f"a time in UTC cannot be written as {self.pattern} without loss"
            )
        ts = ts.cast("timestamp_ntz")
        if self.java:
            utc_ts = timestamp_seconds(
                (ts - timestamp_literal("1970-01-01")).cast("decimal(20,6)")
            )
            options = {"timestampFormat": self.pattern, "timeZone": "UTC"}
            return get_json_object(to_json(array(utc_ts), options), "$[0]")
        iso = format_timestamp_millis(ts)
        return concat(*(_format_token(token, iso) for token in self._tokens))


def _literal_text(token: str) -> str:
    if token == "''":
        return "'"
    return (
        token[1:-1].replace("''", "'") if len(token) > 1 and token[0] == "'" else token
    )


def _token_regex(token: str) -> str:
    if token in _PATTERN_FIELDS:
        return f"(?:{_PATTERN_FIELDS[token].regex})"
    return (
        f"(?:{_OFFSET_REGEX})" if token == _OFFSET else re.escape(_literal_text(token))
    )


def _format_token(token: str, iso: Column) -> Column:
    if token in _PATTERN_FIELDS:
        return iso.substr(_PATTERN_FIELDS[token].position, len(token))
    return lit("Z" if token == _OFFSET else _literal_text(token))
