"""Format multimodal conversations as training text, with a loss mask and a list of attachments.

A turn is rendered as `<turn><role>user</role>` and a newline, its newline-separated parts, then
`</turn>` and a newline. An image, audio or document part is rendered as a placeholder such as
`<image>`. If a text or role contains one of these markers, it is escaped with a backslash after its
`<` (even if backslashes are already there), so markers in the output are unambiguous and
`parse_turns` recovers the texts exactly.

A null role or text is treated as empty, null parts are skipped, and duplicate rows become duplicate
turns. Null turn numbers sort last, and ties are broken by role and then by content. Null is a valid
conversation id. Long texts are never truncated, empty input gives empty output, and extra columns
are ignored regardless of their names.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

# `ref` locates an attachment. Images have sizes in pixels, audio has seconds, documents have pages.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_AFTER_BRACKET = r"(\\*/?(?:turn|role|image|audio|document)>)"
_ESCAPED = re.compile(rf"<\\{_AFTER_BRACKET}")
_TURN = re.compile(r"<turn><role>(.*?)</role>\n(.*?)</turn>\n", re.DOTALL)
_MARKERS_PER_TURN = 4


class PartVisitor(ABC):
    """Builds a column from a content part, with one method per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on part type, treating a null type as text and an unknown type as a document."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Renders each part as `written` text, plus `type`, `ref` and `n_tokens` for attachments.

    The attributes set how many tokens a model expands a placeholder into. An attachment of unknown
    size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 800

    def text(self, part: Column) -> Column:
        null_string = lit(None).cast("string")
        return _flat_part_struct(
            _escape(part["text"]), null_string, null_string, lit(0)
        )

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return _placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def audio(self, part: Column) -> Column:
        return _placeholder(
            "audio", part, _ceil_units(part["seconds"]) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return _placeholder(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type, with unspecified fields set to null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(values.get(n, lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def format_conversations(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    flattener: Flattener = Flattener(),
    trained_role: str = "assistant",
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` as one row per `conv_id` and `segment`.

    A segment covers a range of turn numbers, so no conversation is too large for a task. Most
    conversations have only segment 0; otherwise their texts concatenate in order, null last.

    - `text`: the formatted text, containing `n_turns` turns;
    - `loss_spans`: the `start` and `end` offsets, in code points, of `trained_role` content;
    - `attachments`: the `type`, `ref`, `n_tokens` and `start` of each placeholder, in order;
    - `n_tokens`: the token count of roles, texts and expanded attachments, plus one per marker.
    """
    parts = array_compact(coalesce("parts", array()))
    flattened = turns.select(
        "conv_id",
        expr(f"turn DIV {int(turns_per_segment)}").alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(parts, flattener.visit).alias("parts"),
    )
    texts = F.filter("parts", lambda part: part["type"].isNull())["written"]
    with_token_counts = flattened.withColumn(
        "n_tokens", count_tokens(concat_ws("\n", "role", texts))
    )
    return _assemble_segments(_with_turn_offsets(with_token_counts), trained_role)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into a (role, content) pair for each turn."""
    return [
        (unescape(role), unescape(content)) for role, content in _TURN.findall(text)
    ]


def unescape(text: str) -> str:
    """Undo marker escaping in a span of formatted turn content."""
    return _ESCAPED.sub(r"<\1", text)


def _escape(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), f"<{_AFTER_BRACKET}", r"<\\$1")


def _ceil_units(amount: Column) -> Column:
    """Round the amount up, defaulting to 1 if it is null, not positive or at least 2**31."""
    return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)


def _placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
    return _flat_part_struct(
        lit(f"<{part_type}>"), lit(part_type), part["ref"], n_tokens
    )


def _flat_part_struct(
    rendered: Column, part_type: Column, ref: Column, n_tokens: Column
) -> Column:
    fields = {
        "written": rendered,
        "type": part_type,
        "ref": ref,
        "n_tokens": n_tokens.cast("long"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _with_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's `text`, and the `start` and `end` of its content within the segment."""
    content = array_join("parts.written", "\n")
    suffix = "</turn>\n"
    prefix = concat(lit("<turn><role>"), _escape(col("role")), lit("</role>\n"))
    text = concat(prefix, content, lit(suffix))
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    with_end = turns.withColumn(
        "end", F.sum(length(text)).over(running_window) - len(suffix)
    )
    # Add the text after the window so it is not shuffled along with its parts.
    return with_end.withColumns({"text": text, "start": col("end") - length(content)})


def _assemble_segments(turns: DataFrame, trained_role: str) -> DataFrame:
    def to_attachment(part: Column, index: Column) -> Column:
        preceding_text = concat_ws("\n", F.slice("parts.written", 1, index), lit(""))
        with_start = part.withField("start", col("start") + length(preceding_text))
        return when(part["type"].isNotNull(), with_start.dropFields("written"))

    attachments = array_compact(transform("parts", to_attachment)).alias("attachments")
    span = when(col("role") == trained_role, struct("start", "end")).alias("span")
    text_tokens = col("n_tokens") + _MARKERS_PER_TURN
    turn_tokens = aggregate("parts.n_tokens", text_tokens, lambda acc, x: acc + x)
    segments = turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(struct("start", "text", span, attachments))).alias(
            "turns"
        ),
        F.sum(turn_tokens).alias("n_tokens"),
    )
    return segments.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        array_compact("turns.span").alias("loss_spans"),
        flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )
