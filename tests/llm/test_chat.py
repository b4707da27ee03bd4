"""Tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql.functions import asc_nulls_last, length, lit

from snapledger.llm.chat import PART_FIELDS, format_conversations, parse_turns, unescape
from snapledger.llm.chat_audit import digest_conversations
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, make_df

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
)
TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def format_turns(spark, rows, **options):
    turns = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"text": lit(1), "start": lit(2)}
    )
    return format_conversations(
        turns, lambda text: length(text).cast("long"), **options
    )


def test_text_with_template_markers_round_trips_across_segments(spark):
    rng = random.Random(6)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "<image>",
        "</turn>\n",
        "<turn><role>",
    ]
    fragments += ["\n", "😀", "$1"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    roles = ["user", "assistant", "</role>\n", None]
    turns = [
        (rng.choice(roles), text) for text in [*texts, *EDGE_CASE_TEXTS, LONG_TEXT]
    ]
    rows = [(None, n, role, [{"text": text}]) for n, (role, text) in enumerate(turns)]
    result = format_turns(spark, rng.sample(rows, len(rows)), turns_per_segment=50)

    segments = result.sort("segment").collect()
    expected = [(role or "", text or "") for role, text in turns]
    loss_texts = [text for role, text in expected if role == "assistant"]
    assert max(segment.n_turns for segment in segments) == 50
    assert parse_turns("".join(segment.text for segment in segments)) == expected
    assert [
        unescape(s.text[a:b]) for s in segments for a, b in s.loss_spans
    ] == loss_texts
    assert not any("<image>" in segment.text for segment in segments)

    (digest,) = digest_conversations(result).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in expected)
    assert (digest.n_turns, digest.turns_sha256) == (
        len(expected),
        sha256(transcript.encode()).hexdigest(),
    )
    assert digest.loss_sha256 == sha256("".join(loss_texts).encode()).hexdigest()
    assert digest.loss_chars == len("".join(loss_texts))


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "ref": "a.png", "width": 513, "height": 100},
        None,
        {"type": "text", "text": "😀?"},
        {"type": "audio", "ref": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"type": "document", "ref": "c.pdf", "pages": 2},
        {"type": "video", "pages": -1},
    ]
    (row,) = format_turns(
        spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    ).collect()
    assert row.text == (
        "<turn><role>user</role>\n<image>\n😀?\n<audio></turn>\n"
        "<turn><role>assistant</role>\n<document>\n<document></turn>\n"
    )
    assert [attachment[:3] for attachment in row.attachments] == [
        ("image", "a.png", 512),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 1600),
        ("document", None, 800),
    ]
    assert all(row.text.startswith(f"<{a.type}>", a.start) for a in row.attachments)
    assert row.n_tokens == 512 + 75 + 1600 + 800 + len("user\n😀?" "assistant") + 8


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "c"),
    ]
    rows = [
        (1, turn_number, role, [{"text": text}]) for turn_number, role, text in turns
    ]
    result = format_turns(
        spark, [(1, None, "system", None), (1, 5, "user", []), *reversed(rows)]
    )
    text = "".join(row.text for row in result.sort(asc_nulls_last("segment")).collect())
    assert parse_turns(text) == [
        *(turn[1:] for turn in turns),
        ("user", ""),
        ("system", ""),
    ]


def test_digests_are_independent_of_segment_size(spark):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1, 2, 3, 4],
        3: [8, 9],
        4: [None],
        5: [-3, 0],
        None: [0, 0],
    }
    rows = [
        (
            conv_id,
            turn_number,
            "assistant",
            [{"text": f"<turn> {conv_id} {turn_number}"}],
        )
        for conv_id, turn_numbers in turns_by_conv.items()
        for turn_number in turn_numbers
    ]
    formatted_dfs = (
        format_turns(spark, rows, turns_per_segment=size) for size in (1024, 2)
    )
    unsplit, split = (
        digest_conversations(df).sort("conv_id").collect() for df in formatted_dfs
    )
    assert unsplit == split
    assert {row.conv_id: row.n_turns for row in split} == {
        n: len(t) for n, t in turns_by_conv.items()
    }
