"""Parse formatted conversations to verify that no content was lost or incorrectly masked."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.batches import as_bytes, make_text_udf
from snapledger.llm.chat import parse_turns, unescape
from snapledger.llm.joins import broadcast_or_salted_join, group_key
from snapledger.sources.scratch import materialize

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long"
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute one digest row per `conv_id` from the text produced by `format_conversations`.

    `turns_sha256` hashes each turn's role and content, each followed by a newline.
    `loss_sha256` hashes the text covered by the loss mask, and `loss_chars` counts its code
    points. Conversations with only segment 0 are hashed map-side. Only longer ones have their text
    shuffled, and their segments are streamed so the whole conversation is never held in memory.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"conv_id {id_type}, {_DIGEST_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        segments = (segment for chunk in chunks for segment in chunk.to_pylist())
        digests = (
            _finalize_digest(*group)
            for group in groupby(segments, itemgetter("conv_id"))
        )
        while rows := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = _digest_short_conversations(formatted).repartition("conv_id")
    sorted_segments = partitioned.sortWithinPartitions(
        "conv_id", asc_nulls_last("segment")
    )
    return sorted_segments.mapInArrow(digest_partition, schema)


def _digest_short_conversations(formatted: DataFrame) -> DataFrame:
    """Return each segment with its `digest` if the conversation is short, else its `content`."""
    join_key = group_key("conv_id")
    is_short = isnull("is_long")
    # This reads only ids and turn numbers, so it does not trigger any formatting.
    long_keys = formatted.where(~col("segment").eqNullSafe(0)).select(
        join_key.alias("key")
    )
    long_conversations = materialize(
        long_keys.distinct().withColumn("is_long", lit(True))
    )
    content = struct("text", "loss_spans", "n_tokens").alias("content")
    segments = broadcast_or_salted_join(
        formatted.select("conv_id", "segment", content), long_conversations, join_key
    )
    short_content = when(is_short, col("content"))
    digest = make_text_udf(_digest_batch, _DIGEST_SCHEMA)(
        short_content["text"], short_content["loss_spans"], short_content["n_tokens"]
    )
    return segments.select(
        "conv_id",
        "segment",
        when(is_short, digest).alias("digest"),
        when(~is_short, col("content")).alias("content"),
    )


def _digest_batch(texts: pa.Array, spans: pa.Array, n_tokens: pa.Array) -> list[tuple]:
    rows = zip(as_bytes(texts), spans.to_pylist(), n_tokens.to_pylist())
    digests = (
        _digest_segments([(text.decode(), loss_spans or [], n or 0)])
        for text, loss_spans, n in rows
    )
    return list(zip(*(digest.values() for digest in digests)))


def _finalize_digest(conv_id: object, segments: Iterator[dict]) -> dict:
    first = next(segments)
    contents = (
        tuple(segment["content"].values()) for segment in chain([first], segments)
    )
    return {"conv_id": conv_id, **(first["digest"] or _digest_segments(contents))}


def _digest_segments(segments: Iterable[tuple[str, list[dict], int]]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = total_tokens = 0
    for text, loss_spans, n_tokens in segments:
        formatted_chars += len(text)
        total_tokens += n_tokens
        for role, content in parse_turns(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in loss_spans:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_tokens": total_tokens,
    }
