"""Token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from snapledger.llm.batches import as_bytes, make_text_udf

# Pre-tokenization pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

_LONG_TEXT_CHARS = 100_000
_LONG_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{64,}")


def get_vocabulary_path(name: str) -> Path:
    """Return a file's path in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_token_counter(
    spark: SparkSession, ranks_file: str | Path
) -> Callable[[Column | str], Column]:
    """Return a column function that counts the tokens in a text (0 for null).

    The `.tiktoken` file is read on the driver and broadcast. Special-token strings are encoded as
    ordinary text.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = spark.sparkContext.broadcast(
        tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )

    def count_tokens(texts: pa.Array) -> list[list[int]]:
        encode = encoding.value.encode_ordinary
        chunked_texts = (
            _split_on_long_whitespace(text.decode(errors="replace"))
            for text in as_bytes(texts)
        )
        return [
            [sum(len(encode(chunk)) for chunk in chunks) for chunks in chunked_texts]
        ]

    count_udf = make_text_udf(count_tokens, "n_tokens long")
    return lambda text: count_udf(text)["n_tokens"]


def _split_on_long_whitespace(text: str) -> list[str]:
    """Split long texts at long whitespace runs to avoid a stack overflow in the regex engine.

    Each split falls before the run's last character, where `SPLIT_PATTERN` also splits, so the
    tokens are unchanged.
    """
    if len(text) < _LONG_TEXT_CHARS:
        return [text]
    offsets = [
        run.end() - 1
        for run in _LONG_WHITESPACE_RUN.finditer(text)
        if run.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]
