"""Queries that extract training text from raw data."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, length

from snapledger.llm.batches import ensure_parallelism
from snapledger.llm.chat import content_part, format_conversations
from snapledger.llm.chat_audit import digest_conversations
from snapledger.llm.html_extraction import extract_main_text, learn_weights
from snapledger.llm.queries.inputs import read_table
from snapledger.llm.tokenizer import make_token_counter, get_vocabulary_path


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights trained on pages with article markup."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted = extract_main_text(pages, learn_weights(pages))
    return extracted.drop("html").withColumn("n_chars", length("text").cast("long"))


def audit_text_conversations(
    turns: DataFrame, ranks_file: str | Path | None = None
) -> DataFrame:
    """Format text-only turns as conversations, then parse the output into digests for auditing."""
    ranks_file = ranks_file or get_vocabulary_path("byte_bpe_50k.tiktoken")
    with_parts = turns.withColumn(
        "parts", array(content_part("text", text=col("text")))
    )
    formatted = format_conversations(
        with_parts, make_token_counter(turns.sparkSession, ranks_file)
    )
    return digest_conversations(formatted)
