"""Synthetic text generators and test table helpers. Contains no real prose, chat or abuse."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.queries.inputs import SCHEMAS
from snapledger.llm.words import WORD_PATTERN

VOCABULARY = ["".join(parts) for parts in product("bdklmnrs", "aeiouä", "fghtv", "aeo")]
INSULTS = ["grox", "zub", "Plimwit", "snarfle", "yögle"]
LONG_TEXT = " ".join(f"w{i}" for i in range(200_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄB KelvinK \x00\x1c 😀",
    "x" * 50_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def with_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for i in range(3, len(words), 25):
        words[i] = rng.choice(INSULTS) + rng.choice(["", "!", ","])
    return " ".join(words)


def generate_junk_text(rng: random.Random, n_words: int) -> str:
    words = generate_prose(rng, n_words).split()
    junk_variants = [
        " | ".join(words),
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[: n_words // 4] for _ in range(4)),
    ]
    return rng.choice(junk_variants)


def split_words(
    text: str | None, lower: bool = False, pattern: str = WORD_PATTERN
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(2)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
