"""Parquet reader that validates each file's footer against a declared schema."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from snapledger.sources.files import list_files

# Maps each declared type to a regex of the other source types that Spark can read as that type.
_COMPATIBLE_SOURCE_TYPES = {
    "int": "tinyint|smallint",
    "bigint": "tinyint|smallint|int",
    "double": "tinyint|smallint|int|float",
    "decimal(38,18)": r"tinyint|smallint|int|bigint|decimal\((1?\d|20),(\d|1[0-8])\)",
    "string": "binary",
    "timestamp_ntz": "timestamp|date",
}
_UNREADABLE_FOOTER_MESSAGE = "has no Parquet footer that can be read"


def read_parquet_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns by name from the Parquet files at a path or glob.

    Spark fills a missing column with nulls, which would reject every row in the file and make its
    keys look deleted. To prevent this, the executors first validate all footers in a single job.
    Validation falls back to fetching whole files through Spark only if PyArrow cannot access them.

    Raises:
        ValueError: if any file, even one with no rows, has a missing or incompatible column.
    """
    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    type_patterns = {
        name: "|".join(
            [re.escape(declared_type), _COMPATIBLE_SOURCE_TYPES.get(declared_type, "")]
        )
        for name, declared_type in declared_types.items()
    }

    def read_footer(uri: str, content: bytes | None) -> pa.Schema:
        if content is not None:
            return pq.read_schema(pa.BufferReader(content))
        if uri.startswith("file:"):
            return pq.read_schema(unquote(re.sub("^file:/+", "/", uri)))
        filesystem, file_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        return pq.read_schema(file_path, filesystem=filesystem)

    def find_schema_error(uri: str, content: bytes | None) -> str | None:
        try:
            file_types = {
                field.name.lower(): field.type for field in read_footer(uri, content)
            }
        except (OSError, pa.ArrowException):
            return _UNREADABLE_FOOTER_MESSAGE
        if missing := [
            name for name in declared_types if name.lower() not in file_types
        ]:
            return f"lacks the columns {missing}"
        for name, declared_type in declared_types.items():
            try:
                actual_type = from_arrow_type(
                    file_types[name.lower()], True
                ).simpleString()
            except TypeError:
                actual_type = str(file_types[name.lower()])
            if not re.fullmatch(type_patterns[name], actual_type):
                return (
                    f"has the column {name} as {actual_type} instead of {declared_type}"
                )
        return None

    validate_udf = udf(
        lambda uri, content: find_schema_error(uri, content), "string"
    ).asNondeterministic()
    files = list_files(spark, path)
    for content in (lit(None).cast("binary"), col("content")):
        errors = files.select(
            validate_udf("file", content).alias("fault"), "file"
        ).dropna()
        first_error = errors.orderBy(
            col("fault") == _UNREADABLE_FOOTER_MESSAGE, "file"
        ).first()
        if first_error is None:
            return spark.read.schema(schema).parquet(path).select(*declared_types)
        if first_error.fault != _UNREADABLE_FOOTER_MESSAGE:
            break
    raise ValueError(f"{unquote(first_error.file)} {first_error.fault}")
