"""Pass texts to NumPy code on the executors, in chunks that limit memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most `chunk_bytes` excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap a function over arrays as an Arrow UDF that returns a struct matching `schema_ddl`.

    `func` receives a chunk of texts as bytes, then the matching rows of any extra columns, and
    returns a sequence of values for each field. Only those columns leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def analyse_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in pieces(columns[0]):
            outputs = func(*(column[chunk] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_type)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Catalyst does not copy the call into each filter on its result.
    udf = arrow_udf(analyse_batch, schema).asNondeterministic()
    return lambda text, *extra_cols: udf(encode_utf8(text), *extra_cols)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a struct column with one column per field."""
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: col(col_name)[field] for field in fields}).drop(
        col_name
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
