"""Write the daily load's result files and read them back as the baseline for a later run."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, size

from snapledger.contract import Contract
from snapledger.functions.columns import any_of
from snapledger.functions.fields import to_json_record
from snapledger.operators import result_lines, validation
from snapledger.operators.changelog import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    is_live,
    drop_audit_columns,
)
from snapledger.sources import files
from snapledger.sources.declared import read_parquet_with_schema
from snapledger.sources.files import PARQUET, QUOTED_CSV
from snapledger.sources.folders import Folder


class ComparisonBaseline(NamedTuple):
    """The rows to compare against and, where applicable, the lines that could not be parsed."""

    rows: DataFrame
    unreadable: DataFrame | None = None


@dataclass(frozen=True)
class ResultFiles:
    """Reader and writer for version rows in one file format, as typed columns or keyed lines."""

    contract: Contract
    file_format: str
    typed: bool

    def write(self, versions_df: DataFrame, output_dir: Folder) -> None:
        if self.file_format == PARQUET:
            files.write_parquet(versions_df, output_dir)
            return
        quoted = self.file_format == QUOTED_CSV
        payload = (
            validation.serialize_row(self.contract, quoted)
            if self.typed
            else col("line")
        )
        files.write_csv(
            versions_df.select(result_lines.format_result_line(payload).alias("line")),
            output_dir,
        )

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read all rows as the contract's typed columns plus the audit columns."""
        if self.file_format == PARQUET:
            df = spark.read.schema(f"{self.contract.schema}, {AUDIT_SCHEMA}").parquet(
                *paths
            )
            return df.select(*self.contract.names, *AUDIT_COLUMNS)
        lines_df = self._split_lines(spark, *paths)
        return lines_df.select(
            *validation.parse_typed_columns(self.contract), *AUDIT_COLUMNS
        )

    def read_previous(
        self, spark: SparkSession, path: str, live_only: bool
    ) -> ComparisonBaseline:
        """Read a previous result without its audit columns, optionally keeping only live rows."""
        if self.file_format == PARQUET:
            return self._read_previous_parquet(spark, path, live_only)

        lines_df = self._split_lines(spark, path)
        contract = self.contract
        is_complete = col("whole") if live_only else size("fields") >= contract.width
        filtered_df = lines_df.filter("live" if live_only else is_complete)
        if not self.typed:
            baseline_df = result_lines.to_keyed_lines(
                filtered_df, contract, result_lines.payload(contract)
            )
            return ComparisonBaseline(baseline_df, lines_df.filter(~is_complete))
        has_valid_types = validation.type_reasons(contract, for_typing=True).isNull()
        baseline_df = filtered_df.filter(has_valid_types).select(
            *validation.parse_typed_columns(contract)
        )
        return ComparisonBaseline(
            baseline_df, lines_df.filter(~(is_complete & has_valid_types))
        )

    def _read_previous_parquet(
        self, spark: SparkSession, path: str, live_only: bool
    ) -> ComparisonBaseline:
        df = read_parquet_with_schema(
            spark, path, f"{self.contract.schema}, {AUDIT_SCHEMA}"
        )
        if not live_only:
            return ComparisonBaseline(drop_audit_columns(df))
        is_malformed = any_of(isnull(name) for name in AUDIT_COLUMNS)
        malformed_df = df.filter(is_malformed).select(
            to_json_record(*df.columns).alias("line")
        )
        return ComparisonBaseline(
            drop_audit_columns(df.filter(is_live() & ~is_malformed)), malformed_df
        )

    def _split_lines(self, spark: SparkSession, *paths: str) -> DataFrame:
        lines_df = files.read_lines(spark, *paths)
        return result_lines.with_audit_columns(
            lines_df, self.contract, self.file_format == QUOTED_CSV
        )
