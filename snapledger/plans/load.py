"""The daily file-to-file load job.

    1. stage     extract -> validate -+-> valid rows ------------> <staging root>/<run>/
                                      +-> invalid rows, reasons -> <reject root>/<run>/

    2. compare   staging -> deduplicate by key -+
                                                +-> changelog -> <result root>/<run>/
                 previous result ---------------+

Each folder is written once and then marked finished, so restarting a run repeats only the
steps that did not complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from snapledger.contract import Contract
from snapledger.functions.fields import to_json_record
from snapledger.operators import changelog, result_lines, validation
from snapledger.operators.dedup import first_values_per_key
from snapledger.plans.results import ComparisonBaseline, ResultFiles
from snapledger.session import run_concurrently
from snapledger.sources import files, staging
from snapledger.sources.declared import read_parquet_with_schema
from snapledger.sources.files import CSV, FORMATS, PARQUET, QUOTED_CSV
from snapledger.sources.folders import Folder
from snapledger.sources.runs import newest_run, format_run_name

CHANGE_TYPES = ("scdtype2",)

_log = logging.getLogger(__name__)


class PreviousOutputLookup(Enum):
    """Strategies for locating the previous output without an explicit path."""

    NEWEST_RUN = "the newest finished run under the result root, other than this one"


NEWEST_RUN = PreviousOutputLookup.NEWEST_RUN
PreviousOutput = str | PreviousOutputLookup | None


@dataclass(frozen=True)
class LoadJob:
    """Load configuration for one feed. Invalid settings raise `ValueError` on construction.

    Attributes:
        input_format, staging_format, result_format: `csv` (split on every comma; quotes are
            literal characters), `quoted_csv` or `parquet`.
        previous_format: the format of the previous output, if it differs from `result_format`.
        live_only: compare against only the previous output's open, non-deleted rows. If False,
            closed rows and deletes are included, and the result doubles with every run.
        always_typed: match keys by typed value (07 equals 7), even if every format is `csv`.
            Otherwise, an all-`csv` job preserves the raw lines and matches keys as strings.
        single_file: write the result as a single file, using a single task.
    """

    contract: Contract
    staging_root: str
    reject_root: str
    result_root: str
    input_format: str = CSV
    staging_format: str = CSV
    result_format: str = CSV
    previous_format: str | None = None
    change_type: str = CHANGE_TYPES[0]
    live_only: bool = True
    always_typed: bool = False
    single_file: bool = False

    def __post_init__(self) -> None:
        if unknown_formats := self._formats - set(FORMATS):
            raise ValueError(
                f"formats {sorted(unknown_formats)} are not among {FORMATS}"
            )
        if self.change_type not in CHANGE_TYPES:
            raise ValueError(
                f"change type {self.change_type!r} is not one of {CHANGE_TYPES}"
            )
        if not self.contract.keys:
            raise ValueError("change capture needs a contract with key columns")
        roots = (self.staging_root, self.reject_root, self.result_root)
        if len({root.rstrip("/") for root in roots}) < len(roots):
            raise ValueError(
                "staging, rejects and results each need a root of their own"
            )
        if self.is_typed:
            self.contract.require_free_names()

    @property
    def _formats(self) -> set[str]:
        previous_format = self.previous_format or self.result_format
        return {
            self.input_format,
            self.staging_format,
            self.result_format,
            previous_format,
        }

    @property
    def is_typed(self) -> bool:
        """Whether rows are compared as typed columns rather than kept as raw lines."""
        return self.always_typed or self._formats != {CSV}

    @property
    def result_files(self) -> ResultFiles:
        return ResultFiles(self.contract, self.result_format, self.is_typed)

    @property
    def previous_files(self) -> ResultFiles:
        contract = self.contract
        if self.input_format == PARQUET:
            # Relax the text format rules, since typed input was never validated against them.
            contract = contract.with_rules(limit_digits=False, true_only=False)
        return ResultFiles(
            contract, self.previous_format or self.result_format, self.is_typed
        )

    def run(
        self,
        spark: SparkSession,
        input_path: str,
        run_time: datetime,
        previous: PreviousOutput = None,
    ) -> LoadRun:
        """Load one extract. Rerunning a finished run is a no-op.

        Args:
            input_path: a path or glob. Deduplication keeps the first row per key, with files
                ordered by name.
            run_time: used for the run's folder names and row timestamps, truncated to seconds.
            previous: a path or glob of the previous output, `NEWEST_RUN`, or None for an initial
                load, which marks every valid row as an insert.
        """
        run = LoadRun(spark, self, run_time)
        if not run.result.is_finished():
            run.stage(input_path)
            run.write_result(previous)
            run.result.mark_finished()
        return run

    def read_results(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read this job's results as the contract's typed columns plus the audit columns."""
        return self.result_files.read(spark, *paths)


class LoadRun:
    """A single job run, exposing its folders and steps so callers can schedule steps separately."""

    def __init__(self, spark: SparkSession, job: LoadJob, run_time: datetime) -> None:
        self.spark = spark
        self.job = job
        self.run_time = run_time.replace(microsecond=0, tzinfo=None)
        self.name = format_run_name(run_time)
        self.staging = Folder(spark, job.staging_root) / self.name
        self.rejects = Folder(spark, job.reject_root) / self.name
        self.unreadable_previous = (
            Folder(spark, job.reject_root) / "previous" / self.name
        )
        self.result = Folder(spark, job.result_root) / self.name

    def stage(self, input_path: str) -> None:
        """Validate the input and route each row to either staging or rejects, never both."""
        if self.staging.is_finished() and self.rejects.is_finished():
            return
        input_df = self._scan(input_path)
        valid_df = self._check(staging.with_input_order(input_df, input_path)).filter(
            validation.is_valid_row()
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.staging.write_once(
                    lambda _: self._write_staging(valid_df)
                ),
                lambda: files.publish_text(
                    validation.rejects(self._check(input_df)), self.rejects
                ),
            ],
        )

    def write_result(self, previous: PreviousOutput) -> None:
        """Write the changelog for the staged rows. The caller must mark the result finished."""
        if not self.staging.is_finished() or self.result.is_finished():
            raise RuntimeError(f"run {self.name} is not between staging and its result")
        self.result.set_aside()
        staged_df = self.read_staging()
        if previous is None:
            self._write(
                changelog.build_initial_load(
                    staged_df.drop(*staging.INPUT_ORDER), self.run_time
                )
            )
        else:
            self._compare(staged_df, previous)

    def read_staging(self) -> DataFrame:
        """Read the staged rows as typed columns or keyed lines, including `staging.INPUT_ORDER`."""
        job = self.job
        if job.staging_format == PARQUET:
            return staging.read_staged_parquet(self.staging, job.contract.schema)
        lines_df = staging.read_staged_lines(self.staging)
        if job.staging_format == QUOTED_CSV:
            split_df = validation.with_fields(lines_df, quoted=True)
        else:
            # Preserve trailing empty fields, since a serialized row may end in an empty string.
            split_df = lines_df.withColumn("fields", split("line", ","))
        if job.is_typed:
            return split_df.select(
                *validation.parse_typed_columns(job.contract), *staging.INPUT_ORDER
            )
        return result_lines.to_keyed_lines(
            split_df, job.contract, col("line"), *staging.INPUT_ORDER
        )

    def read_result(self) -> DataFrame:
        """Read this run's result as the contract's typed columns plus the audit columns."""
        return self.job.read_results(self.spark, self.result.path)

    def _scan(self, input_path: str) -> DataFrame:
        if self.job.input_format == PARQUET:
            return read_parquet_with_schema(
                self.spark, input_path, self.job.contract.schema
            )
        return files.read_lines(self.spark, input_path)

    def _check(self, input_df: DataFrame) -> DataFrame:
        """Return the input with `reasons`, `line` for reject output, and typed columns if needed."""
        job = self.job
        validate = (
            self._check_parquet if job.input_format == PARQUET else self._check_text
        )
        checked_df = validate(input_df)
        if serialized_formats := {job.staging_format, job.result_format} - {
            PARQUET,
            job.input_format,
        }:
            delimiters = ",\r\n" if CSV in serialized_formats else "\r\n"
            checked_df = validation.check_writable(checked_df, job.contract, delimiters)
        return checked_df

    def _check_parquet(self, df: DataFrame) -> DataFrame:
        contract = self.job.contract
        checked_df = validation.check_rows(df, contract)
        return checked_df.withColumn("line", to_json_record(*contract.names))

    def _check_text(self, lines_df: DataFrame) -> DataFrame:
        job = self.job
        checked_df = validation.check_lines(
            lines_df,
            job.contract,
            quoted=job.input_format == QUOTED_CSV,
            for_typing=job.is_typed,
        )
        return (
            validation.with_typed_columns(checked_df, job.contract)
            if job.is_typed
            else checked_df
        )

    def _write_staging(self, valid_df: DataFrame) -> None:
        job = self.job
        if job.staging_format == PARQUET:
            staging.stage_parquet(valid_df, job.contract.names, self.staging)
            return
        line = col("line")
        if job.staging_format != job.input_format:
            line = validation.serialize_row(
                job.contract, job.staging_format == QUOTED_CSV
            )
        is_single_text_field = [
            field.type.is_text for field in job.contract.fields
        ] == [True]
        staging.stage_lines(
            valid_df, line, self.staging, may_be_empty=is_single_text_field
        )

    def _compare(
        self, staged_df: DataFrame, previous: str | PreviousOutputLookup
    ) -> None:
        job = self.job
        keys = (
            job.contract.keys
            if job.is_typed
            else result_lines.get_text_key_names(job.contract)
        )
        incoming_df = first_values_per_key(staged_df, keys, staging.INPUT_ORDER)
        if previous_path := self._locate(previous):
            previous_df, malformed_df = job.previous_files.read_previous(
                self.spark, previous_path, job.live_only
            )
        else:
            previous_df, malformed_df = ComparisonBaseline(incoming_df.limit(0))
        writes = [
            lambda: self._write(
                changelog.build_changelog(previous_df, incoming_df, keys, self.run_time)
            )
        ]
        if malformed_df is not None:
            writes.append(
                lambda: files.publish_text(malformed_df, self.unreadable_previous)
            )
        run_concurrently(self.spark, writes)

    def _locate(self, previous: str | PreviousOutputLookup) -> str | None:
        if previous is not NEWEST_RUN:
            return previous
        latest_run = newest_run(
            Folder(self.spark, self.job.result_root), other_than=self.name
        )
        if latest_run and latest_run.name > self.name:
            _log.warning(
                "run %s is compared with the later run %s", self.name, latest_run.name
            )
        return latest_run.path if latest_run else None

    def _write(self, versions_df: DataFrame) -> None:
        if self.job.single_file:
            versions_df = versions_df.repartition(1)
        self.job.result_files.write(versions_df, self.result)
