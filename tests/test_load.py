"""End-to-end tests for the daily load using files on disk. All extracts and their errors are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapledger import NEWEST_RUN, Contract, LoadJob, LoadRun, backfill, cli
from snapledger.queries.checks.feeds import DETAILS_CONTRACT
from snapledger.session import run_concurrently
from snapledger.sources.runs import is_run_name
from tests.tables import OPEN_END_TIME

TOOLS_CONTRACT = Contract.of(
    {"id": "int", "prod": "string", "desc": "string", "price": "double"}, ["id"]
)
MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 6, day, 8, 30) for day in (2, 3, 4))
FIRST_EXTRACT = [
    '11,T,"saw",8.50',
    "12,T,file,3",
    "1x,T,rasp,2",
    "14,T,awl,1.005",
    "16,T,,9,,",
]
SECOND_EXTRACT = [
    '11,T,"saw",9.00',
    "12,T,file,3",
    '11,T,"saw",7',
    "14,T,awl,1.00",
    "17,T",
]


@pytest.fixture
def job(tmp_path):
    return LoadJob(
        TOOLS_CONTRACT,
        *(str(tmp_path / root) for root in ("staging", "rejects", "results")),
    )


@pytest.fixture
def deliver(tmp_path):
    def write_extract(name, lines):
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        return str(path)

    return write_extract


def read_sorted_lines(folder):
    files = Path(folder.path).rglob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def test_initial_and_incremental_load(spark, job, deliver):
    first_run = job.run(spark, deliver("1.csv", FIRST_EXTRACT), MONDAY)
    valid_lines = ['11,T,"saw",8.50', "12,T,file,3", "16,T,,9,,"]
    assert first_run.name == "2025_06_02_08_30_00"
    assert read_sorted_lines(first_run.staging) == valid_lines
    assert read_sorted_lines(first_run.rejects) == [
        "14,T,awl,1.005,error,price-double DataTypeError",
        "1x,T,rasp,2,error,id-int DataTypeError",
    ]
    insert_suffix = "2025-06-02_08:30:00,9999-12-31 23:59:59,I"
    assert read_sorted_lines(first_run.result) == [
        f"{line},{insert_suffix}" for line in valid_lines
    ]

    second_run = job.run(
        spark,
        deliver("2.csv", SECOND_EXTRACT),
        TUESDAY,
        f"{first_run.result.path}/*.csv",
    )
    open_interval = "2025-06-03_08:30:00,9999-12-31 23:59:59"
    closed_interval = "2025-06-03_08:30:00,2025-06-03_08:30:00"
    assert read_sorted_lines(second_run.rejects) == [
        "17,T,error,NO_COLUMN-column count doesnt match"
    ]
    assert read_sorted_lines(second_run.result) == [
        f'11,T,"saw",8.50,{closed_interval},U',
        f'11,T,"saw",9.00,{open_interval},U',
        f"12,T,file,3,{closed_interval},U",
        f"12,T,file,3,{open_interval},U",
        f"14,T,awl,1.00,{open_interval},I",
        f"16,T,,9,{closed_interval},U",
        f"16,T,,9,{open_interval},D",
    ]


@pytest.mark.parametrize(
    ("live_only", "ops"), [(True, {"U": 6}), (False, {"U": 12, "D": 2})]
)
def test_third_run_doubles_rows_only_if_closed_rows_are_included(
    spark, job, deliver, live_only, ops
):
    second_path = deliver("2.csv", SECOND_EXTRACT)
    extracts = {
        MONDAY: deliver("1.csv", FIRST_EXTRACT),
        TUESDAY: second_path,
        WEDNESDAY: second_path,
    }
    third_run = backfill(spark, replace(job, live_only=live_only), extracts)[-1]
    assert Counter(line[-1] for line in read_sorted_lines(third_run.result)) == ops


def test_results_match_across_formats_for_all_types(spark, tmp_path, deliver):
    template = "{},a b,5,0.007,2.5,{},TRUE,2024-02-29,2024-03-10T03:30:00.250+01:00"
    rows_by_day = {
        MONDAY: [(1, "1e7"), (2, "4")],
        TUESDAY: [(3, "5"), (1, "6"), (1, "7")],
    }
    csv_paths = {
        day: deliver(
            f"{day:%a}.csv", [template.format(*row) for row in rows_by_day[day]]
        )
        for day in rows_by_day
    }

    def make_job(*formats):
        roots = (str(tmp_path / "-".join(formats) / root) for root in "abc")
        return LoadJob(DETAILS_CONTRACT, *roots, *formats)

    conversion_job = make_job("csv", "parquet", "parquet", "csv")
    conversion_runs = {
        day: conversion_job.run(spark, csv_paths[day], day) for day in rows_by_day
    }
    parquet_paths = {day: run.result.path for day, run in conversion_runs.items()}

    def run_backfill(formats):
        runs = backfill(
            spark,
            make_job(*formats),
            parquet_paths if formats[0] == "parquet" else csv_paths,
        )
        return sorted(runs[-1].read_result().collect())

    combinations = [*product(["csv", "parquet"], repeat=3), ("quoted_csv",) * 3]
    results = run_concurrently(
        spark, [partial(run_backfill, formats) for formats in combinations]
    )
    assert [(row.id, row.price, row.valid_to, row.op) for row in results[0]] == [
        (1, 6, OPEN_END_TIME, "U"),
        (1, 1e7, TUESDAY, "U"),
        (2, 4, TUESDAY, "U"),
        (2, 4, OPEN_END_TIME, "D"),
        (3, 5, OPEN_END_TIME, "I"),
    ]
    assert results[0][0].edited_at == datetime(2024, 3, 10, 2, 30, 0, 250000)
    assert all(result == results[0] for result in results)


@pytest.mark.parametrize("staging_format", ["csv", "parquet"])
def test_dedup_keeps_first_line_across_folders_files_and_blocks(
    tiny_blocks, job, deliver, staging_format
):
    line_counts = {"a/2.csv": 30, "a/2.csv.more": 400, "b/1 é.csv": 200}
    lines = [
        f"{i * 7 % (i // 3 + 1)},T,x,{i}" for i in range(sum(line_counts.values()))
    ]
    remaining = iter(lines)
    for name, n_lines in line_counts.items():
        input_dir = Path(
            deliver(name, [next(remaining) for _ in range(n_lines)])
        ).parents[1]
    job = replace(job, staging_format=staging_format)
    run = job.run(tiny_blocks, f"{input_dir}/*/*", MONDAY, NEWEST_RUN)
    first_positions = {
        int(line.split(",")[0]): int(line.split(",")[3]) for line in reversed(lines)
    }
    assert dict(run.read_result().select("id", "price").collect()) == first_positions


@pytest.mark.parametrize(("always_typed", "ops"), [(False, "DIU"), (True, "UU")])
def test_keys_match_as_text_unless_typed(spark, job, deliver, always_typed, ops):
    extracts = {
        MONDAY: deliver("1.csv", ["07,T,x,1"]),
        TUESDAY: deliver("2.csv", ["7,T,x,1"]),
    }
    second_run = backfill(spark, replace(job, always_typed=always_typed), extracts)[-1]
    assert sorted(line[-1] for line in read_sorted_lines(second_run.result)) == list(
        ops
    )


def test_composite_keys_are_not_concatenated(spark, job, deliver):
    job = replace(job, contract=Contract.of({"a": "string", "b": "string"}, ["a", "b"]))
    run = job.run(
        spark, deliver("1.csv", ["a-b,c", "a,b-c", ",c", "a,b-c"]), MONDAY, NEWEST_RUN
    )
    assert len(read_sorted_lines(run.result)) == 3


def test_embedded_delimiter_is_rejected_for_unquoted_csv_output(spark, job, deliver):
    extract_path = deliver("1.csv", ['1,T,"a,b",2', '2,T,"a""b",2'])
    run = replace(job, input_format="quoted_csv").run(spark, extract_path, MONDAY)
    assert read_sorted_lines(run.rejects) == [
        '1,T,"a,b",2,error,desc-string DelimiterError'
    ]
    assert [row.desc for row in run.read_result().collect()] == ['a"b']


def test_malformed_previous_lines_are_quarantined(spark, job, deliver):
    previous_path = deliver(
        "old.csv", ["5,T,x,1,2025-06-01_00:00:00,9999-12-31 23:59:59,I", "6,T,x"]
    )
    mtimes_before = get_file_mtimes(Path(previous_path).parent)
    run = job.run(spark, deliver("new/1.csv", []), MONDAY, previous_path)
    assert read_sorted_lines(run.unreadable_previous) == ["6,T,x"]
    assert [line[-1] for line in read_sorted_lines(run.result)] == ["U", "D"]
    assert mtimes_before.items() <= get_file_mtimes(Path(previous_path).parent).items()


def test_single_file_option_writes_one_file(tiny_blocks, job, deliver):
    extract_path = deliver("1.csv", [f"{key},T,x,1" for key in range(300)])
    run = replace(job, single_file=True).run(tiny_blocks, extract_path, MONDAY)
    assert len(list(Path(run.result.path).glob("*.csv"))) == 1
    assert len(read_sorted_lines(run.result)) == 300


def test_interrupted_run_resumes_from_staging(spark, job, deliver, tmp_path):
    job.run(spark, deliver("1.csv", FIRST_EXTRACT), MONDAY)
    interrupted_run = LoadRun(spark, job, TUESDAY)
    interrupted_run.stage(deliver("2.csv", SECOND_EXTRACT))
    interrupted_run.write_result(NEWEST_RUN)
    expected = read_sorted_lines(interrupted_run.result)
    assert len(expected) == 7 and not interrupted_run.result.is_finished()

    staging_mtimes = get_file_mtimes(job.staging_root)
    resumed_run = job.run(spark, str(tmp_path / "no longer there"), TUESDAY, NEWEST_RUN)
    assert (
        read_sorted_lines(resumed_run.result) == expected
        and resumed_run.result.is_finished()
    )
    assert get_file_mtimes(job.staging_root) == staging_mtimes
    assert (
        len(list(Path(job.result_root).glob(f".{resumed_run.name}.unfinished-*"))) == 1
    )

    completed_mtimes = get_file_mtimes(tmp_path)
    job.run(spark, str(tmp_path / "no longer there"), TUESDAY, NEWEST_RUN)
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_backdated_run_warns_when_compared_with_later_run(spark, job, deliver, caplog):
    extract_path = deliver("1.csv", FIRST_EXTRACT)
    job.run(spark, extract_path, TUESDAY)
    job.run(spark, extract_path, MONDAY, NEWEST_RUN)
    assert "is compared with the later run 2025_06_03_08_30_00" in caplog.text


def test_reads_gzip_file_with_crlf_and_bom(spark, job, tmp_path):
    extract_path = tmp_path / "1.csv.gz"
    extract_path.write_bytes(
        gzip.compress("1,T,x,2\r\n1,T,x,3\r\n".encode("utf-8-sig"))
    )
    run = job.run(spark, str(extract_path), MONDAY, NEWEST_RUN)
    assert run.read_result().select("id", "price").collect() == [(1, 2)]


def test_restarted_backfill_skips_completed_runs(spark, job, deliver, tmp_path):
    extracts = {
        MONDAY: deliver("1.csv", FIRST_EXTRACT),
        TUESDAY: deliver("2.csv", SECOND_EXTRACT),
    }
    backfill(spark, job, extracts)
    completed_mtimes = get_file_mtimes(tmp_path)
    runs = backfill(spark, job, {**extracts, WEDNESDAY: extracts[MONDAY]})
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert [len(read_sorted_lines(run.result)) for run in runs] == [3, 7, 7]


def test_parquet_file_missing_declared_column_raises(spark, job, tmp_path):
    input_dir = tmp_path / "in box+"
    input_dir.mkdir()
    row = {
        "id": pa.array([1], pa.int32()),
        "prod": ["T"],
        "desc": pa.array([None], pa.string()),
    }
    pq.write_table(pa.table({**row, "price": [1.0]}), input_dir / "a.parquet")
    pq.write_table(pa.table(row), input_dir / "b.parquet")
    job = replace(job, input_format="parquet")
    with pytest.raises(ValueError, match=r"b.parquet lacks .*price"):
        job.run(spark, str(input_dir), MONDAY)
    assert not Path(job.staging_root).exists() and not Path(job.reject_root).exists()
    assert read_sorted_lines(
        job.run(spark, str(input_dir / "a.parquet"), MONDAY).rejects
    ) == ['{"id":1,"prod":"T","desc":null,"price":1.0},error,desc-string DataTypeError']


def test_previous_parquet_missing_audit_columns_raises(spark, job, deliver):
    job = replace(job, staging_format="parquet", result_format="parquet")
    extract_path = deliver("1.csv", FIRST_EXTRACT)
    staging_path = job.run(spark, extract_path, MONDAY).staging.path
    with pytest.raises(ValueError, match="valid_from"):
        job.run(spark, extract_path, TUESDAY, staging_path)


@pytest.mark.parametrize(
    "settings",
    [
        {"input_format": "xml"},
        {"result_format": "CSV"},
        {"change_type": "scdtype1"},
        {"contract": Contract.of({"id": "int"})},
        {"contract": Contract.of({"op": "int"}, ["op"]), "always_typed": True},
        {"staging_root": "/same", "result_root": "/same/"},
    ],
)
def test_invalid_settings_fail_fast(job, settings):
    with pytest.raises(ValueError):
        replace(job, **settings)


def test_run_name_must_be_valid_timestamp_in_exact_format():
    invalid_names = ["2025_02_30_00_00_00", "2025_2_3_0_0_0", ".2025_02_03_00_00_00"]
    invalid_names += ["2025_02_03_00_00_61", "2025_02_03_00_00_00 copy"]
    assert is_run_name("2024_02_29_23_59_59") and not any(
        map(is_run_name, invalid_names)
    )


def test_cli_runs_consecutive_loads(spark, deliver, tmp_path, capsys):
    contract_path = deliver(
        "tools.txt", ["id=int", "prod=string", "desc=string", "price=decimal"]
    )
    root_args = [
        f"--{root}-root={tmp_path / root}" for root in ("staging", "reject", "result")
    ]
    common_args = [
        "load",
        "--contract",
        contract_path,
        "--key",
        "id",
        "--result-format=parquet",
        *root_args,
    ]
    cli.main(
        [
            *common_args,
            "--input",
            deliver("1.csv", FIRST_EXTRACT),
            "--run-time",
            str(MONDAY),
        ]
    )
    cli.main(
        [
            *common_args,
            "--input",
            deliver("2.csv", SECOND_EXTRACT),
            "--against-newest-run",
        ]
    )
    result_paths = capsys.readouterr().out.splitlines()
    assert [spark.read.parquet(path).count() for path in result_paths] == [3, 7]
