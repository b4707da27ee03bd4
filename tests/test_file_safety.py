"""Tests for loads with edge-case paths and files. All extracts and their errors are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapledger import NEWEST_RUN, Contract, LoadJob, cli
from snapledger.plans.intake import verify_written_counts
from snapledger.plans.results import ResultFiles
from snapledger.queries import checks, loads, get_reference_sql
from snapledger.sources.declared import read_parquet_with_schema
from snapledger.sources.files import publish_text
from tests import tables
from tests.compare import assert_matches_sql

PRICE_CONTRACT = Contract.of({"id": "long", "price": "double"}, ["id"])
MONDAY = datetime(2025, 6, 2)
TUESDAY = datetime(2025, 6, 3)
BOM = "\ufeff"


@pytest.fixture
def job(tmp_path):
    return LoadJob(
        PRICE_CONTRACT,
        *(str(tmp_path / root) for root in ("staging", "rejects", "results")),
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("staging_format", ["csv", "parquet"])
def test_staging_is_flat_for_many_files_under_long_paths(
    tiny_blocks, job, inbox, staging_format
):
    for i in range(40):
        folder = inbox.joinpath(*(f"level{level}={i:075}" for level in range(5)))
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(
            "".join(f"{key},{i}\n" for key in range(i + 1))
        )
    job = replace(job, staging_format=staging_format)
    run = job.run(tiny_blocks, f"{inbox}/*/*/*/*/*/*.csv", MONDAY, NEWEST_RUN)
    assert dict(run.read_result().select("id", "price").collect()) == {
        n: n for n in range(40)
    }
    staged_files = list(Path(run.staging.path).glob("[!._]*"))
    assert staged_files and all(
        file.suffix == f".{staging_format}" for file in staged_files
    )


def test_staging_preserves_empty_lines_and_embedded_boms(tiny_blocks, job, inbox):
    names = ["first", "", *(f"{BOM}{i:0100}" for i in range(60))]
    (inbox / "names.csv").write_text("\n".join(names))
    job = replace(job, contract=Contract.of({"name": "string"}, ["name"]))
    run = job.run(tiny_blocks, str(inbox), MONDAY)
    assert sorted(row.name for row in run.read_result().collect()) == sorted(names)


@pytest.mark.parametrize(
    "query", [checks.validate_extracts, loads.daily_load_csv, loads.replay_daily_loads]
)
def test_line_with_bom_is_invalid_at_any_position(spark, tmp_path, query):
    lines = product((MONDAY, TUESDAY), (f"{BOM}1,A,x,1", "1,A,y,2", f"{BOM}2,A,z,3"))
    input_rows = [
        (n, day.date(), "s", "f", MONDAY, line) for n, (day, line) in enumerate(lines)
    ]
    run_name = "2025_06_01_00_00_00"
    run_tables = {
        "run_folders": [(run_name, True)],
        "run_lines": [(1, run_name, f"{BOM}1,A,w,9")],
    }
    data_dir = tables.write(tmp_path, {"product_lines": input_rows, **run_tables})
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


def test_written_count_mismatch_raises(spark, site):
    schema = "extract_date date, good boolean, line string"
    validated_df = tables.make_df(spark, schema, [(MONDAY, True, "")])
    publish_text(validated_df.limit(0), site / "staging", ["extract_date"])
    publish_text(validated_df, site / "rejects", ["extract_date"])
    with pytest.raises(RuntimeError, match="disagree"):
        verify_written_counts(validated_df, site)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": pa.array([], pa.int64())}, r"b.parquet lacks .*price"),
        ({"id": [2], "price": ["1.5"]}, "b.parquet has the column price as string"),
        (None, "b.parquet has no Parquet footer"),
    ],
)
def test_parquet_schema_mismatch_or_corrupt_file_raises(
    spark, inbox, columns, complaint
):
    pq.write_table(
        pa.table({"ID": pa.array([1], pa.int32()), "price": [1.0]}), inbox / "a.parquet"
    )
    assert read_parquet_with_schema(
        spark, str(inbox), PRICE_CONTRACT.schema
    ).collect() == [(1, 1.0)]
    (inbox / "b.parquet").write_text("no Parquet at all")
    if columns:
        pq.write_table(pa.table(columns), inbox / "b.parquet")
    with pytest.raises(ValueError, match=complaint):
        read_parquet_with_schema(spark, str(inbox), PRICE_CONTRACT.schema)


def test_parquet_footers_are_validated_in_one_spark_job(spark, inbox):
    for i in range(100):
        null_price_table = pa.table({"id": [i], "price": pa.nulls(1, pa.float64())})
        pq.write_table(null_price_table, inbox / f"{i}.parquet")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "footers")
    read_parquet_with_schema(spark, str(inbox), PRICE_CONTRACT.schema)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("footers")) == 1


def test_previous_parquet_rows_are_not_silently_dropped(spark, job, inbox, tmp_path):
    (inbox / "a.csv").write_text("1,1\n2,2")
    job = replace(job, result_format="parquet")
    previous_path = Path(job.run(spark, str(inbox), MONDAY).result.path)
    without_op = pq.read_table(previous_path).drop_columns("op")[:1]
    pq.write_table(without_op, previous_path / "z.parquet")
    with pytest.raises(ValueError, match=r"z.parquet lacks .*op"):
        job.run(spark, str(inbox), TUESDAY, str(previous_path))
    pq.write_table(
        without_op.append_column("op", pa.nulls(1, pa.string())),
        previous_path / "z.parquet",
    )
    run = job.run(spark, str(inbox), TUESDAY, str(previous_path))
    (quarantined_row,) = spark.read.text(run.unreadable_previous.path).collect()
    assert quarantined_row.value.endswith('"op":null}')


@pytest.mark.parametrize(
    "session, scans, shuffles", [("spark", 2, 2), ("strained_spark", 4, 3)]
)
def test_result_plan_scan_and_shuffle_counts(
    request, job, inbox, monkeypatch, session, scans, shuffles
):
    spark = request.getfixturevalue(session)
    plans = []
    (inbox / "a.csv").write_text("1,1\n" * 50 + "2,2")
    job = replace(job, always_typed=True)
    job.run(spark, str(inbox), MONDAY)

    def capture_plan(_, versions, folder):
        folder.create()
        plans.append(versions._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(ResultFiles, "write", capture_plan)
    job.run(spark, str(inbox), TUESDAY, NEWEST_RUN)
    counts = [
        plans[0].count(operator)
        for operator in ("FileScan", "Exchange hash", "partial_min_by")
    ]
    assert counts == [scans, shuffles, scans // 2]


def test_bundled_example_runs(spark, tmp_path, capsys):
    examples_dir = Path(__file__).parents[1] / "examples"
    root_args = [
        f"--{root}-root={tmp_path / root}" for root in ("staging", "reject", "result")
    ]
    common_args = [
        "load",
        f"--contract={examples_dir}/tools.txt",
        "--key=id",
        *root_args,
    ]
    cli.main(
        [*common_args, f"--input={examples_dir}/monday.csv", f"--run-time={MONDAY}"]
    )
    cli.main(
        [*common_args, f"--input={examples_dir}/tuesday.csv", "--against-newest-run"]
    )
    lines = spark.read.text(capsys.readouterr().out.splitlines()[-1]).collect()
    current_ops = {line[:3]: line[-1] for (line,) in lines if "9999-12-31" in line}
    assert current_ops == {"101": "U", "102": "U", "104": "I", "105": "D"}
