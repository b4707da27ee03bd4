"""The command line: run one daily load, or one of the ready-made queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from inspect import signature

from snapledger.contract import Contract
from snapledger.field_types import Rules
from snapledger.plans.load import CHANGE_TYPES, NEWEST_RUN, LoadJob
from snapledger.queries import get_all_queries
from snapledger.session import start_session
from snapledger.sources.files import CSV, FORMATS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="snapledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", help="validate an extract and write its change log"
    )
    load.set_defaults(command=_run_load)
    load.add_argument("--input", required=True, help="path or glob of the extract")
    load.add_argument(
        "--contract", required=True, help="file with one name=type line per column"
    )
    load.add_argument("--key", required=True, nargs="+", help="the key columns")
    for root in ("staging", "reject", "result"):
        load.add_argument(
            f"--{root}-root", required=True, help=f"gets a {root} folder per run"
        )
    for step in ("input", "staging", "result"):
        load.add_argument(f"--{step}-format", choices=FORMATS, default=CSV)
    previous_group = load.add_mutually_exclusive_group()
    previous_group.add_argument(
        "--previous", help="path or glob of the previous output"
    )
    previous_group.add_argument(
        "--against-newest-run",
        dest="previous",
        action="store_const",
        const=NEWEST_RUN,
        help="find the previous output under the result root; with neither, this is a first load",
    )
    load.add_argument(
        "--previous-format", choices=FORMATS, help="default: the result format"
    )
    load.add_argument("--change-type", choices=CHANGE_TYPES, default=CHANGE_TYPES[0])
    load.add_argument(
        "--run-time", type=datetime.fromisoformat, help="repeat it to resume a run"
    )
    load.add_argument(
        "--all-previous-rows", action="store_true", help="closed and deleted too"
    )
    load.add_argument(
        "--typed", action="store_true", help="match CSV keys by value, not as text"
    )
    load.add_argument(
        "--true-only", action="store_true", help="reject false as a boolean"
    )
    load.add_argument(
        "--java-patterns", action="store_true", help="use Java date patterns"
    )
    load.add_argument(
        "--single-file", action="store_true", help="write one result file"
    )

    query = commands.add_parser(
        "query", help="run a ready-made query over the product tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    query.add_argument(
        "--model-root", help="where a learning query keeps its model for later runs"
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run_load(options: Namespace) -> None:
    spark = start_session()
    contract_row = spark.read.text(options.contract, wholetext=True).first()
    rules = Rules(true_only=options.true_only, java_patterns=options.java_patterns)
    job = LoadJob(
        Contract.from_text(
            contract_row.value if contract_row else "", options.key, rules
        ),
        options.staging_root,
        options.reject_root,
        options.result_root,
        input_format=options.input_format,
        staging_format=options.staging_format,
        result_format=options.result_format,
        previous_format=options.previous_format,
        change_type=options.change_type,
        live_only=not options.all_previous_rows,
        always_typed=options.typed,
        single_file=options.single_file,
    )
    run_time = options.run_time or datetime.now()
    print(job.run(spark, options.input, run_time, options.previous or None).result.path)


def _run_query(options: Namespace) -> None:
    query = get_all_queries()[options.name]
    model_kwargs = {"model_root": options.model_root} if options.model_root else {}
    if model_kwargs and "model_root" not in signature(query).parameters:
        raise ValueError(f"{options.name} keeps no model")
    result = query(start_session(), options.data_dir, **model_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{query.__doc__}" for name, query in get_all_queries().items()
        )
    )
