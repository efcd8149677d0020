"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import dataclasses
import inspect
import json
import sys
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tollbook.catalog import JOBS, REPORTS, JOBS_BY_CATEGORY, Job, get_job_summary
from tollbook.errors import DataError, StorageError, TollbookError
from tollbook.plans.loading.deliveries import read_delivery
from tollbook.plans.loading.reload import reload_model_from_csv
from tollbook.plans.loading.user_sql import run_sql
from tollbook.session import build_session
from tollbook.sources.account_ledger import read_account_history
from tollbook.sources.files import read_text
from tollbook.sources.inputs import open_inputs
from tollbook.sources.releases import Release, publishing
from tollbook.sources.scratch import temporary_scratch
from tollbook.streaming.live_tables import read_live_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 on a Tollbook or Spark analysis error."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (TollbookError, AnalysisException) as error:
        print(f"tollbook: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {get_job_summary(job)}")


def _run(arguments: argparse.Namespace) -> None:
    job = arguments.job
    spark = _create_session(arguments)
    source = open_inputs(spark, arguments.input)
    options = {
        option.name: _get_option_value(option, arguments)
        for option in _get_job_options(job)
    }
    with temporary_scratch(spark):
        if _publishes_output(job):
            result = job(spark, source, arguments.output, **options)
        elif arguments.output:
            with publishing(spark, arguments.output) as release:
                result = release.write(job.__name__, job(spark, source, **options))
        else:
            result = job(spark, source, **options)
        result.show(arguments.rows, truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    delivery_no = Release(spark, arguments.output).notes.get("live_delivery", 0) + 1
    with temporary_scratch(spark):
        records = read_delivery(spark, arguments.csv, delivery_no)
        report = reload_model_from_csv(
            spark, {"csv_records": records}, arguments.output
        )
    report.show(arguments.rows, truncate=False)
    if report.filter("accepted").isEmpty():
        raise DataError("the delivery was refused; see the table refused_records")


def _sql(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    script = read_text(spark, arguments.file)
    parameters = dict(arguments.parameters)
    with temporary_scratch(spark):
        results = run_sql(
            spark, arguments.input, script, arguments.output, parameters, REPORTS
        )
        for number, result in enumerate(results, start=1):
            print(f"statement {number}")
            result.show(arguments.rows, truncate=False)


def _account(arguments: argparse.Namespace) -> None:
    for df in read_account_history(
        _create_session(arguments), arguments.input, arguments.account_id
    ):
        df.show(arguments.rows, truncate=False)


def _show(arguments: argparse.Namespace) -> None:
    release = Release(_create_session(arguments), arguments.output)
    tables = ChainMap(read_live_tables(release), release)
    if arguments.table is None:
        summary = {
            "release": release.number,
            "tables": {table: release.folders(table) for table in release},
            "live_tables": sorted(tables.keys() - release.keys()),
            "attachments": release.attachments,
            "notes": release.notes,
        }
        print(json.dumps(summary, indent=2))
    elif arguments.table in tables:
        tables[arguments.table].show(arguments.rows, truncate=False)
    else:
        raise StorageError(f"{arguments.output} has no table {arguments.table}")


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_make_key_value_parser(str),
        metavar="KEY=VALUE",
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to print")

    parser = argparse.ArgumentParser(prog="tollbook")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND_OR_JOB")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    load = subparsers.add_parser(
        "load", parents=[common], help="load a folder of CSV files"
    )
    load.add_argument(
        "--csv", required=True, help="folder with <table>.csv for the ten tables"
    )
    load.add_argument("--output", required=True, help="folder to publish the book to")
    load.set_defaults(command=_load)

    sql = subparsers.add_parser(
        "sql", parents=[common], help="run a SQL file on published tables"
    )
    sql.add_argument("file")
    sql.add_argument(
        "--input", required=True, help="folder whose tables the statements name"
    )
    sql.add_argument("--output", help="folder to publish each statement's result to")
    _add_option(sql, "parameters", Mapping[str, str], None)
    sql.set_defaults(command=_sql)

    account = subparsers.add_parser(
        "account", parents=[common], help="show one merchant's history"
    )
    account.add_argument("account_id", type=int)
    account.add_argument(
        "--input", required=True, help="output of publish_account_ledger"
    )
    account.set_defaults(command=_account)

    show = subparsers.add_parser(
        "show", parents=[common], help="show what a folder has published"
    )
    show.add_argument("output")
    show.add_argument("table", nargs="?")
    show.set_defaults(command=_show)

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common], description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--input",
            nargs="+",
            required=True,
            help="folders or JSON files; earlier ones win",
        )
        job_parser.add_argument(
            "--output", required=_publishes_output(job), help="folder to publish to"
        )
        for option in _get_job_options(job):
            _add_option(job_parser, option.name, option.annotation, option.default)
        job_parser.set_defaults(command=_run, job=job)
    return parser


def _publishes_output(job: Job) -> bool:
    return job.__name__ not in REPORTS


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a CLI flag for a keyword argument. A settings dataclass expands to one flag per field."""
    flag = "--" + name.replace("_", "-")
    type_args = get_args(annotation)
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(parser, field.name, field.type, field.default)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Mapping:
        parser.add_argument(
            flag,
            nargs="+",
            default=[],
            type=_make_key_value_parser(type_args[1]),
            metavar="KEY=VALUE",
        )
    else:
        value_type = type_args[0] if type_args else annotation
        parser.add_argument(
            flag,
            nargs="+" if get_origin(annotation) is Sequence else None,
            type=(
                value_type.fromisoformat
                if value_type in (date, datetime)
                else value_type
            ),
            default=default,
            help="default: %(default)s",
        )


def _get_option_value(
    option: inspect.Parameter, arguments: argparse.Namespace
) -> object:
    annotation = option.annotation
    if dataclasses.is_dataclass(annotation):
        return annotation(
            *(
                getattr(arguments, field.name)
                for field in dataclasses.fields(annotation)
            )
        )
    value = getattr(arguments, option.name)
    return dict(value) if get_origin(annotation) is Mapping else value


def _make_key_value_parser(
    convert: Callable[[str], object],
) -> Callable[[str], tuple[str, object]]:
    def key_value(text: str) -> tuple[str, object]:
        key, value = text.split("=", 1)
        return key, convert(value)

    return key_value
