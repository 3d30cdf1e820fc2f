"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from vigilmesh.catalog import FOLDER_JOBS, TABLE_JOBS
from vigilmesh.errors import InputError
from vigilmesh.session import build_session

Job = Callable[..., DataFrame]

_JOBS = (*FOLDER_JOBS, *TABLE_JOBS)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = _JOBS) -> None:
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vigilmesh").setLevel(logging.INFO)
    try:
        arguments = get_job_arguments(options)
        spark = build_session(options.master)
        result = options.job(spark, **arguments)
    except InputError as error:
        raise SystemExit(f"vigilmesh: {error}") from error
    if options.result:
        result.write.parquet(options.result)
        result = spark.read.parquet(options.result)
    result.show(options.show, truncate=60)


def build_parser(jobs: Sequence[Job] = _JOBS) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--result", metavar="FOLDER", help="a new folder for the whole result"
    )
    common.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="vigilmesh", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%").replace("``", "")
        command = commands.add_parser(
            job.__name__,
            parents=[common],
            help=summary,
            description=description.replace("``", ""),
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments, grouping config options into their dataclass."""
    option_values = vars(options)
    return {
        p.name: (
            replace(
                p.default,
                **{
                    field.name: option_values[field.name] for field in fields(p.default)
                },
            )
            if is_dataclass(p.default)
            else option_values[p.name]
        )
        for p in _get_job_parameters(options.job)
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    command: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    if kind is bool:
        command.add_argument(flag, action="store_true")
    elif get_origin(kind) is tuple:
        parse_values = partial(_separated, get_args(kind)[0])
        command.add_argument(flag, type=parse_values, default=default, metavar="A,B")
    elif default is inspect.Parameter.empty:
        command.add_argument(flag, type=kind, required=True, metavar="FOLDER")
    else:
        help_text = None if default is None else "default: %(default)s"
        command.add_argument(
            flag, type=(get_args(kind) or [kind])[0], default=default, help=help_text
        )


def _separated(kind: type, text: str) -> tuple:
    return tuple(kind(value) for value in text.split(",") if value)
