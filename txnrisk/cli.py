"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from txnrisk import plans, streaming
from txnrisk.session import create_session

Jobs = dict[str, Callable[..., DataFrame]]

_OPTION_TYPES = {"int": int, "float": float, "date": date.fromisoformat}


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> Jobs:
    """Discover the batch and streaming jobs for transaction data."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith("_sql"):
                jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(
    jobs: Jobs | None = None, program: str = "txnrisk"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of these jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--result",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    result = job(create_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    converter = _OPTION_TYPES.get(parameter.annotation, str)
    if isinstance(parameter.default, bool):
        command.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif isinstance(parameter.default, tuple):
        command.add_argument(
            option,
            type=type(parameter.default[0]),
            nargs="+",
            default=parameter.default,
        )
    elif parameter.default is parameter.empty:
        command.add_argument(option, type=converter, required=True)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        command.add_argument(
            option, type=converter, default=parameter.default, help=help_text
        )
