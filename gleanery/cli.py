"""Command-line interface to list, describe and run jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from gleanery import plans
from gleanery.session import build_session

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_jobs() -> dict[str, dict[str, Job]]:
    """Return the jobs in each ``plans`` subpackage and in ``streaming``, grouped by package."""
    packages = [
        f"{plans.__name__}.{m.name}"
        for m in pkgutil.iter_modules(plans.__path__)
        if m.ispkg
    ]
    packages.append("gleanery.streaming")
    return {
        package.rpartition(".")[2]: get_module_jobs(import_module(f"{package}.jobs"))
        for package in packages
    }


def parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, where the value is JSON, an ISO date or datetime, ``@module:attribute`` or plain text."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, _parse_value(json.loads(value))
    except json.JSONDecodeError:
        return name, _parse_value(value)


def _parse_value(value: object) -> object:
    if isinstance(value, list):
        return [_parse_value(item) for item in value]
    if not isinstance(value, str):
        return value
    if value.startswith("@"):
        return pkgutil.resolve_name(value[1:])
    if iso_match := re.fullmatch(r"\d{4}-\d\d-\d\d(T[\d:.]+)?", value):
        return (datetime if iso_match[1] else date).fromisoformat(value)
    return value


def main(
    argv: Sequence[str] | None = None, subjects: dict[str, dict[str, Job]] | None = None
) -> None:
    subjects = subjects or discover_jobs()
    jobs = {
        name: job
        for subject_jobs in subjects.values()
        for name, job in subject_jobs.items()
    }
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    subparsers.add_parser("describe", help="show a job's options").add_argument(
        "job", choices=jobs, metavar="JOB"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("input", help="the folder of input tables or files")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=parse_option,
        metavar="NAME=VALUE",
        help=parse_option.__doc__,
    )
    run_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of previewing it",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for subject, subject_jobs in subjects.items():
            print(subject)
            for name, job in subject_jobs.items():
                print(f"  {name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    job, signature = jobs[args.job], inspect.signature(jobs[args.job])
    if args.command == "describe":
        print(
            inspect.getdoc(job),
            "\nOptions:",
            *list(signature.parameters.values())[2:],
            sep="\n",
        )
        return
    try:
        signature.bind(None, args.input, **dict(args.options))
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.input, **dict(args.options))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
