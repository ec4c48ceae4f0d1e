"""Command-line interface: ``python -m demandcast <job> --input <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from demandcast.jobs import JOBS
from demandcast.periods import Period, Schedule
from demandcast.session import get_or_create_session
from demandcast.sources.stored_table import store


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="demandcast",
        description="Retail demand analytics and forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder that holds the input",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "output_dir":
                command.add_argument(
                    "--output",
                    dest="output_dir",
                    required=True,
                    help="folder for what it writes",
                )
            elif parameter.name == "exclude":
                command.add_argument(
                    "--exclude",
                    nargs="*",
                    default=parameter.default,
                    help="features to leave out",
                )
            elif parameter.default is parameter.empty:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}", required=True
                )
            else:
                _add_option(command, parameter.name, parameter.default)
        command.add_argument(
            "--result",
            metavar="TABLE",
            help="also store all returned rows as a table at this path",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job and show the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    if "period" in options:
        options["period"] = Period(*options["period"])
    if "as_of" in options:
        options["schedule"] = Schedule(options.pop("as_of"))

    spark = get_or_create_session(
        SparkSession.builder.appName(f"demandcast {job_name}")
    )
    result = jobs[job_name](spark, **options)
    if result_path:
        result = store(result, result_path)
    result.show()


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, Schedule):
        name = "as_of"
        kwargs = {
            "type": date.fromisoformat,
            "default": default.as_of,
            "metavar": "LAST_SALES_DAY",
        }
    elif isinstance(default, Period):
        default = default.first, default.last
        kwargs = {
            "type": date.fromisoformat,
            "default": default,
            "nargs": 2,
            "metavar": ("FIRST_DAY", "LAST_DAY"),
        }
    elif isinstance(default, bool):
        kwargs = {"default": default, "action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"default": default, "nargs": len(default)}
    else:
        kwargs = {"type": type(default), "default": default}
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else kwargs["default"]
    )
    command.add_argument(
        f"--{name.replace('_', '-')}", help=f"default: {display_default}", **kwargs
    )
