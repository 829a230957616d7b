"""The command line: `python -m cardsift JOB INPUT_DIR [--output-dir DIR] [job options]`."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from cardsift.catalog import Job, get_all_jobs
from cardsift.session import build_session
from cardsift.sources import files

_MAX_DISPLAY_ROWS = 40


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }


def _add_options(parser: argparse.ArgumentParser, defaults: Mapping[str, Any]) -> None:
    """Add an option per path, number, string or list parameter, and per dataclass field (e.g. --forest-trees)."""
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        if is_dataclass(default):
            _add_options(
                parser,
                {f"{name}_{field}": value for field, value in asdict(default).items()},
            )
        elif default is None and name != "output_dir":
            parser.add_argument(flag, metavar="PATH")
        elif isinstance(default, int | float | str):
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        elif isinstance(default, tuple) and all(
            isinstance(item, str) for item in default
        ):
            parser.add_argument(
                flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
            )


def _build_job_arguments(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    arguments = {}
    for name, default in _get_parameter_defaults(job).items():
        if is_dataclass(default):
            arguments[name] = replace(
                default,
                **{field: options[f"{name}_{field}"] for field in asdict(default)},
            )
        elif name in options:
            arguments[name] = options[name]
    return arguments


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardsift", description="Run one job on the tables of a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("input_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output-dir",
            help="folder to write to; without it the result is only shown",
        )
        _add_options(subparser, _get_parameter_defaults(job))
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job and show the first rows of its result. `jobs` defaults to the transaction jobs.

    With --output-dir, jobs that accept `output_dir` write their own outputs. For other jobs, the result is written
    there as Parquet.
    """
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job, spark = jobs[options["job"]], build_session()
    arguments = _build_job_arguments(job, options)
    result_df = job(spark, **arguments)
    if options["output_dir"] and "output_dir" not in arguments:
        path = f"{options['output_dir']}/{job.__name__}"
        files.publish(spark, path, result_df.write.parquet)
        result_df = spark.read.parquet(path)
    result_df.show(_MAX_DISPLAY_ROWS)
