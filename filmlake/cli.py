"""Command-line interface: ``python -m filmlake JOB DATA_DIR``, with job parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from filmlake.catalog import JOBS
from filmlake.session import build_session


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError("expected true or false")
    return text == "true"


# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Years": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "tuple[bool, bool, bool]": {"type": _parse_bool, "nargs": 3},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="filmlake", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder with the inputs")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[
                    parameter.annotation.removesuffix(" | None")
                ],
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, save_path = (
        options.pop(name) for name in ("job", "master", "save")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("filmlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        master, {"spark.log.level": "WARN"}
    )
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=60)
