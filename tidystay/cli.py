"""Command-line interface: ``tidystay <job> --data-dir ...``. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.registry import get_all_jobs
from tidystay.session import build_session
from tidystay.sources.scratch import materialize

Jobs = Mapping[str, Callable[..., DataFrame]]

EXIT_ALERT = 3

# Maps a parameter's type annotation to its argparse keyword arguments.
_OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}

# Help text for shared parameters. Job-specific parameters are documented in the job's docstring.
_OPTION_HELP = {
    "data_dir": "folder that holds the inputs",
    "output_dir": "folder that holds the written tables; where it is optional, leaving it out makes the run a trial",
    "database": "catalog database to publish in",
    "tables": "tables to take, in this order",
    "files_per_batch": "most input files in one micro-batch",
    "refit": "fit and save a new model",
    "size": "number of rows to draw",
    "region_km": "distance from a neighbourhood's centre at which the region ends",
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    default_help = (
        ""
        if required or parameter.default is None
        else f" (default: {parameter.default})"
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=_OPTION_HELP.get(parameter.name, "see above") + default_help,
        **_OPTION_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
    )


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("options of every job")
    group.add_argument(
        "--conf",
        metavar="NAME=VALUE",
        type=_parse_setting,
        action="append",
        help="a Spark setting",
    )
    group.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: 20)",
    )
    group.add_argument(
        "--fail-on-alert",
        action="store_true",
        help=f"exit with {EXIT_ALERT} if a verdict fails or a rule blocks",
    )
    return parser


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tidystay", description="Load, clean and verify short-stay rental data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            parents=[_build_common_parser()],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def has_alert(df: DataFrame) -> bool:
    """Return whether a job's result contains a failed check or a blocking rule."""
    columns = set(df.columns)
    if "passed" in columns:
        return not df.filter(~F.col("passed")).isEmpty()
    if "blocking" in columns:
        return not df.filter("blocking").isEmpty()
    if {"gate", "status"} <= columns:
        return not df.filter(F.col("gate") & (F.col("status") == "alert")).isEmpty()
    return False


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> int:
    """Run the selected job and return the exit code. ``jobs`` defaults to the rental jobs."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, save_path, show_rows, fail_on_alert = (
        options.pop(key) for key in ("job", "save", "show", "fail_on_alert")
    )
    logging.basicConfig()
    logging.getLogger("tidystay").setLevel(logging.INFO)

    spark = build_session(f"tidystay {job_name}", dict(options.pop("conf") or ()))
    result_df = jobs[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    elif show_rows and fail_on_alert:
        result_df = materialize(result_df)
    if show_rows:
        result_df.show(show_rows, truncate=60)
    return EXIT_ALERT if fail_on_alert and has_alert(result_df) else 0
