"""Command-line interface. See ``python -m wearline --help``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wearline.plans import (
    degradation,
    forecasting,
    ingestion,
    lifetimes,
    live,
    monitoring,
    preparation,
    profiling,
    quality,
    studies,
    tuning,
)
from wearline.sources.store import Outputs

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    studies,
    ingestion,
    quality,
    profiling,
    lifetimes,
    degradation,
    preparation,
    forecasting,
    tuning,
    monitoring,
    live,
)


def available_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions of ``modules`` (default: ``wearline.plans``), keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def read(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read the latest version of a job's output table."""
    return Outputs(spark, output_dir).read(table)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "wearline", description="Remaining-life analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or {**available_jobs(), "read": read}).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    is_list = False
    while type_args := typing.get_args(arg_type):
        arg_type, is_list = (
            type_args[0],
            is_list or typing.get_origin(arg_type) is Sequence,
        )
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    parser.add_argument(
        flag,
        type=arg_type,
        nargs="+" if is_list else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"wearline {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)
