"""Command-line interface: ``profile`` runs the CSV job; ``run`` runs any job on stored tables."""

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rimeway import plans, streaming
from rimeway.period import YEAR_2017, Period
from rimeway.plans.ingest.profile_job import ProfileJob, run_profile_job
from rimeway.plans.profile.strict import BrokenRulesError
from rimeway.plans.profile.weekly import OUTPUT_FORMATS
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.paths import join_path
from rimeway.sources.tables import publish

EntryPoint = Callable[..., DataFrame]

# Jobs that write their own tables accept ``output_dir`` and default to a scratch directory.
_SIGNATURES = (["spark", "data_dir"], ["spark", "data_dir", "output_dir"])


def discover_entry_points() -> dict[str, EntryPoint]:
    """Return all public job functions that take ``(spark, data_dir)``, keyed by name."""
    entry_points = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            for name, function in functions:
                parameters = list(inspect.signature(function).parameters)
                if parameters in _SIGNATURES and _is_public_in_module(
                    function, module_info.name
                ):
                    entry_points[name] = function
    return entry_points


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. ``spark-submit`` configures the session."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except BrokenRulesError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _is_public_in_module(function: Callable, module_name: str) -> bool:
    return function.__module__ == module_name and not function.__name__.startswith("_")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rimeway", description="Road-weather and accident jobs."
    )
    subparsers = parser.add_subparsers(required=True)

    profile = subparsers.add_parser(
        "profile", help="publish the weekly profile of two CSV feeds"
    )
    profile.add_argument(
        "--store", required=True, help="endpoint URL, or a folder in its place"
    )
    profile.add_argument("--bucket", required=True)
    profile.add_argument(
        "--conditions", required=True, help="object or prefix of the readings"
    )
    profile.add_argument(
        "--accidents", required=True, help="object or prefix of the accidents"
    )
    profile.add_argument("--output", required=True, help="folder for the results")
    profile.add_argument(
        "--start", type=datetime.fromisoformat, default=YEAR_2017.start
    )
    profile.add_argument("--end", type=datetime.fromisoformat, default=YEAR_2017.end)
    profile.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    profile.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    profile.set_defaults(command=_profile)

    run = subparsers.add_parser("run", help="run a job on the tables of a data folder")
    run.add_argument("job", choices=discover_entry_points(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output",
        required=True,
        help="folder that gets the table JOB, and in JOB_outputs all else that the job writes",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="name the jobs that run takes").set_defaults(
        command=_list
    )
    return parser


def _profile(arguments: argparse.Namespace) -> None:
    job = ProfileJob(
        store=ObjectStore(arguments.store, arguments.bucket),
        conditions_object=arguments.conditions,
        accidents_object=arguments.accidents,
        output_dir=arguments.output,
        period=Period(arguments.start, arguments.end),
        output_format=arguments.format,
        strict=arguments.strict,
    )
    run_profile_job(_get_spark_session(), job)


def _run(arguments: argparse.Namespace) -> None:
    job = discover_entry_points()[arguments.job]
    dir_args = [arguments.data]
    if "output_dir" in inspect.signature(job).parameters:
        dir_args.append(join_path(arguments.output, f"{arguments.job}_outputs"))
    publish(job(_get_spark_session(), *dir_args), arguments.output, arguments.job)


def _list(_: argparse.Namespace) -> None:
    for name, entry_point in discover_entry_points().items():
        print(f"{name}: {inspect.getdoc(entry_point)}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("rimeway").getOrCreate()
