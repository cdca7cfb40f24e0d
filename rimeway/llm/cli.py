"""Command-line interface for the corpus reports."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rimeway.llm import jobs
from rimeway.sources.tables import publish

REPORTS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write one report to a table with the same name. ``spark-submit`` configures the session."""
    parser = argparse.ArgumentParser(
        prog="rimeway.llm",
        description="Reports on a text corpus.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=REPORTS, metavar="report")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder that gets the report's table"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("corpus").getOrCreate()
    publish(REPORTS[args.report](spark, args.data), args.output, args.report)
