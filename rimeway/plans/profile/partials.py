"""Monthly partial aggregates (sums and counts) for averaging any set of months without a rescan."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import month_start, slot
from rimeway.operators.aggregates import merge_partials, temperature_partials
from rimeway.operators.selection import filter_time_range
from rimeway.period import ALL_TIME
from rimeway.sources.tables import publish, read_table
from rimeway.sources.workspace import unique_scratch_path


def store_monthly_partials(conditions: DataFrame, output_dir: str) -> DataFrame:
    """Write the partials per month, weekday and hour to ``output_dir/temperature_partials``."""
    readings = filter_time_range(conditions, period=ALL_TIME)
    partials = temperature_partials(
        readings, [month_start("date_time"), *slot("date_time")]
    )
    return publish(partials, output_dir, "temperature_partials")


def means_for_months(partials: DataFrame, month_starts: Iterable[date]) -> DataFrame:
    """Compute mean temperatures by weekday and hour for months beginning on ``month_starts``."""
    return merge_partials(
        partials.filter(F.col("month_start").isin(list(month_starts)))
    )


def monthly_partials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return temperature sums and counts per month, weekday and hour, for all years."""
    output_dir = output_dir or unique_scratch_path(spark, "partials")
    conditions = read_table(spark, data_dir, "conditions")
    return store_monthly_partials(conditions, output_dir)
