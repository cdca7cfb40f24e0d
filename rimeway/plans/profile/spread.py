"""Dispersion statistics and standard errors for the weekly profile's temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, calendar_date, slot
from rimeway.functions.measures import weighted_stddev
from rimeway.operators.aggregates import stack_measures, temperature_partials
from rimeway.operators.bootstrap import bootstrap_means
from rimeway.operators.quantiles import exact_quantiles, rank_distinct_values
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import YEAR_2017, Period
from rimeway.sources.tables import read_table


def describe_spread(conditions: DataFrame, period: Period = YEAR_2017) -> DataFrame:
    """Compute min, max, exact quantiles and standard deviation per measure, weekday and hour."""
    group_keys = ["measure", *TIME_SLOT_COLUMNS]
    values = stack_measures(
        filter_complete_readings(conditions, period), *slot("date_time")
    )
    return (
        rank_distinct_values(values, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("reading_count"),
            F.min("value").alias("min_temp"),
            *exact_quantiles({"p10": 0.1, "p50": 0.5, "p90": 0.9}),
            F.max("value").alias("max_temp"),
            weighted_stddev("value", "copies").alias("stddev_temp"),
        )
    )


def bootstrap_road_means(
    conditions: DataFrame, period: Period = YEAR_2017
) -> DataFrame:
    """Estimate the standard error of the mean road temperature per weekday and hour.

    Readings from the same day are not independent, so a block bootstrap resamples whole days. Each
    day is reduced to a sum and count, so only the first aggregation scales with the input size.
    """
    readings = filter_complete_readings(conditions, period)
    daily_partials = temperature_partials(
        readings, [*slot("date_time"), calendar_date("date_time")]
    )
    bootstrap_stats = bootstrap_means(
        daily_partials, TIME_SLOT_COLUMNS, total="road_sum", size="road_n"
    )
    return bootstrap_stats.withColumnsRenamed(
        {"block_count": "day_count", "mean": "avg_road_temp"}
    )


def profile_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2017 temperature dispersion statistics for plotting bands around the means."""
    return describe_spread(read_table(spark, data_dir, "conditions"))


def profile_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2017 mean road temperatures with standard errors from a day-level block bootstrap."""
    return bootstrap_road_means(read_table(spark, data_dir, "conditions"))
