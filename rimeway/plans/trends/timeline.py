"""Hourly and daily time series of temperatures and accidents."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import DAY, HOUR, calendar_date, hour_start
from rimeway.operators.aggregates import (
    accident_counts,
    pooled_means,
    temperature_partials,
)
from rimeway.operators.calendar import generate_time_steps
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import REPORT_YEAR, Period
from rimeway.sources.tables import publish, read_inputs
from rimeway.sources.workspace import unique_scratch_path

_WEEK_DAYS = 7
# 52 weeks, so that a date is compared with the same weekday.
_YEAR_DAYS = 364


def build_hourly_timeline(
    conditions: DataFrame, accidents: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return one row per wall-clock hour of the year, including hours without data."""
    period = Period.year(year)
    readings = filter_complete_readings(conditions, period)
    hourly_stats = (
        temperature_partials(readings, [hour_start("date_time"), "station_name"])
        .groupBy("hour_start")
        .agg(
            F.sum("road_n").alias("reading_count"),
            F.count("station_name").alias("station_count"),
            *pooled_means(),
        )
    )
    return (
        generate_time_steps(conditions.sparkSession, period, HOUR, "hour_start")
        .join(hourly_stats, "hour_start", "left")
        .join(accident_counts(accidents, hour_start, period), "hour_start", "left")
        .fillna(0, ["reading_count", "station_count", "accident_count"])
    )


def build_daily_trend(
    conditions: DataFrame, accidents: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute daily, trailing 7-day and prior-year 7-day metrics for each date of the year."""
    trailing_lags = range(_WEEK_DAYS)
    prior_year_lags = range(_YEAR_DAYS, _YEAR_DAYS + _WEEK_DAYS)
    input_period = Period(
        datetime(year, 1, 1) - prior_year_lags[-1] * DAY,
        datetime(year + 1, 1, 1) - timedelta(microseconds=1),
    )
    sums = temperature_partials(
        filter_complete_readings(conditions, input_period), [calendar_date("date_time")]
    )
    counts = accident_counts(accidents, calendar_date, input_period)

    # Explode each day's totals to every date whose windows include it; "age" is the lag in days.
    lagged_totals = (
        sums.unionByName(counts, allowMissingColumns=True)
        .withColumn("age", F.explode(F.lit([*trailing_lags, *prior_year_lags])))
        .withColumn("calendar_date", F.date_add("calendar_date", "age"))
    )

    def build_window_aggs(
        lags: range, count_alias: str, mean_alias: str
    ) -> list[Column]:
        def sum_in_window(column: str) -> Column:
            return F.sum(F.when(F.col("age").isin(*lags), F.col(column)))

        return [
            F.coalesce(sum_in_window("accident_count"), F.lit(0)).alias(count_alias),
            (sum_in_window("road_sum") / sum_in_window("road_n")).alias(mean_alias),
        ]

    date_spine = generate_time_steps(
        conditions.sparkSession, Period.year(year), DAY, "day"
    )
    return (
        date_spine.select(calendar_date("day"))
        .join(lagged_totals, "calendar_date", "left")
        .groupBy("calendar_date")
        .agg(
            *build_window_aggs(range(1), "accident_count", "avg_road_temp"),
            *build_window_aggs(trailing_lags, "accidents_7d", "road_temp_7d"),
            *build_window_aggs(
                prior_year_lags, "prior_accidents_7d", "prior_road_temp_7d"
            ),
        )
    )


def hourly_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a base table of readings and accidents for all 8,760 hours of 2017."""
    output_dir = output_dir or unique_scratch_path(spark, "timeline")
    timeline = build_hourly_timeline(*read_inputs(spark, data_dir))
    return publish(timeline, output_dir, "hourly_timeline")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2017 daily accidents and road temperatures with rolling and prior-year metrics."""
    return build_daily_trend(*read_inputs(spark, data_dir))
