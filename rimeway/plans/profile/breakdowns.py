"""The weekly profile broken down by station and by month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, month_of_year, slot
from rimeway.operators.aggregates import (
    accident_counts,
    merge_partials,
    pooled_means,
    temperature_partials,
)
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import YEAR_2017, Period
from rimeway.sources.tables import read_inputs, read_table
from rimeway.sources.workspace import checkpoint

# Sentinel for "all values" in the key columns of subtotal rows.
ALL = -1

_MONTH_SLOT = ("month_of_year", *TIME_SLOT_COLUMNS)


def build_station_profiles(
    conditions: DataFrame, period: Period = YEAR_2017
) -> DataFrame:
    """Compute per-station and pooled mean temperatures by weekday and hour."""
    readings = filter_complete_readings(conditions, period)
    # Checkpoint to avoid a second scan for the pooled means.
    partials = checkpoint(
        temperature_partials(readings, ["station_name", *slot("date_time")])
    )
    pooled = merge_partials(partials).toDF(
        *TIME_SLOT_COLUMNS, "pooled_road_temp", "pooled_air_temp"
    )
    station_partials = partials.filter(F.col("station_name").isNotNull())
    # Broadcast the pooled profile, which has at most 168 rows.
    return station_partials.join(F.broadcast(pooled), list(TIME_SLOT_COLUMNS)).select(
        "station_name",
        *TIME_SLOT_COLUMNS,
        F.col("road_n").alias("reading_count"),
        (F.col("road_sum") / F.col("road_n")).alias("avg_road_temp"),
        (F.col("air_sum") / F.col("air_n")).alias("avg_air_temp"),
        "pooled_road_temp",
        "pooled_air_temp",
    )


def build_seasonal_cube(
    conditions: DataFrame, accidents: DataFrame, period: Period = YEAR_2017
) -> DataFrame:
    """Build a cube of means and counts over month, weekday and hour; rolled-up keys are -1.

    The input is pre-aggregated to at most 2,016 groups to avoid expanding every row eightfold.
    """
    cube = (
        _monthly_totals(conditions, accidents, period)
        .cube(*_MONTH_SLOT)
        .agg(
            F.sum("road_n").alias("reading_count"),
            *pooled_means(),
            F.sum("accident_count").alias("accident_count"),
        )
    )
    return cube.fillna(ALL, _MONTH_SLOT)


def rank_peak_hours(
    conditions: DataFrame,
    accidents: DataFrame,
    period: Period = YEAR_2017,
    max_rank: int = 5,
) -> DataFrame:
    """Return each month's top weekday-hour slots by accident count, including ties."""
    month_window = Window.partitionBy("month_of_year")
    ranked = (
        _monthly_totals(conditions, accidents, period)
        .filter(F.col("accident_count").isNotNull())
        .select(
            *_MONTH_SLOT,
            "accident_count",
            F.rank()
            .over(month_window.orderBy(F.desc("accident_count")))
            .alias("peak_rank"),
            (
                F.col("accident_count") / F.sum("accident_count").over(month_window)
            ).alias("share_of_month"),
            (F.col("road_sum") / F.col("road_n")).alias("avg_road_temp"),
        )
    )
    return ranked.filter(F.col("peak_rank") <= max_rank)


def station_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's 2017 temperature profile alongside the pooled profile."""
    return build_station_profiles(read_table(spark, data_dir, "conditions"))


def seasonal_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2017 profile by month, weekday and hour, with all subtotals."""
    return build_seasonal_cube(*read_inputs(spark, data_dir))


def peak_accident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accident time slots per month of 2017, with mean road temperature."""
    return rank_peak_hours(*read_inputs(spark, data_dir))


def _monthly_totals(
    conditions: DataFrame, accidents: DataFrame, period: Period
) -> DataFrame:
    def group_keys(time_col: str) -> list[Column]:
        return [month_of_year(time_col), *slot(time_col)]

    partials = temperature_partials(
        filter_complete_readings(conditions, period), group_keys("date_time")
    )
    return partials.join(
        accident_counts(accidents, group_keys, period), list(_MONTH_SLOT), "full"
    )
