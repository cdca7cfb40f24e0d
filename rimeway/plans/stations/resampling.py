"""Resampling and time weighting for comparing stations with different reporting frequencies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, hour_start, seconds_between, slot, wall_clock
from rimeway.functions.measures import weighted_mean
from rimeway.operators.selection import filter_time_range
from rimeway.operators.sequences import road_points, with_next_point
from rimeway.period import REPORT_YEAR, Period
from rimeway.sources.tables import read_table


def resample_hourly(conditions: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample each station's road temperature hourly, linearly interpolating across short gaps."""
    time = F.col("date_time")
    next_time = F.col("next_time")
    points = with_next_point(road_points(conditions), "road_temp")
    is_within_max_gap = next_time - time <= F.lit(max_gap)
    intervals = points.withColumn(
        "until", F.when(is_within_max_gap, next_time).otherwise(time)
    )

    grid_time = F.col("hour_start")
    is_interpolated = grid_time > time
    elapsed_fraction = seconds_between(time, grid_time) / seconds_between(
        time, next_time
    )
    interpolated_temp = (
        F.col("road_temp")
        + (F.col("next_value") - F.col("road_temp")) * elapsed_fraction
    )
    return (
        _explode_interval_hours(intervals)
        .filter((grid_time == time) | (is_interpolated & (grid_time < F.col("until"))))
        .select(
            "station_name",
            grid_time.alias("grid_time"),
            F.when(is_interpolated, interpolated_temp)
            .otherwise(F.col("road_temp"))
            .alias("road_temp"),
            is_interpolated.alias("interpolated"),
        )
    )


def build_time_weighted_profile(
    conditions: DataFrame, year: int = REPORT_YEAR, fill_limit: timedelta = HOUR
) -> DataFrame:
    """Compute the time-weighted mean road temperature by weekday and hour.

    Each reading is forward-filled until the station's next one, for at most ``fill_limit``.
    """
    start = datetime(year, 1, 1)
    stop = datetime(year + 1, 1, 1)
    points = road_points(
        filter_time_range(conditions, period=Period(start - fill_limit, stop))
    )
    interval_end = F.least(
        "next_time", F.col("date_time") + F.lit(fill_limit), wall_clock(stop)
    )
    intervals = with_next_point(points, "road_temp").withColumn("until", interval_end)

    overlap_start = F.greatest("date_time", "hour_start", wall_clock(start))
    overlap_end = F.least("until", F.col("hour_start") + F.lit(HOUR))
    return (
        _explode_interval_hours(intervals)
        .filter(overlap_start < overlap_end)
        .withColumn("seconds", seconds_between(overlap_start, overlap_end))
        .groupBy(slot("hour_start"))
        .agg(
            (F.sum("seconds") / HOUR.total_seconds()).alias("station_hours"),
            weighted_mean("road_temp", "seconds").alias("avg_road_temp"),
        )
    )


def station_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly road temperatures for all stations, interpolating gaps of up to six hours."""
    return resample_hourly(read_table(spark, data_dir, "conditions"))


def time_weighted_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 road temperature profile, time-weighted to offset reporting frequency bias."""
    return build_time_weighted_profile(read_table(spark, data_dir, "conditions"))


def _explode_interval_hours(intervals: DataFrame) -> DataFrame:
    """Emit one ``hour_start`` row per clock hour from ``date_time`` through ``until``."""
    hours = F.sequence("hour_start", F.greatest("until", "hour_start"), F.lit(HOUR))
    return intervals.select("*", hour_start("date_time")).withColumn(
        "hour_start", F.explode(hours)
    )
