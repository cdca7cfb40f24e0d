"""Station fault detection: outages, stuck sensors and temperature spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, floor_time, seconds_between
from rimeway.functions.measures import median_of_sorted
from rimeway.operators.sequences import filter_by_window, find_runs, road_points
from rimeway.sources.tables import read_table


def find_outages(
    conditions: DataFrame, gap_threshold: timedelta = 3 * HOUR
) -> DataFrame:
    """Find gaps between a station's consecutive readings that exceed ``gap_threshold``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled and compared, regardless of reporting frequency.
    """
    buckets = (
        conditions.filter(F.col("station_name").isNotNull())
        .groupBy("station_name", floor_time("date_time", gap_threshold).alias("block"))
        .agg(
            F.min("date_time").alias("next_seen"), F.max("date_time").alias("block_end")
        )
    )
    station_window = Window.partitionBy("station_name").orderBy("next_seen")
    gap_hours = seconds_between("last_seen", "next_seen") / HOUR.total_seconds()
    return (
        buckets.withColumn("last_seen", F.lag("block_end").over(station_window))
        .filter(F.col("next_seen") - F.col("last_seen") > F.lit(gap_threshold))
        .select("station_name", "last_seen", "next_seen", gap_hours.alias("gap_hours"))
    )


def find_stuck_runs(conditions: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical road temperatures."""
    runs = find_runs(
        road_points(conditions), "road_temp", keep=F.col("point_count") >= min_points
    )
    return runs.select(
        "station_name", "run_start", "run_end", "road_temp", "point_count"
    )


def find_spikes(conditions: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Find road temperatures more than ``tolerance`` from the centered five-point rolling median."""
    median = median_of_sorted(F.sort_array("surroundings"))
    is_spike = F.round(F.abs(F.col("road_temp") - median), 6) > tolerance
    # Check the window's range first to skip sorting and rounding for nearly all points.
    has_wide_range = (
        F.array_max("surroundings") - F.array_min("surroundings") >= tolerance
    )
    spikes = filter_by_window(
        road_points(conditions), "road_temp", 2, has_wide_range & is_spike
    )
    return spikes.select(
        "station_name", "date_time", "road_temp", median.alias("local_median")
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting gaps longer than three hours."""
    return find_outages(read_table(spark, data_dir, "conditions"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a road sensor reported the same value at least six times."""
    return find_stuck_runs(read_table(spark, data_dir, "conditions"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road temperatures more than ten degrees from the rolling median."""
    return find_spikes(read_table(spark, data_dir, "conditions"))
