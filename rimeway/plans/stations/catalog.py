"""Station catalog and location history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.names import station_key
from rimeway.operators.sequences import find_runs, to_points
from rimeway.operators.sites import filter_readings_with_valid_site
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint


def build_station_catalog(conditions: DataFrame) -> DataFrame:
    """Return one row per station, merging names that differ only in case, padding or Unicode form."""
    variant_stats = (
        conditions.filter(F.trim("station_name") != "")
        .groupBy("station_name", "station_location")
        .agg(
            F.count("*").alias("rows"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )
    # Normalize after aggregating, so Python processes each name/location pair, not each reading.
    variant_stats = checkpoint(
        variant_stats.withColumn("station_key", station_key("station_name"))
    )

    time_range_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    names = (
        variant_stats.groupBy("station_key", "station_name")
        .agg(F.sum("rows").alias("rows"), *time_range_aggs)
        .groupBy("station_key")
        .agg(
            _most_frequent("station_name").alias("display_name"),
            F.count("*").alias("spellings"),
            F.sum("rows").alias("reading_count"),
            *time_range_aggs,
        )
    )
    locations = (
        variant_stats.filter(F.col("station_location").isNotNull())
        .groupBy("station_key", "station_location")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("station_key")
        .agg(_most_frequent("station_location").alias("usual_location"))
    )
    return names.join(locations, "station_key", "left").select(
        "station_key",
        "display_name",
        "spellings",
        "usual_location",
        "reading_count",
        "first_time",
        "last_time",
    )


def build_location_history(conditions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station locations, each row valid until the next one starts.

    If a station reports several locations at one timestamp, the lexicographically smallest is used.
    """
    points = to_points(
        filter_readings_with_valid_site(conditions),
        F.min("station_location").alias("station_location"),
    )
    return find_runs(points, "station_location").select(
        "station_name",
        "station_location",
        F.col("run_start").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("point_count").alias("time_count"),
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's most frequent name and location, and its first and last timestamps."""
    return build_station_catalog(read_table(spark, data_dir, "conditions"))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's locations with their validity intervals."""
    return build_location_history(read_table(spark, data_dir, "conditions"))


def _most_frequent(column: str) -> Column:
    """Aggregate to the value with the highest ``rows`` count, breaking ties by smallest value."""
    return F.min_by(column, F.struct(-F.col("rows"), column))
