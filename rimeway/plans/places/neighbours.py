"""Air temperature comparison between each site and its neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import calendar_date, hour_of_day, month_start
from rimeway.operators.neighbour_medians import neighbour_medians
from rimeway.operators.selection import filter_complete_readings
from rimeway.operators.sites import with_valid_site_coordinates
from rimeway.schemas import AIR
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint


def compare_with_neighbours(
    conditions: DataFrame, radius_km: float = 10.0, min_neighbours: int = 3
) -> DataFrame:
    """Compute monthly means of each site's air temperature and its neighbours' hourly median.

    Only hours in which at least ``min_neighbours`` other sites within the radius report are
    compared.
    """
    return (
        neighbour_medians(checkpoint(_build_site_days(conditions)), radius_km)
        .filter(F.col("neighbours") >= min_neighbours)
        .groupBy("station_location", month_start("calendar_date"))
        .agg(
            F.count("*").alias("compared_hours"),
            F.avg("value").alias("site_air_temp"),
            F.avg("median").alias("neighbour_air_temp"),
        )
    )


def site_versus_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's monthly air temperature with sites within 10 km to detect sensor bias."""
    return compare_with_neighbours(read_table(spark, data_dir, "conditions"))


def _build_site_days(conditions: DataFrame) -> DataFrame:
    """Build one row per site and date with coordinates and hourly mean air temperatures."""
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col(AIR))) for hour in range(24)
    ]
    site_days = (
        filter_complete_readings(conditions)
        .withColumn("hour", hour_of_day("date_time"))
        .groupBy("station_location", calendar_date("date_time"))
        .agg(F.array(*hourly_means).alias("hours"))
    )
    return with_valid_site_coordinates(site_days)
