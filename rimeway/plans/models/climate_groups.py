"""Cluster stations by the daily curve of their road-air temperature difference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import hour_of_day
from rimeway.operators.clustering import k_means
from rimeway.operators.selection import filter_station_readings
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_table


def build_daily_curves(conditions: DataFrame, min_readings: int = 5) -> DataFrame:
    """Compute each station's mean road-minus-air temperature by hour of day.

    Only stations with at least ``min_readings`` readings in each of the 24 hours are included.
    """
    hourly_means = (
        filter_station_readings(conditions)
        .groupBy("station_name", hour_of_day("date_time"))
        .agg(
            F.avg(F.col(ROAD) - F.col(AIR)).alias("gap"), F.count("*").alias("readings")
        )
        .filter(F.col("readings") >= min_readings)
    )
    curve = F.sort_array(F.collect_list(F.struct("hour_of_day", "gap")))["gap"]
    return (
        hourly_means.groupBy("station_name")
        .agg(curve.alias("curve"))
        .filter(F.size("curve") == 24)
    )


def cluster_curves(curves: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's k-means cluster and its squared distance to the centroid.

    Clusters are numbered from 0, ordered by their lexicographically smallest station name.
    """
    assignments = k_means(curves, "station_name", "curve", num_clusters)
    min_station_names = assignments.groupBy("cluster").agg(
        F.min("station_name").alias("first_name")
    )
    sorted_clusters = F.sort_array(F.collect_list(F.struct("first_name", "cluster")))[
        "cluster"
    ]
    cluster_rank = F.array_position(
        min_station_names.agg(sorted_clusters).scalar(), F.col("cluster")
    )
    return assignments.select(
        "station_name",
        (cluster_rank - 1).cast("int").alias("group_id"),
        "squared_distance",
    )


def station_climate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups, such as bridges, underpasses, cuttings and open road."""
    return cluster_curves(build_daily_curves(read_table(spark, data_dir, "conditions")))
