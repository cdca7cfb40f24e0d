"""Detection of road freeze episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR
from rimeway.functions.measures import is_freezing
from rimeway.operators.sequences import find_runs, road_points
from rimeway.sources.tables import read_table


def find_freeze_episodes(
    conditions: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find each station's runs of freezing readings with no gap longer than ``max_gap``.

    ``thawed_at`` is the timestamp of the next point if it falls within ``max_gap``. Otherwise the
    thaw time is unknown and the column is null.
    """
    points = road_points(conditions).withColumn("freezing", is_freezing("road_temp"))
    runs = find_runs(
        points, "freezing", max_gap, minimum_of=["road_temp"], keep=F.col("freezing")
    )
    is_thaw_observed = F.col("next_time") - F.col("run_end") <= F.lit(max_gap)
    return runs.select(
        "station_name",
        F.col("run_start").alias("episode_start"),
        F.col("run_end").alias("episode_end"),
        "point_count",
        F.col("road_temp").alias("min_road_temp"),
        F.when(is_thaw_observed, F.col("next_time")).alias("thawed_at"),
    )


def freeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's freeze episodes with their minimum road temperature and thaw time."""
    return find_freeze_episodes(read_table(spark, data_dir, "conditions"))
