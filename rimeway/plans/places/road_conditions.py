"""As-of join of accidents to the latest nearby temperature readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR
from rimeway.functions.geo import POSITION_COLUMNS
from rimeway.operators.recent_readings import summarize_recent_readings
from rimeway.operators.selection import (
    filter_complete_readings,
    filter_located_accidents,
    timed_accidents,
)
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint

_TOTALS = ("road_sum", "air_sum", "readings")


def attach_road_conditions(
    conditions: DataFrame,
    accidents: DataFrame,
    radius_km: float = 5.0,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """Join each accident to the latest reading of the nearest site reporting within ``max_age``.

    Accidents need a valid timestamp with a four-digit year. Readings with the same site and time
    are averaged. The added columns are null if the position is invalid or no site matches.
    """
    # Checkpoint the generated IDs so that they stay stable across task retries.
    valid_accidents = timed_accidents(accidents, full_year=True)
    reports = checkpoint(
        valid_accidents.withColumn("report_no", F.monotonically_increasing_id())
    )
    events = filter_located_accidents(reports).select(
        "report_no", "event_time", *POSITION_COLUMNS
    )

    readings = filter_complete_readings(conditions).select(
        "station_location", F.col("date_time").alias("reading_time"), ROAD, AIR
    )
    agg_exprs = [F.sum(ROAD), F.sum(AIR), F.count("*")]
    partials = summarize_recent_readings(
        events,
        readings,
        radius_km,
        max_age,
        at_one_time=[expr.alias(name) for expr, name in zip(agg_exprs, _TOTALS)],
        over_time=[F.max_by(name, "reading_time").alias(name) for name in _TOTALS],
    )
    # The selected site and time may span several partial aggregates, which all tie for rank 1.
    sort_keys = ["distance_km", "station_location", F.desc("reading_time")]
    matched_readings = (
        partials.withColumn(
            "rank", F.rank().over(Window.partitionBy("report_no").orderBy(sort_keys))
        )
        .filter(F.col("rank") == 1)
        .groupBy("report_no", "station_location", "reading_time")
        .agg(
            (F.sum("road_sum") / F.sum("readings")).alias("road_temp"),
            (F.sum("air_sum") / F.sum("readings")).alias("air_temp"),
        )
    )
    return reports.join(matched_readings, "report_no", "left").drop(
        "report_no", "event_time"
    )


def accident_road_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich timestamped accidents with temperatures measured within 5 km in the preceding hour."""
    return attach_road_conditions(*read_inputs(spark, data_dir))
