"""Streaming job that incrementally maintains the weekly profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.operators.aggregates import project_measures
from rimeway.operators.alignment import finalize_profile
from rimeway.operators.selection import filter_complete_readings, timed_accidents
from rimeway.period import YEAR_2017, Period
from rimeway.schemas import AIR, ROAD
from rimeway.sources.paths import join_path
from rimeway.sources.tables import stream_table
from rimeway.sources.workspace import unique_scratch_path
from rimeway.streaming.live_table import LiveTable, keep_latest_by
from rimeway.streaming.runner import start_stream

_SCHEMA = (
    "day_of_week int, hour_of_day int, "
    "avg_road_temp double, avg_air_temp double, accident_count bigint"
)


def start_profile(
    conditions: DataFrame,
    accidents: DataFrame,
    output_dir: str,
    period: Period = YEAR_2017,
    every: str | None = None,
) -> StreamingQuery:
    """Union both streams and aggregate by hour of the week, which bounds state to 168 keys."""
    spark = conditions.sparkSession
    readings = project_measures(filter_complete_readings(conditions, period))
    reports = timed_accidents(accidents).select(
        *slot("event_time"), F.lit(1).alias("reports")
    )
    slot_stats = (
        readings.unionByName(reports, allowMissingColumns=True)
        .groupBy(*TIME_SLOT_COLUMNS)
        .agg(
            F.avg(ROAD).alias("avg_road_temp"),
            F.avg(AIR).alias("avg_air_temp"),
            F.sum("reports").alias("accident_count"),
        )
    )
    writer = slot_stats.writeStream.outputMode("update").foreachBatch(
        _profile_table(spark, output_dir).update
    )
    return start_stream(spark, writer, output_dir, every, state_partitions=2)


def read_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current profile. A weekday's accidents appear only once it has a reading."""
    return finalize_profile(_profile_table(spark, output_dir).read())


def stream_weekly_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and accidents and return the 2017 weekly profile."""
    output_dir = output_dir or unique_scratch_path(spark, "live-profile")
    conditions = stream_table(spark, data_dir, "conditions")
    accidents = stream_table(spark, data_dir, "accidents")
    start_profile(conditions, accidents, output_dir).awaitTermination()
    return read_profile(spark, output_dir)


def _profile_table(spark: SparkSession, output_dir: str) -> LiveTable:
    return LiveTable(
        spark,
        join_path(output_dir, "profile"),
        _SCHEMA,
        keep_latest_by(TIME_SLOT_COLUMNS),
    )
