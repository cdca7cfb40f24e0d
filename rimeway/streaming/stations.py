"""Streaming jobs for each station's hourly summaries and latest status."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.functions.clock import HOUR, hour_start
from rimeway.functions.measures import weighted_mean
from rimeway.operators.selection import filter_station_readings
from rimeway.schemas import AIR, ROAD
from rimeway.sources.paths import join_path
from rimeway.sources.tables import stream_table
from rimeway.sources.workspace import unique_scratch_path
from rimeway.streaming.live_table import LiveTable, keep_latest_by
from rimeway.streaming.runner import start_stream

_HOURLY_SCHEMA = (
    "station_name string, hour_start timestamp_ntz, reading_count bigint, "
    "avg_road_temp double, avg_air_temp double, min_road_temp double"
)
_STATUS_SCHEMA = (
    "station_name string, last_time timestamp_ntz, "
    "road_temp double, air_temp double, reading_count bigint"
)


def start_station_hourly(
    conditions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a summary per station and calendar hour, updating it when late readings arrive.

    No hour is ever finalized, so a stateful aggregation would duplicate the whole table in state.
    Summaries are mergeable, so each micro-batch writes only its partial aggregates.
    """
    spark = conditions.sparkSession
    table = _hourly_table(spark, output_dir)
    reading_summaries = filter_station_readings(conditions).select(
        "station_name",
        hour_start("date_time"),
        F.lit(1).alias("reading_count"),
        F.col(ROAD).alias("avg_road_temp"),
        F.col(AIR).alias("avg_air_temp"),
        F.col(ROAD).alias("min_road_temp"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(_merge_summaries(batch_df), batch_id)

    return start_stream(
        spark,
        reading_summaries.writeStream.foreachBatch(process_batch),
        output_dir,
        every,
    )


def read_station_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the hourly summaries so far, including the current partial hour."""
    return _hourly_table(spark, output_dir).read()


def start_station_status(
    conditions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each station's latest reading by event time, breaking ties by lowest temperature."""
    spark = conditions.sparkSession
    latest = F.max(
        F.struct("date_time", (-F.col(ROAD)).alias(ROAD), (-F.col(AIR)).alias(AIR))
    )
    status_df = (
        filter_station_readings(conditions)
        .groupBy("station_name")
        .agg(
            latest["date_time"].alias("last_time"),
            (-latest[ROAD]).alias("road_temp"),
            (-latest[AIR]).alias("air_temp"),
            F.count("*").alias("reading_count"),
        )
    )
    writer = status_df.writeStream.outputMode("update").foreachBatch(
        _status_table(spark, output_dir).update
    )
    return start_stream(spark, writer, output_dir, every)


def read_station_status(
    spark: SparkSession, output_dir: str, silent_after: timedelta = 3 * HOUR
) -> DataFrame:
    """Return the current status of each station.

    A station is ``silent`` if it lags the latest reading overall by more than ``silent_after``. The
    flag is computed at read time, because a silent station sends nothing that could update its row.
    """
    status_df = _status_table(spark, output_dir).read()
    max_event_time = status_df.agg(F.max("last_time")).scalar()
    return status_df.withColumn(
        "silent", max_event_time - F.col("last_time") > F.lit(silent_after)
    )


def stream_station_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return each station's hourly temperature summaries."""
    output_dir = output_dir or unique_scratch_path(spark, "live-hourly")
    start_station_hourly(
        stream_table(spark, data_dir, "conditions"), output_dir
    ).awaitTermination()
    return read_station_hourly(spark, output_dir)


def stream_station_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return each station's status."""
    output_dir = output_dir or unique_scratch_path(spark, "live-status")
    start_station_status(
        stream_table(spark, data_dir, "conditions"), output_dir
    ).awaitTermination()
    return read_station_status(spark, output_dir)


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("station_name", "hour_start").agg(
        F.sum("reading_count").alias("reading_count"),
        weighted_mean("avg_road_temp", "reading_count").alias("avg_road_temp"),
        weighted_mean("avg_air_temp", "reading_count").alias("avg_air_temp"),
        F.min("min_road_temp").alias("min_road_temp"),
    )


def _hourly_table(spark: SparkSession, output_dir: str) -> LiveTable:
    table_path = join_path(output_dir, "station_hourly")
    return LiveTable(spark, table_path, _HOURLY_SCHEMA, _merge_summaries)


def _status_table(spark: SparkSession, output_dir: str) -> LiveTable:
    merge = keep_latest_by(["station_name"])
    return LiveTable(
        spark, join_path(output_dir, "station_status"), _STATUS_SCHEMA, merge
    )
