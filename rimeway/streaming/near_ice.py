"""Spatiotemporal join of the accident stream with the stream of freezing readings.

Either side can be arbitrarily late, so a stream-stream join would have to keep every raw row in
state indefinitely, with a busy station's rows skewed onto one key. Instead, each micro-batch is
deduplicated and stored in a Parquet history table partitioned by day. Later micro-batches read only
the days, and shuffle only the hours, that can contain a match for their rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.functions.clock import (
    DAY,
    HOUR,
    quantize_to_half_minute,
    period_index,
    explode_period_indexes,
)
from rimeway.functions.geo import POSITION_COLUMNS
from rimeway.functions.measures import is_finite, is_freezing
from rimeway.operators.lookup import join_lookup
from rimeway.operators.recent_readings import summarize_recent_readings
from rimeway.operators.selection import filter_located_accidents, timed_accidents
from rimeway.schemas import ROAD
from rimeway.sources.paths import join_path
from rimeway.sources.tables import Partitions, stream_table
from rimeway.sources.workspace import checkpoint, unique_scratch_path
from rimeway.streaming.live_table import LiveTable
from rimeway.streaming.runner import start_stream

# A history row is either an accident or a freezing reading; the other type's columns are null.
_ACCIDENT_COLUMNS = ("event_id", "event_time", *POSITION_COLUMNS)
_FROST_COLUMNS = ("station_location", "reading_time")
_HISTORY_SCHEMA = (
    "day bigint, event_id string, event_time timestamp_ntz, latitude double, longitude double, "
    "station_location string, reading_time timestamp_ntz, min_road_temp double"
)
_MATCH_SCHEMA = "event_id string, event_time timestamp_ntz, station_location string, min_road_temp double"


def start_accidents_near_ice(
    conditions: DataFrame,
    accidents: DataFrame,
    output_dir: str,
    radius_km: float = 3.0,
    max_age: timedelta = HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Match each accident to every nearby site with a freezing road reading shortly before it."""
    spark = conditions.sparkSession
    history_path = join_path(output_dir, "history")
    history_table = LiveTable(
        spark, history_path, _HISTORY_SCHEMA, _deduplicate_records, partition_by=["day"]
    )
    matches_table = _matches_table(spark, output_dir)

    def find_matches(
        accident_source: DataFrame, reading_source: DataFrame
    ) -> DataFrame:
        is_accident = F.col("event_id").isNotNull()
        return summarize_recent_readings(
            accident_source.filter(is_accident).select(*_ACCIDENT_COLUMNS),
            reading_source.filter(~is_accident).select(
                *_FROST_COLUMNS, "min_road_temp"
            ),
            radius_km,
            max_age,
            at_one_time=[_min_road_temp()],
            over_time=[_min_road_temp()],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(_deduplicate_records(batch_df))
        if batch_id == 0:
            pairs = find_matches(new_df, new_df)
        else:
            history_df = checkpoint(
                _read_candidate_history(history_table, batch_id, new_df, max_age)
            )
            pairs = find_matches(new_df, new_df.unionByName(history_df)).unionByName(
                find_matches(history_df, new_df)
            )
        matches_table.update(_aggregate_matches(pairs), batch_id)
        history_table.update(new_df, batch_id)

    writer = _union_inputs(conditions, accidents).writeStream.foreachBatch(
        process_batch
    )
    return start_stream(spark, writer, output_dir, every)


def read_accidents_near_ice(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the accident-site matches so far, each with its minimum road temperature."""
    return _matches_table(spark, output_dir).read()


def stream_accidents_near_ice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both inputs and return accidents within 3 km and an hour of a freezing reading."""
    output_dir = output_dir or unique_scratch_path(spark, "live-near-ice")
    conditions = stream_table(spark, data_dir, "conditions")
    accidents = stream_table(spark, data_dir, "accidents")
    start_accidents_near_ice(conditions, accidents, output_dir).awaitTermination()
    return read_accidents_near_ice(spark, output_dir)


def _union_inputs(conditions: DataFrame, accidents: DataFrame) -> DataFrame:
    freezing_readings = conditions.filter(is_finite(ROAD) & is_freezing(ROAD)).select(
        "station_location",
        quantize_to_half_minute("date_time").alias("reading_time"),
        F.col(ROAD).alias("min_road_temp"),
    )
    accidents_with_id = filter_located_accidents(accidents).filter(
        F.col("event_id").isNotNull()
    )
    reports = timed_accidents(accidents_with_id, full_year=True).select(
        *_ACCIDENT_COLUMNS
    )
    records = freezing_readings.unionByName(reports, allowMissingColumns=True)
    return records.withColumn("day", period_index(_record_time(), DAY))


def _record_time() -> Column:
    return F.coalesce("reading_time", "event_time")


def _deduplicate_records(arrivals: DataFrame) -> DataFrame:
    """Deduplicate accidents and keep each site's minimum temperature per quantized reading time."""
    return arrivals.groupBy("day", *_ACCIDENT_COLUMNS, *_FROST_COLUMNS).agg(
        _min_road_temp()
    )


def _read_candidate_history(
    history_table: LiveTable, batch_id: int, arrivals: DataFrame, max_age: timedelta
) -> DataFrame:
    """Read rows from earlier micro-batches, limited to the hours that can match ``arrivals``."""

    def get_candidate_periods(width: timedelta, column_name: str) -> DataFrame:
        periods = explode_period_indexes(
            _record_time() - F.lit(max_age), _record_time() + F.lit(max_age), width
        )
        return arrivals.select(periods.alias(column_name)).distinct()

    def filter_candidate_hours(history_df: DataFrame) -> DataFrame:
        with_hour = history_df.withColumn("hour", period_index(_record_time(), HOUR))
        return join_lookup(
            with_hour, get_candidate_periods(HOUR, "hour"), ["hour"], "left_semi"
        )

    return history_table.read(
        batch_id,
        Partitions.of(get_candidate_periods(DAY, "day"), "day"),
        filter_candidate_hours,
    )


def _min_road_temp() -> Column:
    return F.min("min_road_temp").alias("min_road_temp")


def _aggregate_matches(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("event_id", "event_time", "station_location").agg(
        _min_road_temp()
    )


def _matches_table(spark: SparkSession, output_dir: str) -> LiveTable:
    return LiveTable(
        spark, join_path(output_dir, "matches"), _MATCH_SCHEMA, _aggregate_matches
    )
