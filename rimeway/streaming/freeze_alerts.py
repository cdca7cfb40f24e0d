"""Freeze alerts that stay open until a station has had no freezing road readings for a set time.

Spark's session windows need either a watermark, which drops late readings, or complete mode, which
rewrites every alert in every micro-batch. Instead, the alert table holds the state: a micro-batch
merges its freezing readings with the adjacent stored alerts and upserts only the changed rows.

The table is partitioned by week, and an alert is written to every week it spans. A micro-batch
therefore reads only the partitions around its own readings, however late they arrive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    period_index,
    explode_period_indexes,
)
from rimeway.functions.measures import is_freezing
from rimeway.operators.selection import filter_road_readings
from rimeway.schemas import ROAD
from rimeway.sources.paths import join_path
from rimeway.sources.tables import Partitions, stream_table
from rimeway.sources.workspace import checkpoint, unique_scratch_path
from rimeway.streaming.live_table import LiveTable, keep_latest_by
from rimeway.streaming.runner import start_stream

_WEEK = 7 * DAY

_SCHEMA = (
    "station_name string, raised_at timestamp_ntz, last_trigger_at timestamp_ntz, "
    "trigger_count bigint, min_road_temp double, absorbed boolean, week bigint"
)


def start_freeze_alerts(
    conditions: DataFrame,
    output_dir: str,
    clear_after: timedelta = 90 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each station's freezing readings into alerts, with gaps up to ``clear_after``."""
    spark = conditions.sparkSession
    alerts_table = _alerts_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bursts = checkpoint(_aggregate_bursts(batch_df, clear_after))
        max_gap = F.lit(clear_after)
        weeks = explode_period_indexes(
            F.col("raised_at") - max_gap, F.col("last_trigger_at") + max_gap, _WEEK
        )
        affected_keys = bursts.select("station_name", weeks.alias("week")).distinct()
        stored_alerts = alerts_table.read(
            before=batch_id,
            partitions=Partitions.of(affected_keys, "week"),
            narrow=lambda df: df.join(
                affected_keys, affected_keys.columns, "left_semi"
            ),
        )
        alerts_table.update(
            _merge_bursts_into_alerts(
                _drop_absorbed_alerts(stored_alerts).distinct(), bursts, clear_after
            ),
            batch_id,
        )

    freezing_readings = filter_road_readings(conditions).filter(is_freezing(ROAD))
    writer = freezing_readings.select(
        "station_name", "date_time", ROAD
    ).writeStream.foreachBatch(process_batch)
    return start_stream(spark, writer, output_dir, every)


def read_freeze_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all alerts raised so far, including those still open."""
    is_first_week = F.col("week") == period_index("raised_at", _WEEK)
    return _drop_absorbed_alerts(
        _alerts_table(spark, output_dir).read(
            narrow=lambda df: df.filter(is_first_week)
        )
    )


def stream_freeze_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available readings and return the freeze alerts."""
    output_dir = output_dir or unique_scratch_path(spark, "live-alerts")
    start_freeze_alerts(
        stream_table(spark, data_dir, "conditions"), output_dir
    ).awaitTermination()
    return read_freeze_alerts(spark, output_dir)


def _aggregate_bursts(readings: DataFrame, clear_after: timedelta) -> DataFrame:
    """Pre-aggregate freezing readings by station and time bucket of width ``clear_after``.

    Readings in the same bucket always belong to the same alert, so one row can represent them.
    """
    buckets = readings.groupBy(
        "station_name", floor_time("date_time", clear_after).alias("block")
    )
    return buckets.agg(
        F.min("date_time").alias("raised_at"),
        F.max("date_time").alias("last_trigger_at"),
        F.count("*").alias("trigger_count"),
        F.min(ROAD).alias("min_road_temp"),
    ).drop("block")


def _merge_bursts_into_alerts(
    stored_alerts: DataFrame, bursts: DataFrame, clear_after: timedelta
) -> DataFrame:
    """Return new and updated alerts, plus ``absorbed`` tombstones for the alerts they supersede.

    A station has at most one burst and one alert per time bucket, which bounds the size of each
    window partition.
    """
    intervals = bursts.withColumn("is_new", F.lit(True)).unionByName(
        stored_alerts.withColumn("is_new", F.lit(False))
    )
    station_window = Window.partitionBy("station_name").orderBy("raised_at")
    prev_max_end = F.max("last_trigger_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("raised_at", "last_trigger_at")
    changed_alerts = (
        intervals.withColumn(
            "opens", F.col("raised_at") - prev_max_end > F.lit(clear_after)
        )
        .withColumn("alert_no", F.count_if("opens").over(station_window))
        .groupBy("station_name", "alert_no")
        .agg(
            F.struct(
                F.min("raised_at").alias("raised_at"),
                F.max("last_trigger_at").alias("last_trigger_at"),
            ).alias("whole"),
            F.sum("trigger_count").alias("trigger_count"),
            F.min("min_road_temp").alias("min_road_temp"),
            F.collect_list(F.when(~F.col("is_new"), span)).alias("stored_as"),
            F.bool_or("is_new").alias("is_changed"),
        )
        .filter("is_changed")
    )
    absorbed_spans = F.filter(
        "stored_as", lambda old: old["raised_at"] != F.col("whole.raised_at")
    )
    spans = F.posexplode(F.concat(F.array("whole"), absorbed_spans)).alias(
        "place", "span"
    )
    return (
        changed_alerts.select("*", spans)
        .select("*", "span.*", (F.col("place") > 0).alias("absorbed"))
        .select(*stored_alerts.columns, "absorbed")
        .withColumn(
            "week", explode_period_indexes("raised_at", "last_trigger_at", _WEEK)
        )
    )


def _drop_absorbed_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(~F.col("absorbed")).drop("absorbed", "week")


def _alerts_table(spark: SparkSession, output_dir: str) -> LiveTable:
    merge = keep_latest_by(["week", "station_name", "raised_at"])
    return LiveTable(
        spark, join_path(output_dir, "alerts"), _SCHEMA, merge, partition_by=["week"]
    )
