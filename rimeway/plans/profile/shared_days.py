"""The weekly profile over the days that both feeds cover, as rates instead of totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, calendar_date, slot
from rimeway.operators.aggregates import (
    accident_counts,
    pooled_means,
    temperature_partials,
)
from rimeway.operators.selection import filter_complete_readings
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint


def build_rate_profile(conditions: DataFrame, accidents: DataFrame) -> DataFrame:
    """Compute accidents per day and mean temperatures over dates present in both feeds.

    Excluding other dates keeps gaps in either feed from biasing the rates or means. Any weekday
    with a shared date gets a row for each of the 24 hours.
    """

    def group_keys(time_col: str) -> list[Column]:
        return [calendar_date(time_col), *slot(time_col)]

    partials = temperature_partials(
        filter_complete_readings(conditions), group_keys("date_time")
    )
    hourly_totals = partials.unionByName(
        accident_counts(accidents, group_keys), allowMissingColumns=True
    )
    date_window = Window.partitionBy("calendar_date")
    in_both_feeds = (F.count("road_n").over(date_window) > 0) & (
        F.count("accident_count").over(date_window) > 0
    )
    shared_totals = checkpoint(
        hourly_totals.withColumn("in_both", in_both_feeds).filter("in_both")
    )

    all_slots = (
        shared_totals.groupBy("day_of_week")
        .agg(F.count_distinct("calendar_date").alias("shared_days"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    slot_metrics = shared_totals.groupBy(*TIME_SLOT_COLUMNS).agg(
        F.sum("accident_count").alias("accident_count"), *pooled_means()
    )
    profile = all_slots.join(slot_metrics, list(TIME_SLOT_COLUMNS), "left").fillna(
        {"accident_count": 0}
    )
    return profile.select(
        *TIME_SLOT_COLUMNS,
        "shared_days",
        "accident_count",
        (F.col("accident_count") / F.col("shared_days")).alias("accidents_per_day"),
        "avg_road_temp",
        "avg_air_temp",
    )


def shared_days_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident rates and mean temperatures by weekday and hour over all shared dates."""
    return build_rate_profile(*read_inputs(spark, data_dir))
