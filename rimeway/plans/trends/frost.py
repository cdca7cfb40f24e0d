"""Accident rates by road condition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, TIME_SLOT_COLUMNS, hour_start, slot
from rimeway.functions.measures import is_freezing
from rimeway.operators.aggregates import accident_counts
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import YEAR_2017, Period
from rimeway.schemas import ROAD
from rimeway.sources.tables import read_inputs


def observed_hours(
    conditions: DataFrame, accidents: DataFrame, period: Period = YEAR_2017
) -> DataFrame:
    """Return one row per calendar hour with a complete reading, including weekday and hour of day.

    Each row has the mean ``road_temp``, the ``freezing_share`` of readings and the
    ``accident_count``. Accidents in other hours are excluded because the road condition is unknown.
    """
    hourly_stats = (
        filter_complete_readings(conditions, period)
        .groupBy(hour_start("date_time"))
        .agg(
            F.avg(ROAD).alias("road_temp"),
            (F.count_if(is_freezing(ROAD)) / F.count("*")).alias("freezing_share"),
        )
    )
    joined = hourly_stats.join(
        accident_counts(accidents, hour_start, period), "hour_start", "left"
    )
    return joined.fillna({"accident_count": 0}).select("*", *slot("hour_start"))


def rate_by_temperature_band(hourly_stats: DataFrame, band_width: int = 5) -> DataFrame:
    """Compute accidents per observed hour for each road temperature band.

    ``expected_accidents`` sums the weekday-and-hour baseline over the band's hours.
    """
    # Round first so floating-point error cannot push a boundary value into the lower band.
    band_low = F.try_multiply(
        F.floor(F.round("road_temp", 6) / band_width), F.lit(band_width)
    )
    baseline = F.avg("accident_count").over(Window.partitionBy(*TIME_SLOT_COLUMNS))
    return (
        hourly_stats.withColumn("usual_count", baseline)
        .groupBy(band_low.alias("band_low"))
        .agg(
            F.count("*").alias("observed_hours"),
            F.sum("accident_count").alias("accident_count"),
            F.avg("accident_count").alias("accidents_per_hour"),
            F.sum("usual_count").alias("expected_accidents"),
        )
    )


def split_profile_by_frost(
    hourly_stats: DataFrame, min_freezing_share: float = 0.5
) -> DataFrame:
    """Compare accident counts and rates in freezing and non-freezing hours, by weekday and hour."""
    is_freezing_hour = F.col("freezing_share") >= min_freezing_share

    def sum_accidents_if(predicate: Column) -> Column:
        return F.sum(F.when(predicate, F.col("accident_count")).otherwise(0))

    totals = hourly_stats.groupBy(*TIME_SLOT_COLUMNS).agg(
        F.count_if(is_freezing_hour).alias("freezing_hours"),
        F.count_if(~is_freezing_hour).alias("other_hours"),
        sum_accidents_if(is_freezing_hour).alias("freezing_accidents"),
        sum_accidents_if(~is_freezing_hour).alias("other_accidents"),
    )
    freezing_rate = F.try_divide("freezing_accidents", "freezing_hours")
    other_rate = F.try_divide("other_accidents", "other_hours")
    return totals.withColumn("rate_ratio", F.try_divide(freezing_rate, other_rate))


def summarize_frost_onsets(
    hourly_stats: DataFrame,
    mild_hours: int = 6,
    hours_after: int = 12,
    min_freezing_share: float = 0.5,
) -> DataFrame:
    """Compare accidents around frost onsets with the weekday-and-hour baseline.

    An onset is a freezing hour directly preceded by ``mild_hours`` observed non-freezing hours.
    Returns one row per hour offset, aggregated over all onsets.
    """
    baseline = F.avg("accident_count").over(Window.partitionBy(*TIME_SLOT_COLUMNS))
    offsets = F.explode(F.sequence(F.lit(-mild_hours), F.lit(hours_after)))
    offset = F.col("hours_since_onset")
    is_freezing_hour = F.col("freezing_share") >= min_freezing_share

    # Treat every hour as a candidate onset, with its surrounding hours in one window partition.
    onset_window = Window.partitionBy(F.col("hour_start") - offset * F.lit(HOUR))
    matches_pattern = ((offset < 0) & ~is_freezing_hour) | (
        (offset == 0) & is_freezing_hour
    )
    return (
        hourly_stats.withColumn("usual_count", baseline)
        .withColumn("hours_since_onset", offsets)
        .withColumn(
            "at_onset", F.count_if(matches_pattern).over(onset_window) == mild_hours + 1
        )
        .filter("at_onset")
        .groupBy("hours_since_onset")
        .agg(
            F.count("*").alias("observed_hours"),
            F.sum("accident_count").alias("accident_count"),
            F.sum("usual_count").alias("expected_accidents"),
        )
        .withColumn("rate_ratio", F.try_divide("accident_count", "expected_accidents"))
    )


def accident_rate_by_road_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and expected 2017 accidents for each 5-degree road temperature band."""
    return rate_by_temperature_band(observed_hours(*read_inputs(spark, data_dir)))


def freezing_accident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 accident profile split into freezing and non-freezing hours."""
    return split_profile_by_frost(observed_hours(*read_inputs(spark, data_dir)))


def frost_onset_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents by hour relative to frost onset, to help schedule road gritting."""
    return summarize_frost_onsets(observed_hours(*read_inputs(spark, data_dir)))
