"""Intermediate tables of the weekly profile, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from rimeway.functions.clock import format_to_minute
from rimeway.operators.aggregates import (
    accident_counts,
    mean_temperatures,
    project_measures,
)
from rimeway.operators.alignment import align_profiles, finalize_profile, order_profile
from rimeway.operators.selection import filter_time_range
from rimeway.operators.time_keys import (
    hour_from_text,
    hour_from_timestamp,
    normalize_event_time,
    weekday_from_timestamp,
    weekday_label,
)
from rimeway.operators.validation import CONDITION_FEED, add_reject_reason
from rimeway.sources.tables import read_table


def readings_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings for 2017."""
    return filter_time_range(read_table(spark, data_dir, "conditions"))


def checked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, with a reject reason for those that no profile can use."""
    return add_reject_reason(read_table(spark, data_dir, "conditions"), CONDITION_FEED)


def reading_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and weekday of each reading."""
    return weekday_from_timestamp(_reading_times(spark, data_dir))


def reading_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name of each reading."""
    return weekday_label(reading_weekdays(spark, data_dir))


def reading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day of each reading."""
    return hour_from_timestamp(_reading_times(spark, data_dir))


def accident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's raw date text and ISO timestamp (null if the text is invalid)."""
    parsed = normalize_event_time(read_table(spark, data_dir, "accidents"))
    return parsed.select(
        "event_id", "date_text", format_to_minute("event_time").alias("event_time_iso")
    )


def accident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each accident's date text, even if the date is invalid."""
    return hour_from_text(
        read_table(spark, data_dir, "accidents").select("event_id", "date_text")
    )


def slotted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday, hour and temperatures of each 2017 reading."""
    return project_measures(readings_in_year(spark, data_dir))


def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average 2017 temperatures by weekday and hour, including readings with only one measure."""
    return mean_temperatures(slotted_measures(spark, data_dir))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents across all years by weekday and hour."""
    return accident_counts(read_table(spark, data_dir, "accidents"))


def aligned_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``weekly_means`` and ``weekly_counts``, keeping unmatched hours from both sides."""
    return align_profiles(weekly_means(spark, data_dir), weekly_counts(spark, data_dir))


def ordered_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``aligned_sides`` for weekdays with readings, labeled and numbered in week order."""
    return order_profile(finalize_profile(aligned_sides(spark, data_dir)))


def _reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conditions").select("record_id", "date_time")
