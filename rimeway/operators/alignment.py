"""Alignment of readings and accidents by weekday and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, day_name

MEASURE_COLUMNS = ("avg_road_temp", "avg_air_temp", "accident_count")


def flag_weekday_matches(accidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Add a ``matched`` flag indicating whether any reading has the accident's ``day_of_week``."""
    weekdays = (
        readings.select("day_of_week").distinct().withColumn("matched", F.lit(True))
    )
    # Safe to broadcast because there are only seven weekdays.
    flagged = accidents.join(F.broadcast(weekdays), "day_of_week", "left")
    return flagged.select(
        *accidents.columns, F.col("matched").isNotNull().alias("matched")
    )


def match_weekdays(accidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return accidents whose weekday has a reading, without duplicating rows."""
    return (
        flag_weekday_matches(accidents, readings)
        .filter(F.col("matched"))
        .drop("matched")
    )


def find_unmatched_accidents(accidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Return accidents whose weekday has no reading."""
    return (
        flag_weekday_matches(accidents, readings)
        .filter(~F.col("matched"))
        .drop("matched")
    )


def align_profiles(
    means: DataFrame, counts: DataFrame, keys: Sequence[str] = TIME_SLOT_COLUMNS
) -> DataFrame:
    """Full outer join means and counts. Measures missing from either side are null, not zero."""
    return means.join(counts, list(keys), "full").select(*keys, *MEASURE_COLUMNS)


def keep_measured_weekdays(profile: DataFrame, *group_keys: str) -> DataFrame:
    """Drop weekdays that have no road temperature in any hour.

    Filtering the aligned profile is cheap, whereas filtering raw rows would need a second scan.
    """
    weekday_window = Window.partitionBy(*group_keys, "day_of_week")
    flagged = profile.withColumn(
        "measured", F.count("avg_road_temp").over(weekday_window) > 0
    )
    return flagged.filter("measured").drop("measured")


def finalize_profile(aligned: DataFrame, *group_keys: str) -> DataFrame:
    """Keep measured weekdays and add day names for output, per ``group_keys`` if given."""
    # A single profile has at most 168 rows, so all later steps can reuse one partition.
    profile = aligned if group_keys else aligned.repartition(1)
    filtered = keep_measured_weekdays(profile, *group_keys)
    return filtered.select(
        *group_keys, "day_of_week", day_name(), "hour_of_day", *MEASURE_COLUMNS
    )


def order_profile(profile: DataFrame) -> DataFrame:
    """Sort a single profile by weekday and hour, and add a one-based ``row_position``."""
    position = F.row_number().over(Window.orderBy(*TIME_SLOT_COLUMNS))
    return profile.withColumn("row_position", position).orderBy(*TIME_SLOT_COLUMNS)
