"""Matched and unmatched accidents in the weekday join for a short period's profile."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import day_of_week
from rimeway.operators.alignment import flag_weekday_matches, match_weekdays
from rimeway.operators.selection import filter_complete_readings, timed_accidents
from rimeway.period import Period
from rimeway.sources.tables import publish, read_inputs
from rimeway.sources.workspace import unique_scratch_path

FIRST_WORKDAYS = Period(datetime(2017, 1, 2), datetime(2017, 1, 4, 23, 59, 59))


class WeekdaySplit(NamedTuple):
    """Disjoint split of all accidents with a valid timestamp into matched and unmatched rows."""

    matched: DataFrame
    orphans: DataFrame


def split_orphans(
    conditions: DataFrame, accidents: DataFrame, period: Period, output_dir: str
) -> WeekdaySplit:
    """Split accidents by whether their weekday has a complete reading in the period.

    Both sets are written in a single pass, as partitions of ``output_dir/weekday_matches``.
    """
    flagged = flag_weekday_matches(
        *_prepare_weekday_join_inputs(conditions, accidents, period)
    )
    stored = publish(flagged, output_dir, "weekday_matches", partition_by=["matched"])
    return WeekdaySplit(
        matched=stored.filter(F.col("matched")).drop("matched"),
        orphans=stored.filter(~F.col("matched")).drop("matched"),
    )


def orphan_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return accidents whose weekday has no reading from 2 through 4 January 2017."""
    output_dir = output_dir or unique_scratch_path(spark, "orphans")
    return split_orphans(
        *read_inputs(spark, data_dir), FIRST_WORKDAYS, output_dir
    ).orphans


def matched_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents whose weekday has a reading from 2 through 4 January 2017."""
    return match_weekdays(
        *_prepare_weekday_join_inputs(*read_inputs(spark, data_dir), FIRST_WORKDAYS)
    )


def _prepare_weekday_join_inputs(
    conditions: DataFrame, accidents: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    return (
        timed_accidents(accidents).select(
            *accidents.columns, day_of_week("event_time")
        ),
        filter_complete_readings(conditions, period).select(day_of_week("date_time")),
    )
