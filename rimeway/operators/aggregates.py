"""Aggregations for mean temperatures and accident counts.

All of these use map-side partial aggregation before the shuffle, so data skew across stations or
hours adds no cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.functions.columns import ColumnOrName
from rimeway.functions.measures import finite_or_null
from rimeway.operators.selection import timed_accidents
from rimeway.period import ALL_TIME, Period
from rimeway.schemas import AIR, ROAD

PARTIAL_AGG_COLUMNS = ("road_sum", "road_n", "air_sum", "air_n")

# Derives grouping keys from a timestamp column, e.g. ``slot``.
TimeKeys = Callable[[str], Column | list[Column]]


def project_measures(readings: DataFrame) -> DataFrame:
    """Select the weekday, hour, road temperature and air temperature of each reading."""
    return readings.select(*slot("date_time"), ROAD, AIR)


def stack_measures(readings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Unpivot each reading into two rows of keys, ``measure`` ('road' or 'air') and ``value``."""
    wide = readings.select(*keys, F.col(ROAD).alias("road"), F.col(AIR).alias("air"))
    return wide.unpivot(wide.columns[:-2], ["road", "air"], "measure", "value")


def mean_temperatures(
    readings: DataFrame, keys: Sequence[ColumnOrName] = TIME_SLOT_COLUMNS
) -> DataFrame:
    """Compute ``avg_road_temp`` and ``avg_air_temp`` per group, each over its own finite values."""
    return readings.groupBy(*keys).agg(
        F.avg(finite_or_null(ROAD)).alias("avg_road_temp"),
        F.avg(finite_or_null(AIR)).alias("avg_air_temp"),
    )


def partial_sums() -> list[Column]:
    """Build ``PARTIAL_AGG_COLUMNS`` expressions: the sum and count of finite values per measure."""
    return [
        F.sum(finite_or_null(ROAD)).alias("road_sum"),
        F.count(finite_or_null(ROAD)).alias("road_n"),
        F.sum(finite_or_null(AIR)).alias("air_sum"),
        F.count(finite_or_null(AIR)).alias("air_n"),
    ]


def temperature_partials(
    readings: DataFrame, keys: Sequence[ColumnOrName] = TIME_SLOT_COLUMNS
) -> DataFrame:
    """Compute ``PARTIAL_AGG_COLUMNS`` per group. Unlike means, these are fully additive."""
    return readings.groupBy(*keys).agg(*partial_sums())


def pooled_means() -> list[Column]:
    """Build expressions that aggregate ``PARTIAL_AGG_COLUMNS`` into pooled road and air means."""
    return [
        F.try_divide(F.sum("road_sum"), F.sum("road_n")).alias("avg_road_temp"),
        F.try_divide(F.sum("air_sum"), F.sum("air_n")).alias("avg_air_temp"),
    ]


def merge_partials(
    partials: DataFrame, keys: Sequence[ColumnOrName] = TIME_SLOT_COLUMNS
) -> DataFrame:
    """Roll up partial aggregates into mean temperatures without rescanning the readings."""
    return partials.groupBy(*keys).agg(*pooled_means())


def count_accidents_by_date_text(accidents: DataFrame) -> DataFrame:
    """Compute ``accident_count`` per ``date_text``.

    Parsing timestamps is much more expensive than counting, and a year has only about half a
    million minutes. Jobs that only need timestamps aggregate first, then parse each string once.
    """
    return accidents.groupBy("date_text").agg(F.count("*").alias("accident_count"))


def accident_counts(
    accidents: DataFrame, time_keys: TimeKeys = slot, period: Period = ALL_TIME
) -> DataFrame:
    """Compute ``accident_count`` per time key for reports with a valid timestamp in ``period``."""
    minute_counts = timed_accidents(count_accidents_by_date_text(accidents), period)
    return minute_counts.groupBy(time_keys("event_time")).agg(
        F.sum("accident_count").alias("accident_count")
    )
