"""Row filters shared by all jobs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.geo import is_valid_position
from rimeway.functions.measures import is_finite
from rimeway.operators.time_keys import normalize_event_time
from rimeway.period import ALL_TIME, YEAR_2017, Period
from rimeway.schemas import AIR, ROAD


def sql_over_view(
    df: DataFrame, view_name: str, query: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Register ``df`` as a temporary view and run a SQL query with ``:name`` parameters.

    Datetimes are bound as strings, so comparisons with wall-clock columns are time zone independent.
    """
    df.createOrReplaceTempView(view_name)
    bound_args = {
        name: value.isoformat(" ") if isinstance(value, datetime) else value
        for name, value in (args or {}).items()
    }
    return df.sparkSession.sql(query, args=bound_args)


def filter_time_range(
    df: DataFrame, time_col: str = "date_time", period: Period = YEAR_2017
) -> DataFrame:
    """Return rows whose ``time_col`` is non-null and within the period."""
    return df.filter(period.contains(time_col))


def filter_complete_readings(
    conditions: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Return readings in the period with finite road and air temperatures."""
    in_period = filter_time_range(conditions, period=period)
    return in_period.filter(is_finite(ROAD) & is_finite(AIR))


def filter_station_readings(
    conditions: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Apply ``filter_complete_readings`` and drop readings with a null station name."""
    return filter_complete_readings(conditions, period).filter(
        F.col("station_name").isNotNull()
    )


def filter_road_readings(conditions: DataFrame) -> DataFrame:
    """Return readings with a station, time and finite road temperature; air temperature is optional."""
    non_null_readings = conditions.filter(
        F.col("station_name").isNotNull() & F.col("date_time").isNotNull()
    )
    return non_null_readings.filter(is_finite(ROAD))


def timed_accidents(
    accidents: DataFrame, period: Period = ALL_TIME, full_year: bool = False
) -> DataFrame:
    """Return accidents with a valid timestamp within the period, normalized as ``event_time``."""
    normalized = normalize_event_time(accidents, full_year=full_year)
    return filter_time_range(normalized, "event_time", period)


def filter_located_accidents(accidents: DataFrame) -> DataFrame:
    """Return accidents with a valid position."""
    return accidents.filter(is_valid_position())


def deduplicate_accidents(accidents: DataFrame) -> DataFrame:
    """Keep each case number's earliest report that has a valid position and a four-digit year.

    Ties within a minute are broken by latitude, then longitude.
    """
    valid_reports = filter_located_accidents(accidents).filter(F.col("event_id") != "")
    earliest = F.min(F.struct("event_time", "latitude", "longitude")).alias("earliest")
    by_case = timed_accidents(valid_reports, full_year=True).groupBy("event_id")
    return by_case.agg(earliest).select("event_id", "earliest.*")
