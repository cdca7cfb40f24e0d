"""Add weekday and hour key columns to DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import calendar_date, day_name, day_of_week, hour_of_day
from rimeway.functions.parsing import parse_accident_time
from rimeway.operators.projection import with_column_no_pushdown


def weekday_from_timestamp(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Add ``calendar_date`` and its ISO ``day_of_week``."""
    return df.select("*", calendar_date(time_col), day_of_week(time_col))


def hour_from_timestamp(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Add the wall-clock ``hour_of_day``."""
    return df.withColumn("hour_of_day", hour_of_day(time_col))


def weekday_label(df: DataFrame) -> DataFrame:
    """Add ``day_name``, derived from ``day_of_week``."""
    return df.withColumn("day_name", day_name())


def normalize_event_time(
    accidents: DataFrame, text_col: str = "date_text", full_year: bool = False
) -> DataFrame:
    """Parse the ``M/d/y H:m`` string into an ``event_time`` timestamp; null if parsing fails."""
    return with_column_no_pushdown(
        accidents, "event_time", parse_accident_time(text_col, full_year)
    )


def hour_from_text(accidents: DataFrame, text_col: str = "date_text") -> DataFrame:
    """Extract ``hour_of_day`` from the digits between the first space and the first colon.

    The date is not validated, so records with an invalid date can still get an hour.
    """
    hour_digits = F.regexp_extract(text_col, r"\A[^ :]* ([0-9]+):", 1)
    return accidents.withColumn("hour_of_day", hour_digits.try_cast("int"))
