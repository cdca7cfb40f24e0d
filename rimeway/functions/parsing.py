"""Strict string parsers. Each returns null for malformed input and never raises.

Spark's casts are too permissive for validation (they accept surrounding spaces, ``1.5f`` and dates
without a time), so each parser first validates the format of the entire string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimeway.functions.clock import day_of_week
from rimeway.functions.columns import ColumnOrName, as_column
from rimeway.functions.measures import is_finite

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_READING_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)

# The Gregorian calendar repeats, weekdays included, after this many years.
_CALENDAR_CYCLE_YEARS = 400


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return F.when(matches(text, _INTEGER_PATTERN), as_column(text).try_cast("long"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double."""
    number = as_column(text).try_cast("double")
    return F.when(is_finite(number) & matches(text, _NUMBER_PATTERN), number)


def parse_reading_time(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp.

    A ``T`` separator and fractional seconds are allowed.
    """
    return F.when(
        matches(text, _READING_TIME_PATTERN), as_column(text).try_cast("timestamp_ntz")
    )


def parse_accident_time(text: ColumnOrName, full_year: bool = False) -> Column:
    """Parse a valid ``M/d/y H:m`` timestamp, with or without zero padding.

    The year is taken literally, so ``17`` is the year 17. ``full_year`` requires four digits.
    """
    matches_format = _matches_accident_time_format(
        text, year_digits="4" if full_year else "1,4"
    )
    return F.when(
        matches_format, F.try_make_timestamp_ntz(*_split_accident_time(text), F.lit(0))
    )


def hour_text(text: ColumnOrName) -> Column:
    """Extract the raw hour substring from an ``M/d/y H:m`` string, so ``7`` and ``07`` differ."""
    return F.substring_index(F.substring_index(text, ":", 1), " ", -1)


def lenient_day_of_week(text: ColumnOrName) -> Column:
    """Return the ISO weekday of an ``M/d/y H:m`` string using lenient parsing.

    The year may have up to nine digits, a day past the end of the month is clamped to its last
    day, and ``24:00`` rolls over to the next day.
    """
    year, month, day, hour, minute = _split_accident_time(text)
    is_valid_time = ((hour <= 23) & (minute <= 59)) | ((hour == 24) & (minute == 0))
    is_parseable = (
        _matches_accident_time_format(text, year_digits="1,9")
        & day.between(1, 31)
        & is_valid_time
    )

    equivalent_year = year % _CALENDAR_CYCLE_YEARS + 2000
    month_start = F.try_make_timestamp_ntz(
        equivalent_year, month, *map(F.lit, (1, 0, 0, 0))
    ).cast("date")
    date = F.least(F.date_add(month_start, day - 1), F.last_day(month_start))
    return F.when(is_parseable, day_of_week(F.date_add(date, (hour == 24).cast("int"))))


def _matches_accident_time_format(text: ColumnOrName, year_digits: str) -> Column:
    return matches(
        text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{" + year_digits + "} [0-9]+:[0-9]+"
    )


def _split_accident_time(text: ColumnOrName) -> list[Column]:
    """Extract the year, month, day, hour and minute.

    Splitting on delimiters is cheaper than using regex capture groups.
    """
    fields = [
        F.substring_index(F.substring_index(text, " ", 1), "/", -1),
        F.substring_index(text, "/", 1),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1),
        hour_text(text),
        F.substring_index(text, ":", -1),
    ]
    return [field.try_cast("int") for field in fields]
