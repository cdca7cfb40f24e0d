"""Calendar keys and arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are independent of that zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimeway.functions.columns import ColumnOrName, as_column

# Weekday labels in ISO order: Monday is day 1.
DAY_NAMES = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

# A time slot is one of the 168 hours of the week.
TIME_SLOT_COLUMNS = ("day_of_week", "hour_of_day")

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)


def wall_clock(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit(timestamp)`` would attach the local time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def day_of_week(time: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(time) + 1).alias("day_of_week")


def hour_of_day(time: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(time).alias("hour_of_day")


def slot(time: ColumnOrName) -> list[Column]:
    """Return the two ``TIME_SLOT_COLUMNS`` keys for a timestamp."""
    return [day_of_week(time), hour_of_day(time)]


def day_name(weekday: ColumnOrName = "day_of_week") -> Column:
    """Map an ISO weekday to its name, ``MONDAY`` to ``SUNDAY``."""
    return F.get(F.lit(list(DAY_NAMES)), as_column(weekday) - 1).alias("day_name")


def calendar_date(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date").alias("calendar_date")


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the period containing ``time``, counted from the Unix epoch.

    ``duration`` is the period length and must be a whole number of hours.
    """
    epoch_hours = F.unix_date(calendar_date(time)) * 24 + F.hour(time)
    return F.floor(epoch_hours / (duration // HOUR))


def explode_period_indexes(
    start: ColumnOrName, end: ColumnOrName, duration: timedelta
) -> Column:
    """Generate one row per ``period_index`` from ``start`` to a later ``end``, inclusive."""
    return F.explode(
        F.sequence(period_index(start, duration), period_index(end, duration))
    )


def month_of_year(time: ColumnOrName) -> Column:
    """Return the month number, from 1 to 12."""
    return F.month(time).alias("month_of_year")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(calendar_date(time), "month").alias("month_start")


def floor_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``time``.

    As with any time window, Spark drops rows with a null timestamp and allows only one window
    duration per projection.
    """
    return F.window(time, f"{duration // timedelta(seconds=1)} seconds")["start"]


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. See ``floor_time`` for caveats."""
    return floor_time(time, HOUR).alias("hour_start")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_epoch_minutes(time: ColumnOrName) -> Column:
    """Return minutes since the Unix epoch, rounded down. See ``floor_time`` for caveats."""
    epoch_seconds = (floor_time(time, MINUTE) - wall_clock(_EPOCH)).cast("long")
    return (epoch_seconds / 60).cast("long")


def quantize_to_half_minute(time: ColumnOrName) -> Column:
    """Snap a timestamp to the midpoint of its minute, leaving whole minutes unchanged.

    This preserves comparisons against any whole-minute timestamp. See ``floor_time`` for caveats.
    """
    minute = floor_time(time, MINUTE)
    return F.when(as_column(time) > minute, minute + F.lit(MINUTE / 2)).otherwise(
        minute
    )


def format_to_minute(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring_index(as_column(time).cast("string"), ":", 2)
