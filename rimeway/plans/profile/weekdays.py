"""Write full reading and accident records partitioned by weekday.

Each task writes its own rows to the seven partition directories, so no shuffle is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, format_to_minute, slot
from rimeway.operators.selection import filter_time_range
from rimeway.operators.time_keys import (
    hour_from_timestamp,
    normalize_event_time,
    weekday_from_timestamp,
    weekday_label,
)
from rimeway.period import YEAR_2017, Period
from rimeway.schemas import ACCIDENTS, AIR, ROAD
from rimeway.sources.tables import publish, read_table
from rimeway.sources.workspace import unique_scratch_path


def partition_conditions_by_weekday(
    conditions: DataFrame, output_dir: str, period: Period = YEAR_2017
) -> DataFrame:
    """Write the period's readings to ``output_dir/readings``, partitioned by weekday."""
    with_weekday = weekday_from_timestamp(filter_time_range(conditions, period=period))
    with_hour = hour_from_timestamp(weekday_label(with_weekday))
    readings = with_hour.withColumnRenamed("calendar_date", "reading_date")
    return publish(readings, output_dir, "readings", partition_by=["day_of_week"])


def partition_accidents_by_weekday(accidents: DataFrame, output_dir: str) -> DataFrame:
    """Write accidents with parsed timestamps to ``output_dir/accidents``, partitioned by weekday.

    Weekday partitions are under ``time_status=valid``; other rows go to ``time_status=invalid``.
    """
    status = F.when(F.col("event_time").isNotNull(), "valid").otherwise("invalid")
    parsed = normalize_event_time(accidents)
    with_keys = parsed.select("*", *slot("event_time"), status.alias("time_status"))
    return publish(
        with_keys, output_dir, "accidents", partition_by=["time_status", "day_of_week"]
    )


def readings_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 2017 readings to weekday partitions and read them back with date, weekday and hour."""
    output_dir = output_dir or unique_scratch_path(spark, "weekdays")
    conditions = read_table(spark, data_dir, "conditions")
    stored = partition_conditions_by_weekday(conditions, output_dir)
    return stored.select(
        "record_id", "reading_date", "day_of_week", "day_name", "hour_of_day", ROAD, AIR
    )


def accidents_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all accidents to weekday partitions and read them back with ISO timestamps."""
    output_dir = output_dir or unique_scratch_path(spark, "weekdays")
    accidents = read_table(spark, data_dir, "accidents")
    stored = partition_accidents_by_weekday(accidents, output_dir)
    return stored.select(
        *ACCIDENTS.names,
        format_to_minute("event_time").alias("event_time_iso"),
        *TIME_SLOT_COLUMNS
    )
