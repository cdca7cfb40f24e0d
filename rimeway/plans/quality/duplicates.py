"""Deduplicate readings and detect duplicate accident reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.selection import filter_station_readings
from rimeway.schemas import AIR, CONDITIONS, ROAD
from rimeway.sources.tables import read_table


def deduplicate_readings(conditions: DataFrame) -> DataFrame:
    """Keep one complete reading per station and timestamp, with the group size in ``copies``.

    The highest record id is kept. Ties are broken by road temperature, air temperature and
    location, so the result is independent of arrival order.
    """
    max_record = F.max(F.struct("record_id", ROAD, AIR, "station_location"))
    return (
        filter_station_readings(conditions)
        .groupBy("date_time", "station_name")
        .agg(max_record.alias("best"), F.count("*").alias("copies"))
        .select("*", "best.*")
        .select(*CONDITIONS.names, "copies")
    )


def find_repeated_ids(accidents: DataFrame) -> DataFrame:
    """Return event ids with multiple reports, flagging conflicts in time or location.

    Ids are compared after trimming spaces and uppercasing ASCII letters.
    """
    key = F.translate(F.trim("event_id"), ascii_lowercase, ascii_uppercase)
    # Wrap columns in a struct so that null is counted as a distinct value.
    return (
        accidents.filter(F.trim("event_id") != "")
        .groupBy(key.alias("event_key"))
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct(F.struct("date_text")).alias("time_versions"),
            F.count_distinct(F.struct("longitude", "latitude")).alias("place_versions"),
        )
        .filter(F.col("report_count") > 1)
        .withColumn("conflicting", F.greatest("time_versions", "place_versions") > 1)
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings deduplicated by station and timestamp."""
    return deduplicate_readings(read_table(spark, data_dir, "conditions"))


def repeated_accident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids that inflate the counts through duplicate or conflicting reports."""
    return find_repeated_ids(read_table(spark, data_dir, "accidents"))
