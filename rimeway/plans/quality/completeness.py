"""Daily completeness and data quality metrics for readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.measures import is_finite
from rimeway.schemas import AIR, CONDITIONS, ROAD
from rimeway.sources.tables import read_table


def summarize_feed_quality(conditions: DataFrame) -> DataFrame:
    """Count rows, stations, hours covered, and incomplete, null-station or duplicate rows per date.

    Readings without a timestamp are grouped under a null date. Aggregating in stages (distinct row,
    station and day, then day) gives three distinct counts without expanding the input threefold.
    """
    row_count = F.col("count")
    is_incomplete = ~(is_finite(ROAD) & is_finite(AIR))
    station_days = (
        conditions.groupBy(*CONDITIONS.names)
        .count()
        .groupBy(F.col("date_time").cast("date").alias("reading_date"), "station_name")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count - 1).alias("repeats"),
            F.sum(F.when(is_incomplete, row_count).otherwise(0)).alias("incomplete"),
            F.bit_or(F.expr("shiftleft(1, hour(date_time))")).alias("hour_bits"),
        )
    )
    null_station_count = F.when(
        F.col("station_name").isNull(), F.col("rows")
    ).otherwise(0)
    return station_days.groupBy("reading_date").agg(
        F.sum("rows").alias("reading_count"),
        F.count("station_name").alias("station_count"),
        F.coalesce(F.bit_count(F.bit_or("hour_bits")), F.lit(0)).alias("hours_covered"),
        F.sum("incomplete").alias("missing_measures"),
        F.sum(null_station_count).alias("nameless"),
        F.sum("repeats").alias("repeated_rows"),
    )


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quality metrics for the readings, to review before relying on a profile."""
    return summarize_feed_quality(read_table(spark, data_dir, "conditions"))
