"""Lagged correlation between temperature and hourly accident counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, TIME_SLOT_COLUMNS, hour_start, slot
from rimeway.functions.measures import correlation
from rimeway.operators.aggregates import accident_counts, mean_temperatures
from rimeway.operators.calendar import generate_time_steps
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import REPORT_YEAR, Period
from rimeway.sources.tables import read_inputs


def correlate_with_accidents(
    conditions: DataFrame,
    accidents: DataFrame,
    year: int = REPORT_YEAR,
    max_lag_hours: int = 12,
) -> DataFrame:
    """Compute the Pearson correlation of hourly accident counts with lagged mean temperatures.

    Rush hours are both busy and cool regardless of weather. ``adjusted_correlation`` controls for
    this seasonality by first subtracting each series' mean for the weekday and hour.
    """
    period = Period.year(year)
    hourly_means = mean_temperatures(
        filter_complete_readings(conditions, period), [hour_start("date_time")]
    )
    pairs = (
        generate_time_steps(conditions.sparkSession, period, HOUR, "hour_start")
        .join(accident_counts(accidents, hour_start, period), "hour_start", "left")
        .fillna({"accident_count": 0})
        .select("*", *slot("hour_start"))
        .withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(max_lag_hours))))
        .withColumn(
            "earlier_hour", F.col("hour_start") - F.col("lag_hours") * F.lit(HOUR)
        )
        .join(hourly_means.toDF("earlier_hour", "road", "air"), "earlier_hour", "left")
        .unpivot(
            ["lag_hours", *TIME_SLOT_COLUMNS, "accident_count"],
            ["road", "air"],
            "measure",
            "temperature",
        )
        # Keep hours without a temperature as null pairs, so every lag has an output row.
        .withColumn(
            "accidents",
            F.when(F.col("temperature").isNotNull(), F.col("accident_count")),
        )
    )

    def deseasonalize(column: str) -> Column:
        seasonal_mean = F.avg(column).over(
            Window.partitionBy("measure", "lag_hours", *TIME_SLOT_COLUMNS)
        )
        return (F.col(column) - seasonal_mean).alias(f"unusual_{column}")

    return (
        pairs.select("*", deseasonalize("temperature"), deseasonalize("accidents"))
        .groupBy("measure", "lag_hours")
        .agg(
            F.count("temperature").alias("pair_count"),
            correlation("temperature", "accidents").alias("correlation"),
            correlation("unusual_temperature", "unusual_accidents").alias(
                "adjusted_correlation"
            ),
        )
    )


def temperature_accident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate 2017 hourly accidents with road and air temperature at lags of 0 to 12 hours."""
    return correlate_with_accidents(*read_inputs(spark, data_dir))
