"""Impute road temperatures when a sensor fails, and forecast freezing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, hour_start, wall_clock
from rimeway.functions.measures import (
    DEFAULT_MEAN_ERROR,
    freezing_probability,
    is_freezing,
    plausible_temperature_or_null,
)
from rimeway.operators.aggregates import mean_temperatures
from rimeway.operators.selection import filter_road_readings, filter_station_readings
from rimeway.period import TRAINING_END
from rimeway.plans.models.daily_rhythm import DailySeasonalityModel
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

# Differences above this many degrees are treated as sensor faults and excluded from training.
_MAX_PLAUSIBLE_DIFFERENCE = 30.0


def estimate_road_temperatures(
    conditions: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Estimate road temperature per station and timestamp from ``training_end`` onward.

    The estimate is the air temperature plus the fitted road-air difference, which depends on the
    station's sun exposure at that hour and season. Rows without an air temperature are dropped.
    """
    is_training = F.col("date_time") < wall_clock(training_end)
    road_air_diff = _null_if_outlier(F.col(ROAD) - F.col(AIR))
    model = DailySeasonalityModel.fit(
        filter_station_readings(conditions).filter(is_training),
        "date_time",
        road_air_diff,
        training_end,
    )

    scoring_df = conditions.filter(F.col("station_name").isNotNull() & ~is_training)
    mean_readings = mean_temperatures(scoring_df, ["station_name", "date_time"]).select(
        "station_name",
        "date_time",
        F.col("avg_air_temp").alias("air_temp"),
        F.col("avg_road_temp").alias("measured_road_temp"),
    )
    predictions = model.predict(
        mean_readings.dropna(subset="air_temp"), "date_time", "gap"
    )
    return predictions.withColumn(
        "estimated_road_temp", F.col("air_temp") + F.col("gap")
    ).drop("gap")


def forecast_freezing(
    conditions: DataFrame, hours_ahead: int = 3, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast the probability that the road is freezing ``hours_ahead`` hours later.

    Each station and hour from ``training_end`` onward is scored. The predicted minimum is the
    current temperature plus the fitted change for that station, hour and season. It is converted to
    a probability using the mean absolute error on the training set.
    """
    station_hours = checkpoint(_aggregate_station_hours(conditions, hours_ahead))
    is_label_known = F.col("hour_start") <= wall_clock(
        training_end - (hours_ahead + 1) * HOUR
    )
    training_df = station_hours.filter(is_label_known)
    temp_change = _null_if_outlier(F.col("later_low") - F.col("level"))
    model = DailySeasonalityModel.fit(
        training_df, "hour_start", temp_change, training_end
    )

    fitted = model.predict(training_df, "hour_start", "usual_change")
    (mean_abs_error,) = fitted.agg(
        F.avg(F.abs(temp_change - F.col("usual_change")))
    ).first()
    probability = freezing_probability(
        F.col("level") + F.col("usual_change"),
        DEFAULT_MEAN_ERROR if mean_abs_error is None else mean_abs_error,
    )

    scoring_df = station_hours.filter(F.col("hour_start") >= wall_clock(training_end))
    return model.predict(scoring_df, "hour_start", "usual_change").select(
        "station_name",
        "hour_start",
        is_freezing("low").alias("freezing_now"),
        is_freezing("later_low").alias("freezing_later"),
        probability.alias("freeze_probability"),
    )


def road_temp_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measured road temperatures and estimates from air temperature, from 2018 onward."""
    return estimate_road_temperatures(read_table(spark, data_dir, "conditions"))


def road_freeze_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three-hour-ahead freeze probability and outcome, from 2018 onward."""
    return forecast_freezing(read_table(spark, data_dir, "conditions"))


def _aggregate_station_hours(conditions: DataFrame, hours_ahead: int) -> DataFrame:
    """Aggregate road temperatures per station and hour.

    ``low`` is the minimum, ``level`` is the mean of plausible readings (falling back to the
    minimum), and ``later_low`` is the minimum ``hours_ahead`` hours later.
    """
    mean_temp = F.coalesce(F.avg(plausible_temperature_or_null(ROAD)), F.min(ROAD))
    station_hours = (
        filter_road_readings(conditions)
        .groupBy("station_name", hour_start("date_time"))
        .agg(F.min(ROAD).alias("low"), mean_temp.alias("level"))
    )

    def lead_by_station(column: str, offset: int) -> Column:
        # Window partitions are bounded: one row per calendar hour, regardless of reporting rate.
        return F.lead(column, offset).over(
            Window.partitionBy("station_name").orderBy("hour_start")
        )

    # Hours without readings have no row, so the target hour may be at a smaller row offset.
    target_hour = F.col("hour_start") + F.lit(hours_ahead * HOUR)
    candidates = [
        F.when(
            lead_by_station("hour_start", offset) == target_hour,
            lead_by_station("low", offset),
        )
        for offset in range(1, hours_ahead + 1)
    ]
    return station_hours.withColumn("later_low", F.coalesce(*candidates))


def _null_if_outlier(difference: Column) -> Column:
    return F.when(F.abs(difference) <= _MAX_PLAUSIBLE_DIFFERENCE, difference)
