"""Forecast hourly accident counts per district."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    TIME_SLOT_COLUMNS,
    hour_start,
    slot,
    wall_clock,
)
from rimeway.functions.geo import CELL_COLUMNS, to_grid_cell
from rimeway.operators.calendar import generate_time_steps
from rimeway.operators.selection import filter_located_accidents, timed_accidents
from rimeway.period import TRAINING_END, Period
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

_HISTORY = timedelta(days=365)

# The seasonal factor is estimated from windows of this length at both ends of the past year.
_SEASON = timedelta(days=28)

# Prior strengths, as accident pseudo-counts, that shrink each factor toward the coarser estimate.
_HOUR_PRIOR = 5
_SLOT_PRIOR = 20
_SEASON_PRIOR = 20


def forecast_accidents(
    accidents: DataFrame,
    start: datetime = TRAINING_END,
    horizon_days: int = 14,
    cells_per_degree: int = 10,
) -> DataFrame:
    """Return hourly forecast and actual counts for districts with an accident in the past year.

    The forecast is the district's mean hourly count over that year, multiplied by an hour-of-week
    factor and a seasonal factor. Both factors are shared across districts.
    """
    training_period = Period(start - _HISTORY, start - MINUTE)
    full_period = Period(training_period.start, start + horizon_days * DAY - MINUTE)
    counts = checkpoint(
        timed_accidents(filter_located_accidents(accidents), full_period)
        .groupBy(*to_grid_cell(cells_per_degree), hour_start("event_time"))
        .agg(F.count("*").alias("actual_count"))
    )
    history = counts.filter(training_period.contains("hour_start"))
    base_rates = history.groupBy(*CELL_COLUMNS).agg(
        (F.sum("actual_count") / (_HISTORY / HOUR)).alias("rate")
    )

    hour_offsets = F.explode(F.sequence(F.lit(0), F.lit(horizon_days * 24 - 1)))
    return (
        base_rates.withColumn("step", hour_offsets)
        .withColumn("hour_start", wall_clock(start) + F.col("step") * F.lit(HOUR))
        .select("*", *slot("hour_start"))
        # Small enough to broadcast: one row per hour of the week.
        .join(
            F.broadcast(_compute_slot_factors(history, training_period)),
            list(TIME_SLOT_COLUMNS),
        )
        .join(
            counts.filter(~training_period.contains("hour_start")),
            [*CELL_COLUMNS, "hour_start"],
            "left",
        )
        .select(
            *CELL_COLUMNS,
            "hour_start",
            F.zeroifnull("actual_count").alias("actual_count"),
            (F.col("rate") * F.col("factor")).alias("forecast_count"),
        )
    )


def accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast and actual counts per district for 1 to 14 January 2018."""
    return forecast_accidents(read_table(spark, data_dir, "accidents"))


def _compute_slot_factors(history: DataFrame, training_period: Period) -> DataFrame:
    """Compute each hour-of-week slot's rate in the forecast season relative to the annual mean."""
    in_season = ~Period(
        training_period.start + _SEASON, training_period.end - _SEASON
    ).contains("hour_start")
    hourly_counts = history.groupBy("hour_start").agg(
        F.sum("actual_count").alias("accidents")
    )
    slot_totals = (
        generate_time_steps(history.sparkSession, training_period, HOUR, "hour_start")
        .join(hourly_counts, "hour_start", "left")
        .fillna({"accidents": 0})
        .groupBy(slot("hour_start"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("accidents").alias("accidents"),
            F.count_if(in_season).alias("season_hours"),
            F.sum(F.col("accidents") * in_season.cast("int")).alias("season_accidents"),
        )
    )
    # These windows cover only 168 slots, so an unpartitioned window is safe.
    week_window = Window.partitionBy()
    hour_window = Window.partitionBy("hour_of_day")
    mean_rate = F.sum("accidents").over(week_window) / F.sum("hours").over(week_window)

    hour_factor = (F.sum("accidents").over(hour_window) + _HOUR_PRIOR) / (
        mean_rate * F.sum("hours").over(hour_window) + _HOUR_PRIOR
    )
    weekday_factor = (F.col("accidents") + _SLOT_PRIOR) / (
        mean_rate * hour_factor * F.col("hours") + _SLOT_PRIOR
    )
    season_factor = (F.sum("season_accidents").over(week_window) + _SEASON_PRIOR) / (
        mean_rate * F.sum("season_hours").over(week_window) + _SEASON_PRIOR
    )
    return slot_totals.select(
        *TIME_SLOT_COLUMNS,
        (hour_factor * weekday_factor * season_factor).alias("factor"),
    )
