"""Seasonality model for any quantity that varies by hour of day, month and station."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import hour_of_day, month_of_year, month_start
from rimeway.operators.lookup import join_lookup
from rimeway.sources.workspace import checkpoint

# Prior strengths, as sample pseudo-counts, that shrink each effect toward its parent level.
_MONTH_PRIOR = 20
_STATION_PRIOR = 2

# Sensors drift, so a station's sample weights decay exponentially with this half-life.
_HALF_LIFE_DAYS = 60

_SEASON = ["month_of_year", "hour_of_day"]


@dataclass(frozen=True)
class DailySeasonalityModel:
    """A baseline per month and hour, plus a recency-weighted offset per station and hour.

    Estimates with few samples shrink toward the coarser level, which also covers unseen months and
    stations. Fitting scans the samples once and uses only the aggregated sums after that.
    """

    seasons: DataFrame
    stations: DataFrame

    @classmethod
    def fit(
        cls, samples: DataFrame, time_col: str, target: Column, as_of: datetime
    ) -> DailySeasonalityModel:
        """Fit ``target`` on samples with a ``station_name`` column, ignoring null targets."""
        sums = checkpoint(
            samples.filter(target.isNotNull())
            .groupBy("station_name", month_start(time_col), hour_of_day(time_col))
            .agg(F.sum(target).alias("total"), F.count("*").alias("weight"))
            .select("*", month_of_year("month_start"))
        )
        seasonal_levels = checkpoint(_compute_seasonal_levels(sums))
        return cls(
            seasonal_levels, _compute_station_offsets(sums, seasonal_levels, as_of)
        )

    def predict(self, df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is never null."""
        with_keys = df.select("*", month_of_year(time_col), hour_of_day(time_col))
        with_offsets = join_lookup(
            with_keys, self.stations, ["station_name", "hour_of_day"], "left"
        )
        # Small enough to broadcast: 12 months by 24 hours.
        with_levels = with_offsets.join(F.broadcast(self.seasons), _SEASON)
        prediction = F.col("season_level") + F.zeroifnull("station_offset")
        return with_levels.select(*df.columns, prediction.alias(output_col))


def _compute_seasonal_levels(sums: DataFrame) -> DataFrame:
    month_hour_grid = sums.sparkSession.range(12 * 24, numPartitions=1).select(
        (F.col("id") / 24 + 1).cast("int").alias("month_of_year"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    totals = sums.groupBy(*_SEASON).agg(
        F.sum("total").alias("total"), F.sum("weight").alias("weight")
    )
    filled_totals = month_hour_grid.join(totals, _SEASON, "left").fillna(
        0, ["total", "weight"]
    )
    level = _shrink_to_group_mean("hour_of_day", _MONTH_PRIOR, coarse_prior=0)
    return filled_totals.select(*_SEASON, level.alias("season_level"))


def _compute_station_offsets(
    sums: DataFrame, seasonal_levels: DataFrame, as_of: datetime
) -> DataFrame:
    decay = F.pow(0.5, F.datediff(F.lit(as_of.date()), "month_start") / _HALF_LIFE_DAYS)
    residual = F.col("total") - F.col("weight") * F.col("season_level")
    offset = _shrink_to_group_mean(
        "station_name", _STATION_PRIOR, coarse_prior=_STATION_PRIOR
    )
    return (
        sums.join(F.broadcast(seasonal_levels), _SEASON)
        .groupBy("station_name", "hour_of_day")
        .agg(
            F.sum(decay * residual).alias("total"),
            F.sum(decay * F.col("weight")).alias("weight"),
        )
        .select("station_name", "hour_of_day", offset.alias("station_offset"))
    )


def _shrink_to_group_mean(group_key: str, prior: float, coarse_prior: float) -> Column:
    """Shrink each row's ``total / weight`` toward its group mean, itself shrunk toward zero."""
    window = Window.partitionBy(group_key)
    group_mean = F.try_divide(
        F.sum("total").over(window), F.sum("weight").over(window) + coarse_prior
    )
    return (F.col("total") + prior * F.coalesce(group_mean, F.lit(0.0))) / (
        F.col("weight") + prior
    )
