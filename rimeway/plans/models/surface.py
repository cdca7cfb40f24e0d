"""Spatial interpolation of road temperature between measuring sites.

Each site-day is one row with an array of 24 hourly values, so joins and shuffles process 1/24 as
many rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, calendar_date
from rimeway.functions.geo import CELL_COLUMNS, POSITION_COLUMNS, SITE_POSITION_COLUMNS
from rimeway.functions.measures import (
    DEFAULT_MEAN_ERROR,
    freezing_probability,
    plausible_temperature_or_null,
)
from rimeway.operators.lookup import join_lookup
from rimeway.operators.proximity import find_nearby_cells, join_nearby
from rimeway.operators.sites import with_valid_site_coordinates
from rimeway.schemas import ROAD

# Each estimate uses all sites within this radius that have a reading for that hour.
INTERPOLATION_RADIUS_KM = 10.0

# Site positions are rounded to this many degrees, about 400 m.
_SITE_STEP = 1 / 256

# Candidate exponents for the site weight, (distance + smoothing) ^ -power.
_POWERS = (0, 1, 2, 4)
_SMOOTHING_KM = 0.5

# Fallback when no site has a neighbour to cross-validate against.
_DEFAULT_POWER = 2

_HOURS = range(24)


def daily_site_temperatures(conditions: DataFrame) -> DataFrame:
    """Average plausible road temperatures into an ``hours`` array per site position and date.

    Positions are rounded, which bounds the number of sites within the radius of any point.
    """
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col(ROAD))) for hour in _HOURS
    ]
    site_days = (
        conditions.filter(
            plausible_temperature_or_null(ROAD).isNotNull()
            & F.col("date_time").isNotNull()
        )
        .withColumn("hour", F.hour("date_time"))
        .groupBy("station_location", calendar_date("date_time"))
        .agg(F.array(*hourly_means).alias("hours"))
    )
    rounded_coords = [
        (F.rint(F.col(x) / _SITE_STEP) * _SITE_STEP).alias(x)
        for x in SITE_POSITION_COLUMNS
    ]
    position_means = [F.avg(F.col("hours")[hour]) for hour in _HOURS]
    return (
        with_valid_site_coordinates(site_days)
        .groupBy(*rounded_coords, "calendar_date")
        .agg(F.array(*position_means).alias("hours"))
    )


def explode_hours(days: DataFrame) -> DataFrame:
    """Explode daily ``hours`` arrays to one row per ``hour_start``, dropping null ``road_temp``."""
    exploded = days.select("*", F.posexplode("hours").alias("hour", "road_temp"))
    hour_start = F.col("calendar_date").cast("timestamp_ntz") + F.col("hour") * F.lit(
        HOUR
    )
    other_columns = days.drop("calendar_date", "hours").columns
    return exploded.dropna(subset="road_temp").select(
        *other_columns, hour_start.alias("hour_start"), "road_temp"
    )


@dataclass(frozen=True)
class TemperatureSurface:
    """Inverse-distance weighting model with a fitted ``power`` and ``mean_error`` in degrees."""

    power: int
    mean_error: float

    @classmethod
    def fit(cls, site_days: DataFrame) -> TemperatureSurface:
        """Select the power with the lowest leave-one-site-out mean absolute error."""
        sites = site_days.select(*SITE_POSITION_COLUMNS).distinct()
        site_weights = (
            join_nearby(
                sites.toDF(*POSITION_COLUMNS),
                sites,
                INTERPOLATION_RADIUS_KM,
                on_grid=True,
            )
            .filter(F.col("distance_km") > 0)
            .withColumn("power", F.explode(F.lit(list(_POWERS))))
            .withColumn("weight", _inverse_distance_weight(F.col("power")))
        )
        measured = site_days.toDF(*POSITION_COLUMNS, "calendar_date", "measured")
        absolute_errors = F.zip_with(
            "hours", "measured", lambda predicted, actual: F.abs(predicted - actual)
        )
        errors_by_power = (
            _interpolate_temperatures(
                site_days, site_weights, [*POSITION_COLUMNS, "power"]
            )
            .join(measured, [*POSITION_COLUMNS, "calendar_date"])
            .select("power", F.explode(absolute_errors).alias("miss"))
            .dropna()
            .groupBy("power")
            .agg(F.round(F.avg("miss"), 6).alias("mean_error"))
            .collect()
        )
        if not errors_by_power:
            return cls(_DEFAULT_POWER, DEFAULT_MEAN_ERROR)
        return cls(*min(errors_by_power, key=lambda row: (row.mean_error, row.power)))

    def estimate(self, site_days: DataFrame, cells_per_degree: int) -> DataFrame:
        """Interpolate ``hours`` for each grid cell and date with a reporting site in range."""
        sites = site_days.select(*SITE_POSITION_COLUMNS).distinct()
        site_cell_pairs = find_nearby_cells(
            sites, INTERPOLATION_RADIUS_KM, cells_per_degree
        )
        return _interpolate_temperatures(
            site_days,
            site_cell_pairs.withColumn(
                "weight", _inverse_distance_weight(F.lit(self.power))
            ),
            CELL_COLUMNS,
        )

    def ice_probability(self) -> Column:
        """Return the probability that a road is freezing, given its estimated ``road_temp``."""
        return freezing_probability("road_temp", self.mean_error).alias(
            "ice_probability"
        )


def _interpolate_temperatures(
    site_days: DataFrame, site_weights: DataFrame, target_keys: Sequence[str]
) -> DataFrame:
    """Compute ``hours`` per target and date as the weighted mean of non-null site values."""

    def weighted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.col("weight"))
        return F.sum(value * weight) / F.sum(weight)

    hourly_means = F.array(
        *[weighted_mean(F.col("hours")[hour]) for hour in _HOURS]
    ).alias("hours")
    joined = join_lookup(
        site_days,
        site_weights.select(*SITE_POSITION_COLUMNS, *target_keys, "weight"),
        SITE_POSITION_COLUMNS,
    )
    return joined.groupBy(*target_keys, "calendar_date").agg(hourly_means)


def _inverse_distance_weight(power: Column) -> Column:
    return F.pow(F.col("distance_km") + _SMOOTHING_KM, -power)
