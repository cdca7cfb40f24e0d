"""Nearest-neighbour join of accidents to road weather measuring sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.functions.geo import POSITION_COLUMNS
from rimeway.operators.aggregates import mean_temperatures
from rimeway.operators.alignment import align_profiles
from rimeway.operators.nearest import with_nearest_site
from rimeway.operators.selection import (
    filter_complete_readings,
    filter_located_accidents,
    timed_accidents,
)
from rimeway.operators.sites import with_valid_site_coordinates, list_sites
from rimeway.period import YEAR_2017, Period
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint

SITE_RADIUS_KM = 10.0


def attach_nearest_site(
    conditions: DataFrame, accidents: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Enrich each accident with the nearest site in ``conditions`` within the radius, if any."""
    return with_nearest_site(accidents, list_sites(conditions), radius_km)


def build_site_profiles(
    conditions: DataFrame,
    accidents: DataFrame,
    period: Period = YEAR_2017,
    radius_km: float = SITE_RADIUS_KM,
) -> DataFrame:
    """Build a weekly profile per site, assigning each accident to its nearest site.

    Readings and accidents are both filtered to the period. Accidents are only assigned to sites
    with a reading in that period.
    """
    join_keys = ["station_location", *TIME_SLOT_COLUMNS]
    readings = filter_complete_readings(conditions, period)
    means = mean_temperatures(readings, ["station_location", *slot("date_time")])
    means = checkpoint(with_valid_site_coordinates(means))

    located_accidents = timed_accidents(
        filter_located_accidents(accidents), period
    ).select("event_time", *POSITION_COLUMNS)
    accidents_with_site = with_nearest_site(
        located_accidents, list_sites(means), radius_km
    )
    counts = (
        accidents_with_site.filter(F.col("station_location").isNotNull())
        .groupBy("station_location", *slot("event_time"))
        .agg(F.count("*").alias("accident_count"))
    )
    return align_profiles(means, counts, join_keys)


def accident_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every accident with the nearest measuring site within 10 km and its distance."""
    return attach_nearest_site(*read_inputs(spark, data_dir))


def site_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2017 weekly profile for each measuring site."""
    return build_site_profiles(*read_inputs(spark, data_dir))
