"""Measurement sites: ``station_location`` values that parse to valid coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.geo import (
    SITE_POSITION_COLUMNS,
    is_valid_position,
    parse_position,
)
from rimeway.operators.lookup import fits_broadcast
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.sources.workspace import checkpoint


def with_valid_site_coordinates(df: DataFrame) -> DataFrame:
    """Add ``site_latitude`` and ``site_longitude``, dropping rows without valid coordinates.

    The filter is not pushed down, so after an aggregation it is evaluated once per group.
    """
    parsed = with_column_no_pushdown(df, "_site", parse_position("station_location"))
    return parsed.select(*df.columns, "_site.*").filter(
        is_valid_position(SITE_POSITION_COLUMNS)
    )


def list_sites(df: DataFrame) -> DataFrame:
    """Return the distinct valid sites with their coordinates."""
    return with_valid_site_coordinates(df.select("station_location").distinct())


def filter_readings_with_valid_site(readings: DataFrame) -> DataFrame:
    """Return the raw readings whose location parses to valid coordinates.

    A lookup is several times cheaper than parsing, so this uses a broadcast semi join if the site list
    is measured to be small enough. Otherwise every row is parsed. Neither path shuffles the readings.
    """
    sites = checkpoint(list_sites(readings).select("station_location"))
    if fits_broadcast(sites):
        valid_readings = readings.join(
            F.broadcast(sites), "station_location", "left_semi"
        )
    else:
        valid_readings = with_valid_site_coordinates(readings)
    return valid_readings.select(*readings.columns)
