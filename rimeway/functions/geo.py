"""Geospatial column expressions. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimeway.functions.columns import ColumnOrName, as_column
from rimeway.functions.parsing import matches

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

CELL_COLUMNS = ("cell_y", "cell_x")

# A position is a (latitude, longitude) pair of columns.
Position = tuple[ColumnOrName, ColumnOrName]
POSITION_COLUMNS = ("latitude", "longitude")
SITE_POSITION_COLUMNS = ("site_latitude", "site_longitude")

_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def is_valid_position(position: Position = POSITION_COLUMNS) -> Column:
    """Check that coordinates are in range and are not the (0, 0) sentinel for "unknown"."""
    latitude, longitude = map(as_column, position)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def parse_position(location: ColumnOrName) -> Column:
    """Parse a ``(latitude, longitude)`` string into a struct with ``SITE_POSITION_COLUMNS`` fields.

    Return null unless the string has exactly that format with plain decimals. The coordinates
    themselves are not validated.
    """
    coordinates = F.btrim(location, F.lit("()"))
    fields = [
        F.substring_index(coordinates, ", ", side).try_cast("double").alias(name)
        for side, name in zip((1, -1), SITE_POSITION_COLUMNS)
    ]
    return F.when(
        matches(location, rf"\({_DECIMAL_PATTERN}, {_DECIMAL_PATTERN}\)"),
        F.struct(*fields),
    )


def distance_km(origin: Position, target: Position) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    lat_a, lon_a = map(as_column, origin)
    lat_b, lon_b = map(as_column, target)
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the asin argument above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def to_grid_cell(
    cells_per_degree: float, position: Position = POSITION_COLUMNS
) -> list[Column]:
    """Map a valid position to its ``CELL_COLUMNS`` indexes on a regular latitude-longitude grid."""
    return [
        F.floor(as_column(degrees) * float(cells_per_degree)).cast("int").alias(name)
        for degrees, name in zip(position, CELL_COLUMNS)
    ]


def cell_centre(
    cells_per_degree: float, cell_columns: tuple[str, str] = CELL_COLUMNS
) -> list[Column]:
    """Return the centre of a cell from ``to_grid_cell``, aliased as ``POSITION_COLUMNS``."""
    latitude, longitude = (
        (F.col(name) + 0.5) / cells_per_degree for name in cell_columns
    )
    clamped_latitude = F.greatest(F.lit(-90.0), F.least(latitude, F.lit(90.0)))
    return [clamped_latitude.alias("latitude"), longitude.alias("longitude")]


def cell_radius_km(cells_per_degree: float) -> float:
    """Return an upper bound on the distance from a grid cell's centre to any point in the cell."""
    return KM_PER_DEGREE * math.sqrt(0.5) / cells_per_degree
