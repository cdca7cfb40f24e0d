"""Distance-based spatial joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.geo import (
    KM_PER_DEGREE,
    POSITION_COLUMNS,
    SITE_POSITION_COLUMNS,
    cell_centre,
    distance_km,
)
from rimeway.operators.skew import salted_join

# Tile width in search radii. At this size, a search circle overlaps about three tiles.
_TILE_RADII = 3

_ROUNDING_MARGIN = 1 + 1e-9


def join_nearby(
    df: DataFrame,
    places: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    condition: Column | None = None,
    place_position: tuple[str, str] = SITE_POSITION_COLUMNS,
    on_grid: bool = False,
) -> DataFrame:
    """Join each row to the places within ``radius_km`` (inclusive) and add ``distance_km``.

    ``df`` has ``latitude`` and ``longitude``. Pairs must also match on the ``on`` columns and
    satisfy ``condition``. This is an equi-join on map tiles: each row is assigned one tile, and
    each place is replicated to every tile its search circle overlaps, including across the
    antimeridian and the poles. Rows in hot tiles are salted, unless ``on_grid`` indicates that
    they lie on a regular grid and so cannot be skewed.
    """
    radius_deg = radius_km / KM_PER_DEGREE * _ROUNDING_MARGIN
    tile_height = _TILE_RADII * radius_deg
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    place_latitude, place_longitude = map(F.col, place_position)

    # Latitude bands nearer the poles have fewer tiles, keeping tile widths roughly equal.
    band_centre = F.radians((F.col("_band") + 0.5) * tile_height)
    tiles_in_band = F.greatest(
        F.floor(360 / tile_height * F.cos(band_centre)), F.lit(1)
    )

    def to_band_index(degrees_north: Column) -> Column:
        return F.floor(degrees_north / tile_height)

    def to_tile_index(degrees_east: Column) -> Column:
        return F.floor(degrees_east / 360 * tiles_in_band)

    tiled_rows = df.withColumn("_band", to_band_index(latitude))
    tiled_rows = tiled_rows.withColumn(
        "_tile", F.pmod(to_tile_index(longitude), tiles_in_band)
    )

    half_width = _longitude_half_width(place_latitude, radius_deg)
    west = to_tile_index(place_longitude - half_width)
    east = F.least(
        to_tile_index(place_longitude + half_width), west + tiles_in_band - 1
    )
    bands = F.sequence(
        to_band_index(place_latitude - radius_deg),
        to_band_index(place_latitude + radius_deg),
    )
    tiled_places = (
        places.withColumn("_band", F.explode(bands))
        .withColumn("_tile", F.explode(F.sequence(west, east)))
        .withColumn("_tile", F.pmod("_tile", tiles_in_band))
    )

    # Apply cheap predicates in the join so that most candidates skip the distance calculation.
    prefilter = F.abs(latitude - place_latitude) <= radius_deg
    if condition is not None:
        prefilter &= condition
    join_keys = [*on, "_band", "_tile"]
    candidates = salted_join(
        tiled_rows, tiled_places, join_keys, condition=prefilter, split_rows=not on_grid
    )
    with_distance = candidates.withColumn(
        "distance_km", distance_km(POSITION_COLUMNS, place_position)
    )
    return with_distance.filter(F.col("distance_km") <= radius_km).drop(
        "_band", "_tile"
    )


def find_nearby_cells(
    sites: DataFrame, radius_km: float, cells_per_degree: int
) -> DataFrame:
    """Pair each site with every grid cell centred within the radius and add ``distance_km``."""
    radius_deg = radius_km / KM_PER_DEGREE * _ROUNDING_MARGIN
    latitude, longitude = map(F.col, SITE_POSITION_COLUMNS)
    cells_per_180 = 180 * cells_per_degree

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees * cells_per_degree).cast("int")

    y_indices = F.sequence(
        to_cell_index(latitude - radius_deg), to_cell_index(latitude + radius_deg)
    )
    west = to_cell_index(longitude - _longitude_half_width(latitude, radius_deg))
    east = F.least(
        to_cell_index(longitude + _longitude_half_width(latitude, radius_deg)),
        west + 2 * cells_per_180 - 1,
    )
    return (
        sites.withColumn("cell_y", F.explode(y_indices))
        .filter(F.abs(F.col("cell_y") + 0.5) < cells_per_180 / 2)
        .withColumn("cell_x", F.explode(F.sequence(west, east)))
        .withColumn(
            "cell_x",
            F.pmod(F.col("cell_x") + cells_per_180, 2 * cells_per_180) - cells_per_180,
        )
        .withColumn(
            "distance_km",
            distance_km(cell_centre(cells_per_degree), SITE_POSITION_COLUMNS),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def _longitude_half_width(latitude: Column, radius_deg: float) -> Column:
    """Return a circle's half-width in degrees of longitude, or 180 if it contains a pole."""
    sine = math.sin(math.radians(radius_deg)) / F.cos(F.radians(latitude))
    excludes_poles = (F.abs(latitude) + radius_deg < 90) & (sine < 1)
    return F.when(excludes_poles, F.degrees(F.asin(sine))).otherwise(180.0)
