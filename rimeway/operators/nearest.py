"""Nearest-neighbour search over measurement sites."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimeway.functions.geo import (
    CELL_COLUMNS,
    KM_PER_DEGREE,
    POSITION_COLUMNS,
    SITE_POSITION_COLUMNS,
    cell_centre,
    cell_radius_km,
    distance_km,
    is_valid_position,
    to_grid_cell,
)
from rimeway.operators.lookup import join_lookup
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.operators.proximity import join_nearby
from rimeway.operators.skew import salted_join
from rimeway.sources.workspace import checkpoint

# A grid cell about as wide as the search radius is dense if it has more sites than this.
DENSE_SITE_THRESHOLD = 512

# The hierarchical search stops subdividing once every cell has at most this many sites.
_SITES_PER_LEAF = 16

# Each level of the hierarchy splits a cell into this many parts along each axis.
_FAN_OUT = 8
_MAX_LEVELS = 12

# Width of the grid cells used for candidate lists, as a fraction of the search radius.
_CELL_SIZE_RATIO = 0.1


def with_nearest_site(
    df: DataFrame,
    sites: DataFrame,
    radius_km: float,
    crowded_sites: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Add the ``station_location`` and ``distance_km`` of the nearest site within the radius.

    Ties go to the lexicographically smallest ``station_location``. Both columns are null if the
    position is invalid or no site is within the radius.
    """
    min_location = F.min("station_location").alias("station_location")
    sites = checkpoint(sites.groupBy(*SITE_POSITION_COLUMNS).agg(min_location))
    # Use a power of two so that child cells nest exactly in floating point.
    cell_size = 2.0 ** math.ceil(math.log2(radius_km / KM_PER_DEGREE))

    if _has_dense_cell(sites, cell_size, crowded_sites):
        matched = _nearest_by_hierarchical_search(df, sites, radius_km, cell_size)
    else:
        matched = _nearest_by_cell_candidates(df, sites, radius_km)
    nearest = F.when(F.col("_best.distance_km") <= radius_km, F.col("_best"))
    nearest_cols = [
        nearest[name].alias(name) for name in ("station_location", "distance_km")
    ]
    return matched.select(*df.columns, *nearest_cols)


def _nearest_by_cell_candidates(
    df: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Precompute the candidate sites for each grid cell, then select the nearest for each row."""
    cells_per_degree = KM_PER_DEGREE / (radius_km * _CELL_SIZE_RATIO)
    margin_km = cell_radius_km(cells_per_degree)
    valid_position = [
        F.when(is_valid_position(), F.col(axis)) for axis in POSITION_COLUMNS
    ]
    with_cells = df.select("*", *to_grid_cell(cells_per_degree, valid_position))

    centres = (
        with_cells.select(*CELL_COLUMNS)
        .distinct()
        .select("*", *cell_centre(cells_per_degree))
    )
    min_distance = F.min("distance_km").over(Window.partitionBy(*CELL_COLUMNS))
    cell_candidates = (
        join_nearby(centres, sites, radius_km + margin_km, on_grid=True)
        .withColumn("hopeful", F.col("distance_km") <= min_distance + 2 * margin_km)
        .filter("hopeful")
        .groupBy(*CELL_COLUMNS)
        .agg(F.collect_list(F.struct(*sites.columns)).alias("_shortlist"))
    )

    def to_distance_struct(site: Column) -> Column:
        distance = distance_km(
            POSITION_COLUMNS, [site[axis] for axis in SITE_POSITION_COLUMNS]
        )
        location = site["station_location"]
        return F.struct(
            distance.alias("distance_km"), location.alias("station_location")
        )

    joined = join_lookup(with_cells, cell_candidates, CELL_COLUMNS, "left")
    return with_column_no_pushdown(
        joined, "_best", F.array_min(F.transform("_shortlist", to_distance_struct))
    )


def _nearest_by_hierarchical_search(
    df: DataFrame, sites: DataFrame, radius_km: float, root_size: float
) -> DataFrame:
    """Find the nearest site to each distinct position with a coarse-to-fine grid search.

    Intended for dense sites, such as when a receiver reports a new position with every reading.
    Each cell has one representative site, and is pruned once none of its sites can be closer
    than the best match so far.
    """
    cell_sizes = [root_size]
    while len(cell_sizes) < _MAX_LEVELS and _has_dense_cell(
        sites, cell_sizes[-1], _SITES_PER_LEAF
    ):
        cell_sizes.append(cell_sizes[-1] / _FAN_OUT)
    levels = [_one_site_per_cell(sites, cell_size) for cell_size in cell_sizes] + [
        sites
    ]

    positions = checkpoint(
        df.filter(is_valid_position()).select(*POSITION_COLUMNS).distinct()
    )
    pairs = join_nearby(positions, levels[0], radius_km + _diagonal_km(root_size))
    upper_bound_km = F.least(
        F.min("distance_km").over(Window.partitionBy(*POSITION_COLUMNS)),
        F.lit(radius_km),
    )
    for cell_size, next_level in zip(cell_sizes, levels[1:]):
        flagged = pairs.withColumn(
            "hopeful", F.col("distance_km") <= upper_bound_km + _diagonal_km(cell_size)
        )
        cells = checkpoint(
            flagged.filter("hopeful").select(
                *POSITION_COLUMNS, _site_grid_cell(cell_size)
            )
        )
        pairs = salted_join(
            cells, next_level.select("*", _site_grid_cell(cell_size)), ["square"]
        ).drop("square")
        pairs = pairs.withColumn(
            "distance_km", distance_km(POSITION_COLUMNS, SITE_POSITION_COLUMNS)
        )

    nearest = F.min(F.struct("distance_km", "station_location")).alias("_best")
    return salted_join(
        df, pairs.groupBy(*POSITION_COLUMNS).agg(nearest), POSITION_COLUMNS, "left"
    )


def _site_grid_cell(cell_size: float) -> Column:
    return F.array(
        *[F.floor(F.col(axis) / cell_size) for axis in SITE_POSITION_COLUMNS]
    ).alias("square")


def _has_dense_cell(sites: DataFrame, cell_size: float, max_sites: int) -> bool:
    return (
        not sites.groupBy(_site_grid_cell(cell_size))
        .count()
        .filter(F.col("count") > max_sites)
        .isEmpty()
    )


def _one_site_per_cell(sites: DataFrame, cell_size: float) -> DataFrame:
    representative = F.min(F.struct(*SITE_POSITION_COLUMNS)).alias("site")
    return (
        sites.groupBy(_site_grid_cell(cell_size)).agg(representative).select("site.*")
    )


def _diagonal_km(cell_size: float) -> float:
    """Return an upper bound on the distance between any two points in a cell."""
    return 1.5 * cell_size * KM_PER_DEGREE
