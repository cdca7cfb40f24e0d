"""Radius search on a hierarchical grid, avoiding a cross join of search circles and points.

Points in the same grid cell form a cluster. Clusters entirely inside or outside a search circle are
resolved from their bounds. Partially overlapping clusters are subdivided if large, and expanded to
individual points only if small. Results are exact, and each search over n densely packed points
processes about sqrt(n) rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.geo import (
    CELL_COLUMNS,
    KM_PER_DEGREE,
    POSITION_COLUMNS,
    cell_radius_km,
    distance_km,
)
from rimeway.operators.lookup import join_lookup
from rimeway.sources.workspace import checkpoint

OTHER_POSITION_COLUMNS = ("other_latitude", "other_longitude")
CLUSTER_KEYS = ("level", *CELL_COLUMNS)

# Top-level cell width as a fraction of the search radius, so a cell's points are close together.
_CELL_SIZE_RATIO = 0.25

# Each level splits a cell into a 4 x 4 grid. The last level is near the limit of double precision.
_BITS_PER_LEVEL = 2
_MAX_LEVEL = 20
_MAX_EXPANDED = 16

# Pad the bounds slightly so that rounding errors can't exclude a point.
_BOUNDS_MARGIN = 1.001


@dataclass(frozen=True)
class Clumps:
    """Grid clusters of ``points`` (``other_id``, ``OTHER_POSITION_COLUMNS``), grouped by ``on``."""

    points: DataFrame
    radius_km: float
    on: Sequence[str]

    @property
    def reach_km(self) -> float:
        """Maximum distance between the centres of a search circle and a cluster it intersects."""
        return self.radius_km + cell_radius_km(self._cells_per_degree) * _BOUNDS_MARGIN

    @property
    def is_touched(self) -> Column:
        """Whether cluster bounds at ``distance_km`` from a search circle's centre intersect it."""
        return F.col("distance_km") - F.col("spread_km") <= self.radius_km

    @property
    def is_cut(self) -> Column:
        """Whether intersecting cluster bounds also extend outside the search circle."""
        return F.col("distance_km") + F.col("spread_km") > self.radius_km

    def placed(self, level: Column | int) -> DataFrame:
        """Add ``CLUSTER_KEYS`` at ``level`` to each point. Power-of-two scaling nests the cells."""
        scale = F.pow(2.0**_BITS_PER_LEVEL, "level")
        cell = [
            F.floor(F.col(axis) * self._cells_per_degree * scale)
            for axis in OTHER_POSITION_COLUMNS
        ]
        return self.points.withColumn("level", F.lit(level)).withColumns(
            dict(zip(CELL_COLUMNS, cell))
        )

    def outlines(self, level: int = 0) -> DataFrame:
        """Compute each cluster's ``other_count``, minimum ``other_id`` and bounding circle.

        The circle is centred at ``OTHER_POSITION_COLUMNS`` and has radius ``spread_km``.
        """
        centre = [
            ((F.min(axis) + F.max(axis)) / 2).alias(axis)
            for axis in OTHER_POSITION_COLUMNS
        ]
        diagonal = F.hypot(
            *[F.max(axis) - F.min(axis) for axis in OTHER_POSITION_COLUMNS]
        )
        return (
            self.placed(level)
            .groupBy(*self.on, *CLUSTER_KEYS)
            .agg(
                F.count("*").alias("other_count"),
                F.min("other_id").alias("other_id"),
                *centre,
                (diagonal / 2 * KM_PER_DEGREE * _BOUNDS_MARGIN).alias("spread_km"),
            )
        )

    def resolve(self, overlaps: DataFrame) -> DataFrame:
        """Resolve partial overlaps into the subclusters and points inside each search circle.

        Each row of ``overlaps`` pairs a circle (``POSITION_COLUMNS`` and any other columns) with a
        level 0 cluster (``CLUSTER_KEYS`` and ``other_count``). Each output row has the same columns
        plus ``other_id``, and represents a subcluster or a single point with null ``CLUSTER_KEYS``.
        """
        circle_columns = overlaps.drop(*CLUSTER_KEYS, "other_count").columns
        join_keys = [*self.on, *CLUSTER_KEYS]
        clusters = self
        matches = []
        distance = distance_km(POSITION_COLUMNS, OTHER_POSITION_COLUMNS).alias(
            "distance_km"
        )
        for level in count():
            should_split = (F.col("other_count") > _MAX_EXPANDED) & F.lit(
                level < _MAX_LEVEL
            )
            expanded = join_lookup(
                clusters.placed(level), overlaps.filter(~should_split), join_keys
            )
            in_radius = expanded.filter(distance <= self.radius_km)
            matches.append(
                in_radius.select(
                    *circle_columns, F.lit(1).alias("other_count"), "other_id"
                )
            )

            large_clusters = overlaps.filter(should_split).drop("other_count")
            if large_clusters.isEmpty():
                union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
                return reduce(union_by_name, matches, overlaps.limit(0))
            clusters = clusters._within(large_clusters, level)
            subclusters = checkpoint(
                join_lookup(
                    large_clusters, clusters._under_parents(level + 1), join_keys
                )
                .select(
                    *circle_columns,
                    "part.*",
                    "other_count",
                    "other_id",
                    "spread_km",
                    distance,
                )
                .filter(self.is_touched)
            )
            matches.append(
                subclusters.filter(~self.is_cut).select(*overlaps.columns, "other_id")
            )
            overlaps = subclusters.filter(self.is_cut).select(*overlaps.columns)

    @property
    def _cells_per_degree(self) -> float:
        return KM_PER_DEGREE / (self.radius_km * _CELL_SIZE_RATIO)

    def _within(self, clusters: DataFrame, level: int) -> "Clumps":
        join_keys = [*self.on, *CLUSTER_KEYS]
        points = join_lookup(
            self.placed(level),
            clusters.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        return replace(self, points=checkpoint(points.drop(*CLUSTER_KEYS)))

    def _under_parents(self, level: int) -> DataFrame:
        """Return cluster bounds at ``level`` keyed by parent, with their own keys in ``part``."""
        parent_cell = {
            axis: F.shiftright(axis, _BITS_PER_LEVEL) for axis in CELL_COLUMNS
        }
        child_bounds = self.outlines(level).withColumn("part", F.struct(*CLUSTER_KEYS))
        return child_bounds.withColumns({"level": F.lit(level - 1), **parent_cell})
