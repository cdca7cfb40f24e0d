"""Accident hotspot detection."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.functions.geo import CELL_COLUMNS, to_grid_cell
from rimeway.functions.measures import canonical_double, is_finite
from rimeway.operators.components import with_component
from rimeway.operators.selection import filter_located_accidents, timed_accidents
from rimeway.operators.skew import with_group_totals
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

# Edges are undirected, so only four of the eight neighbour offsets are needed.
_ADJACENT_CELL_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Hash buckets per possible frequent position. With N buckets each, at most 1 in N infrequent
# positions is shuffled.
_BUCKETS_PER_SPOT = 32


def summarize_grid(accidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count accidents per grid cell and find its peak weekday and hour (earliest on ties)."""
    slot_counts = (
        timed_accidents(filter_located_accidents(accidents))
        .groupBy(*to_grid_cell(cells_per_degree), *slot("event_time"))
        .count()
    )
    peak_slot = F.min_by(
        F.struct(*TIME_SLOT_COLUMNS), F.struct(-F.col("count"), *TIME_SLOT_COLUMNS)
    )
    return slot_counts.groupBy(*CELL_COLUMNS).agg(
        F.sum("count").alias("accident_count"),
        peak_slot["day_of_week"].alias("peak_day_of_week"),
        peak_slot["hour_of_day"].alias("peak_hour_of_day"),
        F.max("count").alias("peak_count"),
    )


def find_hotspot_regions(
    accidents: DataFrame, cells_per_degree: int = 1000, min_accidents: int = 5
) -> DataFrame:
    """Label each dense grid cell with its connected region, treating diagonal cells as adjacent.

    A region is identified by its southernmost cell, taking the westernmost on ties.
    """
    cell_counts = (
        filter_located_accidents(accidents)
        .groupBy(to_grid_cell(cells_per_degree))
        .agg(F.count("*").alias("accident_count"))
    )
    dense_cells = cell_counts.filter(F.col("accident_count") >= min_accidents)
    dense_cells = checkpoint(dense_cells.withColumn("cell_id", _cell_id()))

    neighbour_id = F.explode(
        F.array(*[_cell_id(*offset) for offset in _ADJACENT_CELL_OFFSETS])
    )
    edges = dense_cells.select(
        F.col("cell_id").alias("source"), neighbour_id.alias("target")
    ).join(dense_cells.select(F.col("cell_id").alias("target")), "target", "left_semi")
    regions = with_group_totals(
        with_component(dense_cells, "cell_id", edges),
        ["component"],
        F.min_by("cell_y", "cell_id").alias("region_y"),
        F.min_by("cell_x", "cell_id").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("accident_count").alias("region_accidents"),
    )
    return regions.drop("cell_id", "component")


def find_frequent_spots(accidents: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find exact positions that account for at least ``min_share`` of rows with finite coordinates.

    The first pass counts rows in a fixed number of hash buckets. A frequent position always falls
    in a frequent bucket, so the second pass counts only positions in those buckets. Nearly all
    infrequent positions are pruned before the shuffle, and both passes allow partial aggregation.
    """
    if not 0 < min_share <= 1:
        raise ValueError("a share is above 0 and at most 1")
    coord_columns = ("longitude", "latitude")
    num_buckets = math.ceil(_BUCKETS_PER_SPOT / min_share)
    positions = (
        accidents.filter(is_finite("longitude") & is_finite("latitude"))
        .select(*[canonical_double(column).alias(column) for column in coord_columns])
        .withColumn("bucket", F.pmod(F.xxhash64(*coord_columns), F.lit(num_buckets)))
    )
    count_expr = F.count("*").alias("estimated_count")
    bucket_counts = checkpoint(positions.groupBy("bucket").agg(count_expr))
    total_count = bucket_counts.agg(F.sum("estimated_count")).first()[0]
    is_frequent = F.col("estimated_count") / total_count >= min_share

    # Small enough to broadcast: at most 1 / min_share rows.
    frequent_buckets = F.broadcast(bucket_counts.filter(is_frequent).select("bucket"))
    position_counts = (
        positions.join(frequent_buckets, "bucket", "left_semi")
        .groupBy(*coord_columns)
        .agg(count_expr)
    )
    return position_counts.filter(is_frequent).withColumn(
        "total_count", F.lit(total_count).cast("long")
    )


def accident_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident count and peak weekday and hour per 0.01-degree cell, for a heat map."""
    return summarize_grid(read_table(spark, data_dir, "accidents"))


def accident_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspot regions: adjacent 0.001-degree cells with at least 5 accidents each."""
    return find_hotspot_regions(read_table(spark, data_dir, "accidents"))


def frequent_accident_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent coordinates, such as dangerous junctions and placeholder values."""
    return find_frequent_spots(read_table(spark, data_dir, "accidents"))


def _cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
    """Encode the cell at the given offset as a long that sorts by ``cell_y``, then ``cell_x``."""
    return (
        F.shiftleft(F.col("cell_y").cast("long") + north_offset, 32)
        + F.col("cell_x")
        + east_offset
    )
