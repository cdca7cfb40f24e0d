"""Accidents outside the coverage radius of every measuring site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.geo import to_grid_cell
from rimeway.operators.nearest import with_nearest_site
from rimeway.operators.selection import filter_located_accidents
from rimeway.operators.sites import list_sites
from rimeway.sources.tables import read_inputs


def find_coverage_gaps(
    conditions: DataFrame,
    accidents: DataFrame,
    radius_km: float = 3.0,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return counts for grid cells where at least one accident has no site within the radius."""
    return (
        with_nearest_site(
            filter_located_accidents(accidents), list_sites(conditions), radius_km
        )
        .groupBy(to_grid_cell(cells_per_degree))
        .agg(
            F.count("*").alias("accident_count"),
            F.count_if(F.col("station_location").isNull()).alias("uncovered_count"),
        )
        .filter(F.col("uncovered_count") > 0)
    )


def site_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with accidents over 3 km from any site, to help place new stations."""
    return find_coverage_gaps(*read_inputs(spark, data_dir))
