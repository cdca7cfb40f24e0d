"""Exact hourly medians over each site's neighbours.

In sparse areas, each site's neighbour values are collected and sorted. In dense areas that would
produce a quadratic number of pairs, so value ranks are aggregated into a histogram per grid cell.
Radix selection then sums the histograms within each site's radius to find the rank of the median,
one hexadecimal digit at a time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.geo import (
    KM_PER_DEGREE,
    POSITION_COLUMNS,
    SITE_POSITION_COLUMNS,
    cell_centre,
    cell_radius_km,
    to_grid_cell,
)
from rimeway.functions.measures import median_of_sorted
from rimeway.operators.clumps import CLUSTER_KEYS, OTHER_POSITION_COLUMNS, Clumps
from rimeway.operators.lookup import join_lookup
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.operators.proximity import join_nearby
from rimeway.operators.quantiles import rank_distinct_values
from rimeway.sources.workspace import checkpoint

# A grid cell as wide as the radius is dense if more sites than this report there on one day.
DENSE_SITE_THRESHOLD = 64

_DATE_COLUMN = "calendar_date"
_SITE_DAY_KEYS = ["station_location", _DATE_COLUMN]
_HOUR_KEYS = [_DATE_COLUMN, "hour"]
_RESULT_COLUMNS = [*_SITE_DAY_KEYS, "hour", "value", "neighbours", "median"]
_DIGIT_BITS = 4
_MISSING_VALUE = float("nan")


def neighbour_medians(
    site_days: DataFrame, radius_km: float, crowded_sites: int = DENSE_SITE_THRESHOLD
) -> DataFrame:
    """Return the ``value``, count of ``neighbours`` and their ``median`` per site, date and ``hour``.

    ``site_days`` has one row per site and date, with the site's position and an array of 24
    ``hours``, and is read several times. An hour is omitted unless both the site and at least one
    neighbour within the radius have a value. ``crowded_sites`` affects the plan, not the result.
    """
    centres = site_days.select(*_SITE_DAY_KEYS, *SITE_POSITION_COLUMNS).toDF(
        *_SITE_DAY_KEYS, *POSITION_COLUMNS
    )
    cells_per_degree = KM_PER_DEGREE / radius_km
    dense_cells = checkpoint(
        centres.groupBy(_DATE_COLUMN, *to_grid_cell(cells_per_degree))
        .count()
        .filter(F.col("count") > crowded_sites)
        .select(_DATE_COLUMN, *cell_centre(cells_per_degree))
        .toDF(_DATE_COLUMN, *SITE_POSITION_COLUMNS)
    )
    if dense_cells.isEmpty():
        return _medians_by_sorting(centres, site_days, radius_km)

    def find_sites_near_dense_cells(num_radii: int) -> DataFrame:
        search_radius_km = num_radii * radius_km + cell_radius_km(cells_per_degree)
        nearby = join_nearby(centres, dense_cells, search_radius_km, on=[_DATE_COLUMN])
        return checkpoint(nearby.select(*centres.columns).distinct())

    dense_sites = find_sites_near_dense_cells(1)
    sparse_medians = _medians_by_sorting(
        centres.join(dense_sites, _SITE_DAY_KEYS, "left_anti"), site_days, radius_km
    )
    neighbourhoods, members = group_neighbours(
        dense_sites, find_sites_near_dense_cells(2), radius_km
    )
    return sparse_medians.unionByName(
        _medians_by_radix_select(neighbourhoods, members, site_days)
    )


def group_neighbours(
    centres: DataFrame, sites: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` values in each centre's neighbourhood, and each group's member sites.

    Inputs and outputs are all by site and date. Each site within a centre's radius belongs to
    exactly one of that centre's groups.
    """
    points = sites.select(*_SITE_DAY_KEYS, *POSITION_COLUMNS).toDF(
        "other_id", _DATE_COLUMN, *OTHER_POSITION_COLUMNS
    )
    clusters = Clumps(points, radius_km, [_DATE_COLUMN])
    nearby = join_nearby(
        centres,
        clusters.outlines(),
        clusters.reach_km,
        [_DATE_COLUMN],
        None,
        OTHER_POSITION_COLUMNS,
    )
    overlapping = checkpoint(nearby.filter(clusters.is_touched))
    partial_overlaps = overlapping.filter(clusters.is_cut).select(
        *centres.columns, *CLUSTER_KEYS, "other_count"
    )
    resolved = clusters.resolve(partial_overlaps)

    singleton_id = F.when(F.col("level").isNull(), F.col("other_id")).alias("alone")
    group_key = F.struct(*CLUSTER_KEYS, singleton_id).alias("group")
    contained = resolved.unionByName(
        overlapping.filter(~clusters.is_cut).select(*resolved.columns)
    )
    neighbourhoods = checkpoint(contained.select(*_SITE_DAY_KEYS, group_key))

    max_level = neighbourhoods.agg(F.zeroifnull(F.max("group.level"))).first()[0]
    points_by_level = clusters.placed(F.explode(F.lit([None, *range(max_level + 1)])))
    members = points_by_level.select(
        F.col("other_id").alias("station_location"), _DATE_COLUMN, group_key
    )
    used_groups = neighbourhoods.select(_DATE_COLUMN, "group").distinct()
    return neighbourhoods, checkpoint(
        join_lookup(members, used_groups, used_groups.columns, "left_semi")
    )


def _medians_by_sorting(
    centres: DataFrame, site_days: DataFrame, radius_km: float
) -> DataFrame:
    """Compute medians by collecting and sorting each site's neighbour values.

    Assumes no neighbourhood overlaps a dense cell, which bounds the values collected per row.
    """
    other_sites = site_days.withColumnRenamed("station_location", "other_location")
    is_same_site = F.col("station_location") == F.col("other_location")
    daily = (
        join_nearby(centres, other_sites, radius_km, on=[_DATE_COLUMN])
        .groupBy(*_SITE_DAY_KEYS)
        .agg(
            F.first(F.when(is_same_site, F.col("hours")), ignorenulls=True).alias(
                "own"
            ),
            F.collect_list(F.when(~is_same_site, F.col("hours"))).alias("around"),
        )
    )
    # Represent missing values as NaN, because Spark sorts arrays without nulls much faster.
    neighbour_values = F.transform(
        "around", lambda hours: F.coalesce(hours[F.col("hour")], F.lit(_MISSING_VALUE))
    )
    hours = daily.select("*", F.posexplode("own").alias("hour", "value"))
    return (
        with_column_no_pushdown(
            hours,
            "around",
            F.sort_array(F.array_remove(neighbour_values, _MISSING_VALUE)),
        )
        .withColumns(
            {"neighbours": F.size("around"), "median": median_of_sorted("around")}
        )
        .filter(F.col("value").isNotNull() & (F.col("neighbours") > 0))
        .select(*_RESULT_COLUMNS)
    )


def _medians_by_radix_select(
    neighbourhoods: DataFrame, members: DataFrame, site_days: DataFrame
) -> DataFrame:
    member_days = site_days.join(members, _SITE_DAY_KEYS, "left_semi")
    values = member_days.select(
        *_SITE_DAY_KEYS, F.posexplode("hours").alias("hour", "value")
    ).dropna()
    rank = F.col("below").alias("rank")
    ranks = checkpoint(
        rank_distinct_values(values, _HOUR_KEYS).select(*_HOUR_KEYS, "value", rank)
    )
    ranked = checkpoint(join_lookup(values, ranks, [*_HOUR_KEYS, "value"]))

    # Search for both the lower and upper median, which coincide when the neighbour count is odd.
    searches = ranked.join(
        neighbourhoods.select(*_SITE_DAY_KEYS).distinct(), _SITE_DAY_KEYS, "left_semi"
    ).select(
        "*",
        F.explode(F.lit([0, 1])).alias("is_upper"),
        *[F.lit(0).cast("long").alias(name) for name in ("prefix", "passed")],
        F.lit(None).cast("long").alias("neighbours"),
    )
    rank_bits = ranks.agg(F.zeroifnull(F.max("rank"))).first()[0].bit_length()
    ranked_members = ranked.join(members, _SITE_DAY_KEYS)
    for shift in reversed(range(0, max(rank_bits, 1), _DIGIT_BITS)):
        searches = checkpoint(
            _extend_radix_prefix(searches, neighbourhoods, ranked_members, shift)
        )

    middle_values = join_lookup(
        searches, ranks.toDF(*_HOUR_KEYS, "middle", "prefix"), [*_HOUR_KEYS, "prefix"]
    )
    return middle_values.groupBy(*_RESULT_COLUMNS[:-1]).agg(
        F.avg("middle").alias("median")
    )


def _extend_radix_prefix(
    searches: DataFrame,
    neighbourhoods: DataFrame,
    ranked_members: DataFrame,
    shift: int,
) -> DataFrame:
    """Add a digit to each target rank's ``prefix``; ``passed`` counts neighbours with a lower prefix."""
    prefix = F.shiftright("rank", shift + _DIGIT_BITS)
    digit = F.shiftright("rank", shift) % 2**_DIGIT_BITS
    digits = range(2**_DIGIT_BITS)
    histograms = ranked_members.groupBy(
        *_HOUR_KEYS, "group", prefix.alias("prefix")
    ).agg(F.array(*[F.count_if(digit <= n) for n in digits]).alias("up_to"))

    own_digit = F.when(prefix == F.col("prefix"), digit).otherwise(len(digits))
    counts_excluding_self = [
        F.sum(F.col("up_to")[n]) - (own_digit <= n).cast("int") for n in digits
    ]
    target_index = F.shiftright(F.col("neighbours") - 1 + F.col("is_upper"), 1)
    counts_below_target = F.filter(
        "up_to", lambda count: F.col("passed") + count <= target_index
    )
    return (
        join_lookup(
            searches.join(neighbourhoods, _SITE_DAY_KEYS),
            histograms,
            [*_HOUR_KEYS, "group", "prefix"],
        )
        .groupBy(*searches.columns)
        .agg(F.array(*counts_excluding_self).alias("up_to"))
        .withColumn("neighbours", F.coalesce("neighbours", F.array_max("up_to")))
        .filter(F.col("neighbours") > 0)
        .withColumns(
            {
                "prefix": F.col("prefix") * len(digits) + F.size(counts_below_target),
                "passed": F.col("passed")
                + F.zeroifnull(F.array_max(counts_below_target)),
            }
        )
        .drop("up_to")
    )
