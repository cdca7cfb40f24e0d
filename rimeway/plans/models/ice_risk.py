"""Estimate the hourly risk of ice-related accidents, including in cells without a station.

For each grid cell and hour, the expected number of ice-related accidents is the product of:

- the probability that the road is freezing, from the temperature surface and its fitted error;
- the cell's baseline hourly accident rate and the hour-of-week factor;
- the ice factor: historical accidents in icy hours over the baseline for those cells and hours.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import (
    TIME_SLOT_COLUMNS,
    calendar_date,
    hour_start,
    slot,
    wall_clock,
)
from rimeway.functions.geo import CELL_COLUMNS, SITE_POSITION_COLUMNS, to_grid_cell
from rimeway.operators.lookup import join_lookup
from rimeway.operators.selection import filter_located_accidents, timed_accidents
from rimeway.period import TRAINING_END
from rimeway.plans.models.surface import (
    TemperatureSurface,
    daily_site_temperatures,
    explode_hours,
)
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint

# Accident pseudo-count that shrinks the factors toward 1.
_PRIOR_ACCIDENTS = 10

# Additive smoothing per cell, so that cells with no recorded accidents don't get zero risk.
_PRIOR_CELL_ACCIDENTS = 0.25
_MIN_OBSERVED_HOURS = 168


def map_ice_risk(
    conditions: DataFrame,
    accidents: DataFrame,
    cells_per_degree: int = 40,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Score each cell and hour from ``training_end`` onward that has a reporting site in range.

    Each row holds the estimated ``road_temp``, ``ice_probability`` and ``accident_risk`` (the
    probability of at least one ice-related accident). Only data before ``training_end`` is used for
    training. The training grid is aggregated as it is computed and never persisted.
    """
    is_training = F.col("date_time") < wall_clock(training_end)
    training_days, scoring_days = (
        _build_site_days(conditions.filter(x)) for x in (is_training, ~is_training)
    )
    surface = TemperatureSurface.fit(training_days)

    observed_hours = checkpoint(
        explode_hours(training_days).select("hour_start").distinct()
    )
    accident_counts = checkpoint(
        timed_accidents(filter_located_accidents(accidents))
        .filter(F.col("event_time") < wall_clock(training_end))
        .groupBy(*to_grid_cell(cells_per_degree), hour_start("event_time"))
        .agg(F.count("*").alias("accidents"))
        .join(observed_hours, "hour_start", "left_semi")
    )
    cell_totals = accident_counts.groupBy(*CELL_COLUMNS).agg(
        F.sum("accidents").alias("cell_accidents")
    )
    slot_factors = checkpoint(
        _compute_weekly_seasonality(observed_hours, accident_counts)
    )
    exposure_hours = max(observed_hours.count(), _MIN_OBSERVED_HOURS)

    def build_hourly_grid(cell_days: DataFrame) -> DataFrame:
        base_rate = (
            F.zeroifnull("cell_accidents") + _PRIOR_CELL_ACCIDENTS
        ) / exposure_hours
        return (
            explode_hours(join_lookup(cell_days, cell_totals, CELL_COLUMNS, "left"))
            .select("*", *slot("hour_start"), surface.ice_probability())
            # Small enough to broadcast: one row per hour of the week.
            .join(F.broadcast(slot_factors), list(TIME_SLOT_COLUMNS), "left")
            .withColumn("usual", base_rate * F.coalesce("rhythm", F.lit(1.0)))
        )

    training_grid = _with_accident_counts(
        surface.estimate(training_days, cells_per_degree), accident_counts
    )
    risk_given_ice = 1 - F.exp(
        -F.col("usual") * _estimate_ice_factor(build_hourly_grid(training_grid))
    )
    risk = (F.col("ice_probability") * risk_given_ice).alias("accident_risk")
    scoring_grid = build_hourly_grid(surface.estimate(scoring_days, cells_per_degree))
    return scoring_grid.select(
        *CELL_COLUMNS, "hour_start", "road_temp", "ice_probability", risk
    )


def ice_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ice-related accident risk per 0.025-degree cell and hour, from 2018 onward."""
    return map_ice_risk(*read_inputs(spark, data_dir))


def _build_site_days(conditions: DataFrame) -> DataFrame:
    """Checkpoint daily site temperatures, partitioned by date and one-degree region.

    Each row fans out to dozens of cells, so the partitions must not be coalesced by size.
    Co-locating each date and region lets most of the interpolation complete before the shuffle.
    """
    num_partitions = int(
        conditions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    region_keys = [F.floor(axis) for axis in SITE_POSITION_COLUMNS]
    site_days = daily_site_temperatures(conditions)
    return checkpoint(
        site_days.repartition(num_partitions, "calendar_date", *region_keys)
    )


def _compute_weekly_seasonality(
    observed_hours: DataFrame, accident_counts: DataFrame
) -> DataFrame:
    """Compute each observed hour-of-week slot's accident rate relative to the overall mean."""
    slot_hours = observed_hours.groupBy(slot("hour_start")).agg(
        F.count("*").alias("hours")
    )
    slot_accidents = accident_counts.groupBy(slot("hour_start")).agg(
        F.sum("accidents").alias("accidents")
    )
    slot_totals = slot_hours.join(
        slot_accidents, list(TIME_SLOT_COLUMNS), "left"
    ).fillna({"accidents": 0})
    # An unpartitioned window is safe here: there are at most 168 slots.
    week_window = Window.partitionBy()
    expected_count = (
        F.col("hours")
        * F.sum("accidents").over(week_window)
        / F.sum("hours").over(week_window)
    )
    slot_factor = (F.col("accidents") + _PRIOR_ACCIDENTS) / (
        expected_count + _PRIOR_ACCIDENTS
    )
    return slot_totals.select(*TIME_SLOT_COLUMNS, slot_factor.alias("rhythm"))


def _with_accident_counts(
    cell_days: DataFrame, accident_counts: DataFrame
) -> DataFrame:
    """Add an ``accidents`` map column from hour to accident count, with at most 24 entries.

    ``cell_days`` is already partitioned by the join keys.
    """
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_start", "accidents"))
    )
    daily_maps = accident_counts.groupBy(
        *CELL_COLUMNS, calendar_date("hour_start")
    ).agg(counts_by_hour.alias("accidents"))
    return cell_days.join(daily_maps, [*CELL_COLUMNS, "calendar_date"], "left")


def _estimate_ice_factor(grid: DataFrame) -> float:
    def ice_weighted_sum(count: Column) -> Column:
        return F.zeroifnull(F.sum(F.col("ice_probability") * count)) + _PRIOR_ACCIDENTS

    actual_count = F.try_element_at("accidents", "hour_start")
    return grid.agg(
        ice_weighted_sum(actual_count) / ice_weighted_sum(F.col("usual"))
    ).first()[0]
