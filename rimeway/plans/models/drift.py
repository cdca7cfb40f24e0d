"""Detect gradual sensor drift by comparing each station with its neighbours.

Weather affects nearby stations alike, so the difference between two of them at a given time of day
is stable unless one drifts. Daytime differences also have a seasonal solar component, which the
regression controls for. Each three-hour time bucket (a "watch" in column names) is fitted
separately in addition to the whole day, so day-only and night-only drift is detected too. A
relocated station starts a new series at its new site.

A neighbour is a grid cell, represented by the mean of its stations. This bounds the neighbour count
regardless of station density. Station-neighbour pairs outnumber the readings, so they are never
persisted or shuffled: each task receives one time bucket for a batch of stations in a tile and for
the surrounding cells, and returns only each sensor's weekly medians.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import calendar_date
from rimeway.functions.columns import row_hash
from rimeway.functions.geo import (
    CELL_COLUMNS,
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    SITE_POSITION_COLUMNS,
    cell_centre,
    cell_radius_km,
    to_grid_cell,
)
from rimeway.functions.measures import plausible_temperature_or_null
from rimeway.operators.lookup import join_lookup
from rimeway.operators.proximity import join_nearby
from rimeway.operators.sites import with_valid_site_coordinates, list_sites
from rimeway.operators.skew import get_sort_partition_count
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

_TIME_BUCKET_HOURS = 3

# Solar elevation is modelled as a cosine peaking at this solstice, in days since the Unix epoch.
_SOLSTICE_DAY = 171
_DAYS_PER_YEAR = 365.2425
# Prevents the solar term from overfitting short series in which it barely varies.
_SOLAR_RIDGE_PENALTY = 0.1

# Cells are under a kilometre wide, so even a compact station network spans several.
_CELLS_PER_DEGREE = 128

# Tile width in cells, and the target number of time-bucket rows per batch of a tile's stations.
_TILE_CELLS = 64
_WATCHES_PER_BATCH = 1_000_000

_MIN_NEIGHBOURS = 3
_MIN_WEEKS_EACH_SIDE = 3

_MEASURES = ["road", "air"]
_STATION = ["station_name", "station_location"]
_SERIES_SCHEMA = "station long, measure string, watch_start int, week array<int>, deviation array<double>"


def detect_drift(
    conditions: DataFrame,
    radius_km: float = 15.0,
    min_degrees: float = 2.5,
    min_t_statistic: float = 8.0,
    baseline_weeks: int = 8,
) -> DataFrame:
    """Return the drift ``status`` for each station name, location and ``measure``.

    A sensor's baseline difference from a neighbour is estimated over their first ``baseline_weeks``
    overlapping weeks. The sensor is ``drifting`` if a hinge regression (flat, then linear) on its
    weekly deviations has a slope of at least ``min_t_statistic`` standard errors, and the fitted
    drift has reached both ``min_degrees`` and the sensor's seasonal amplitude. In that case
    ``drift_start``, ``degrees_per_month`` and ``current_error`` describe the fit, and
    ``watch_start`` is the start hour of the most significant time bucket, or null if the whole-day
    fit is the most significant. Otherwise the status is ``steady``, or the reason the sensor can't
    be evaluated: ``no_site``, ``no_readings``, ``too_few_neighbours`` or ``too_few_weeks``.
    """
    buckets = checkpoint(_aggregate_time_buckets(conditions))
    weekly_deviations = _compute_weekly_deviations(buckets, radius_km, baseline_weeks)

    # The cosine only approximates the solar cycle, so a large seasonal amplitude leaves some error.
    exceeds_threshold = F.abs("current_error") >= F.greatest(
        F.lit(min_degrees), "sun_swing"
    )
    is_drifting = exceeds_threshold & (F.col("t_statistic") >= min_t_statistic)
    drift_cols = ("drift_start", "degrees_per_month", "current_error", "watch_start")
    best_fit = F.max(
        F.struct(is_drifting.alias("drifting"), "t_statistic", *drift_cols)
    ).alias("fit")
    fits = _fit_hinge_regression(weekly_deviations).groupBy("sensor").agg(best_fit)
    week_counts = weekly_deviations.groupBy("sensor").agg(
        F.count_if(F.isnull("watch_start")).alias("weeks")
    )

    status = (
        F.when(F.col("fit.drifting"), "drifting")
        .when(F.col("fit").isNotNull(), "steady")
        .when(F.col("weeks").isNotNull(), "too_few_weeks")
        .when(F.col("site_latitude").isNull(), "no_site")
        .when(F.col("watches") == 0, "no_readings")
        .otherwise("too_few_neighbours")
    )
    sensor_fits = (
        _list_sensors(buckets)
        .join(week_counts, "sensor", "left")
        .join(fits, "sensor", "left")
    )
    return sensor_fits.select(
        *_STATION,
        "measure",
        status.alias("status"),
        F.zeroifnull("weeks").alias("weeks_compared"),
        "fit.t_statistic",
        "fit.drifting",
        *[
            F.when(F.col("fit.drifting"), F.col("fit")[name]).alias(name)
            for name in drift_cols
        ],
    )


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each road and air sensor's drift status, onset and rate, or why they are unknown."""
    return detect_drift(read_table(spark, data_dir, "conditions"))


def _aggregate_time_buckets(conditions: DataFrame) -> DataFrame:
    """Average temperatures per station, day and time bucket. Null timestamps yield null means."""
    hour = F.hour("date_time")
    means = [
        F.avg(F.when(hour.isNotNull(), plausible_temperature_or_null(column)))
        for column in (ROAD, AIR)
    ]
    return (
        conditions.where(F.col("station_name").isNotNull())
        .groupBy(
            *_STATION,
            F.unix_date(calendar_date("date_time")).alias("day"),
            (hour - hour % _TIME_BUCKET_HOURS).alias("watch_start"),
        )
        .agg(*[mean.alias(name) for mean, name in zip(means, _MEASURES)])
    )


def _list_sensors(buckets: DataFrame) -> DataFrame:
    """List each ``sensor`` with its count of non-null buckets (``watches``) and site latitude."""
    stations = buckets.groupBy(*_STATION).agg(
        *[F.count(name).alias(name) for name in _MEASURES]
    )
    with_sites = join_lookup(
        stations, list_sites(buckets), ["station_location"], "left"
    )
    sensors = with_sites.unpivot(
        [*_STATION, "site_latitude"], _MEASURES, "measure", "watches"
    )
    return sensors.withColumn("sensor", F.xxhash64(row_hash(_STATION), "measure"))


def _compute_weekly_deviations(
    buckets: DataFrame, radius_km: float, baseline_weeks: int
) -> DataFrame:
    """Compute the median deviation from baseline across neighbours, per sensor, week and bucket.

    The median prevents one drifting sensor from causing false positives in its neighbours. Rows
    with a null ``watch_start`` hold the whole-day mean.
    """
    station_buckets, neighbours = _batches(buckets, radius_km)
    group_keys = ["batch", "watch_start"]
    series = checkpoint(
        station_buckets.groupBy(*group_keys)
        .cogroup(neighbours.groupBy(*group_keys))
        .applyInArrow(
            _make_neighbour_comparator(radius_km, baseline_weeks), _SERIES_SCHEMA
        )
    )
    exploded_row_count = series.agg(F.zeroifnull(F.sum(F.size("week")))).first()[0]
    sensor_id = F.xxhash64("station", "measure").alias("sensor")
    # Repartition before exploding the arrays; later per-sensor steps need no further shuffle.
    return (
        series.select(sensor_id, "watch_start", "week", "deviation")
        .repartition(
            get_sort_partition_count(buckets.sparkSession, exploded_row_count), "sensor"
        )
        .select("sensor", "watch_start", F.inline(F.arrays_zip("week", "deviation")))
        .withColumn("watch_start", F.explode(F.array("watch_start", F.lit(None))))
        .groupBy("sensor", F.col("week").cast("long").alias("week"), "watch_start")
        .agg(F.avg("deviation").alias("deviation"))
    )


def _batches(buckets: DataFrame, radius_km: float) -> tuple[DataFrame, DataFrame]:
    """Return station time buckets keyed by ``batch``, and the histories of cells near each batch."""
    dated_buckets = buckets.where(F.col("day").isNotNull())
    stations = checkpoint(_with_spatial_keys(dated_buckets.groupBy(*_STATION).count()))
    num_batches = F.ceil(F.sum("count") / _WATCHES_PER_BATCH).alias("shares")
    tiles = stations.groupBy("tile").agg(num_batches)

    def with_batch_id(df: DataFrame) -> DataFrame:
        batch_id = F.xxhash64("tile", F.pmod("station", F.col("shares")))
        return join_lookup(df, tiles, ["tile"], "left").withColumn("batch", batch_id)

    centre = cell_centre(_CELLS_PER_DEGREE)
    batch_centres = with_batch_id(stations).select("batch", *centre).distinct()
    cells = (
        stations.select("cell", *centre).distinct().toDF("cell", *SITE_POSITION_COLUMNS)
    )
    nearby_cells = (
        join_nearby(batch_centres, cells, _padded_radius_km(radius_km))
        .select("batch", "cell")
        .distinct()
    )

    station_buckets = _with_spatial_keys(dated_buckets)
    value_cols = [*POSITION_COLUMNS, *_MEASURES]
    # The collected arrays are bounded: one element per calendar day.
    cell_histories = (
        station_buckets.groupBy("cell", "watch_start", "day")
        .agg(*[F.avg(name).alias(name) for name in value_cols])
        .groupBy("cell", "watch_start")
        .agg(F.sort_array(F.collect_list(F.struct("day", *value_cols))).alias("days"))
        .select(
            "cell", "watch_start", *[f"days.{name}" for name in ("day", *value_cols)]
        )
    )
    neighbours = join_lookup(cell_histories, nearby_cells, ["cell"])
    # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
    return (
        with_batch_id(station_buckets).select(
            "batch", "watch_start", "station", "cell", "day", *value_cols
        ),
        neighbours.toDF(*neighbours.columns),
    )


def _with_spatial_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a valid site, adding coordinates and ``station``, ``cell`` and ``tile`` keys."""
    located = with_valid_site_coordinates(df).withColumnsRenamed(
        dict(zip(SITE_POSITION_COLUMNS, POSITION_COLUMNS))
    )
    # Stations, cells and sensors use numeric hash keys, which Spark sorts far faster than strings.
    hash_keys = {
        "station": row_hash(_STATION),
        "cell": F.xxhash64(*CELL_COLUMNS),
        "tile": F.xxhash64(
            *[F.floor(F.col(axis) / _TILE_CELLS) for axis in CELL_COLUMNS]
        ),
    }
    return (
        located.select("*", *to_grid_cell(_CELLS_PER_DEGREE))
        .withColumns(hash_keys)
        .drop(*_STATION)
    )


def _padded_radius_km(radius_km: float) -> float:
    """Pad the radius by one cell width, since a cell's position depends on which stations report."""
    return radius_km + 2 * cell_radius_km(_CELLS_PER_DEGREE)


def _make_neighbour_comparator(
    radius_km: float, baseline_weeks: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that maps one batch and bucket to ``_SERIES_SCHEMA`` rows.

    Stations are processed one at a time.
    """
    search_radius_km = _padded_radius_km(radius_km)

    def haversine_km(
        origin: list, latitude: np.ndarray, longitude: np.ndarray
    ) -> np.ndarray:
        lat_term = np.sin(np.radians(latitude - origin[0]) / 2) ** 2
        lon_term = np.sin(np.radians(longitude - origin[1]) / 2) ** 2
        haversine = (
            lat_term
            + np.cos(np.radians(origin[0])) * np.cos(np.radians(latitude)) * lon_term
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))

    def compute_weekly_medians(
        days: np.ndarray, daily_diffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weeks with enough neighbours and their median deviations from baseline.

        ``daily_diffs`` has one row per neighbour, with NaN for missing values.
        """
        weeks, start_indices = np.unique(days // 7, return_index=True)
        counts = np.add.reduceat(
            ~np.isnan(daily_diffs), start_indices, axis=1, dtype=int
        )
        has_overlap = counts > 0
        is_baseline = has_overlap & (has_overlap.cumsum(axis=1) <= baseline_weeks)
        with np.errstate(invalid="ignore"):
            weekly_means = (
                np.add.reduceat(np.nan_to_num(daily_diffs), start_indices, axis=1)
                / counts
            )
            baseline = weekly_means.sum(axis=1, where=is_baseline) / is_baseline.sum(
                axis=1
            )
        deviations = np.sort(weekly_means - baseline[:, None], axis=0)
        neighbour_counts = has_overlap.sum(axis=0)
        valid_idx = np.flatnonzero(neighbour_counts >= _MIN_NEIGHBOURS)
        return (
            weeks[valid_idx],
            deviations[(neighbour_counts[valid_idx] - 1) // 2, valid_idx],
        )

    def compare_with_neighbours(batch: pa.Table, neighbours: pa.Table) -> pa.Table:
        batch = batch.sort_by([("station", "ascending"), ("day", "ascending")])
        station_data = {name: batch[name].to_numpy() for name in batch.column_names}
        list_arrays = {
            name: neighbours[name].combine_chunks()
            for name in ("day", *POSITION_COLUMNS, *_MEASURES)
        }
        cell_data = {
            name: x.flatten().to_numpy(zero_copy_only=False)
            for name, x in list_arrays.items()
        }
        cells = neighbours["cell"].to_numpy()
        lengths = list_arrays["day"].value_lengths().to_numpy()
        first_positions = [
            cell_data[axis][lengths.cumsum() - lengths] for axis in POSITION_COLUMNS
        ]
        cell_day_keys = (np.repeat(np.arange(len(cells)), lengths) << 32) + cell_data[
            "day"
        ]

        stations, start_indices = np.unique(station_data["station"], return_index=True)
        series = []
        for start, end in zip(start_indices, [*start_indices[1:], len(batch)]):
            days = station_data["day"][start:end]
            site = [station_data[axis][start] for axis in POSITION_COLUMNS]
            is_candidate = haversine_km(site, *first_positions) <= search_radius_km
            lookup_keys = (
                np.flatnonzero(is_candidate & (cells != station_data["cell"][start]))[
                    :, None
                ]
                << 32
            ) + days
            match_idx = np.minimum(
                np.searchsorted(cell_day_keys, lookup_keys), len(cell_day_keys) - 1
            )
            in_radius = (
                haversine_km(
                    site, *[cell_data[axis][match_idx] for axis in POSITION_COLUMNS]
                )
                <= radius_km
            )
            is_match = (cell_day_keys[match_idx] == lookup_keys) & in_radius
            for name in _MEASURES:
                daily_diffs = np.where(
                    is_match,
                    station_data[name][start:end] - cell_data[name][match_idx],
                    np.nan,
                )
                series.append(compute_weekly_medians(days, daily_diffs))

        weeks, deviations = zip(*series)
        return pa.table(
            {
                "station": np.repeat(stations, len(_MEASURES)),
                "measure": _MEASURES * len(stations),
                "watch_start": np.repeat(station_data["watch_start"][0], len(series)),
                "week": pa.array(weeks, pa.list_(pa.int32())),
                "deviation": pa.array(
                    deviations, pa.list_(pa.float64()), from_pandas=True
                ),
            }
        )

    return compare_with_neighbours


def _fit_hinge_regression(weeks: DataFrame) -> DataFrame:
    """Fit ``deviation = intercept + coef * sun + slope * max(0, week - start)`` by least squares.

    All weeks are evaluated as candidate breakpoints at once, using window sums over later weeks.
    The solar term is regressed out of both the deviations and the hinge term. Return the candidate
    with the highest t-statistic for each sensor and time bucket.
    """
    # Window partitions are bounded: one row per calendar week.
    series_window = Window.partitionBy("sensor", "watch_start")
    after_window = series_window.orderBy(F.desc("week")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_after(value: Column) -> Column:
        return F.sum(value).over(after_window)

    week = F.col("week")
    y = F.col("deviation")
    s = F.col("sun")
    n = F.count("*").over(series_window)
    n_after = F.count("*").over(after_window)
    sum_x = sum_after(week) - n_after * week
    sum_xx = sum_after(week * week) - 2 * week * sum_after(week) + n_after * week * week
    solar_term = F.cos(
        2 * math.pi * (_middle_day(week) - _SOLSTICE_DAY) / _DAYS_PER_YEAR
    )
    centred = {
        "deviation": y - F.avg(y).over(series_window),
        "sun": solar_term - F.avg(solar_term).over(series_window),
    }
    candidates = weeks.withColumns(centred).select(
        "sensor",
        "watch_start",
        "week",
        n.alias("n"),
        n_after.alias("n_after"),
        F.max(week).over(series_window).alias("last_week"),
        (sum_xx - sum_x * sum_x / n).alias("xx"),
        (sum_after(week * y) - week * sum_after(y)).alias("xy"),
        (sum_after(week * s) - week * sum_after(s)).alias("xs"),
        F.sum(y * y).over(series_window).alias("yy"),
        F.sum(y * s).over(series_window).alias("ys"),
        (F.sum(s * s).over(series_window) + _SOLAR_RIDGE_PENALTY).alias("ss"),
    )

    def partial_out_solar(a: str, b: str) -> Column:
        return F.col(a + b) - F.col(f"{a}s") * F.col(f"{b}s") / F.col("ss")

    slope = partial_out_solar("x", "y") / partial_out_solar("x", "x")
    explained_sum_sq = slope * partial_out_solar("x", "y")
    residual_variance = F.greatest(
        (partial_out_solar("y", "y") - explained_sum_sq) / (F.col("n") - 3), F.lit(1e-6)
    )
    hinge_fit = F.struct(
        F.sqrt(explained_sum_sq / residual_variance).alias("t_statistic"),
        F.date_from_unix_date(_middle_day(week)).alias("drift_start"),
        (slope * 30 / 7).alias("degrees_per_month"),
        (slope * (F.col("last_week") - week)).alias("current_error"),
        F.abs((F.col("ys") - slope * F.col("xs")) / F.col("ss")).alias("sun_swing"),
    )
    has_enough_weeks = (
        F.least("n_after", F.col("n") - F.col("n_after")) >= _MIN_WEEKS_EACH_SIDE
    )
    best_fits = (
        candidates.where(has_enough_weeks)
        .groupBy("sensor", "watch_start")
        .agg(F.max(hinge_fit).alias("ramp"))
    )
    return best_fits.select("sensor", "watch_start", "ramp.*")


def _middle_day(week: Column) -> Column:
    return (week * 7 + 3).cast("int")
