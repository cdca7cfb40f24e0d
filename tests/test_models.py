"""Tests for model accuracy on held-out data, data leakage and recovery of known parameters."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimeway.functions.clock import wall_clock
from rimeway.period import TRAINING_END
from rimeway.plans.models.accident_forecast import accident_forecast, forecast_accidents
from rimeway.plans.models.climate_groups import build_daily_curves, cluster_curves
from rimeway.plans.models.drift import detect_drift
from rimeway.plans.models.frost_effect import accident_count_model, fit_frost_model
from rimeway.plans.models.ice_risk import ice_risk_map, map_ice_risk
from rimeway.plans.models.road_temperature import (
    estimate_road_temperatures,
    forecast_freezing,
    road_freeze_forecast,
    road_temp_estimates,
)
from rimeway.plans.trends.frost import observed_hours
from rimeway.schemas import ROAD
from rimeway.sources.tables import literal_table, read_table
from tests.builders import (
    make_accident,
    create_accidents_df,
    at,
    create_conditions_df,
    make_reading,
)
from tests.comparison import assert_same_rows, run_sql
from tests.geometry import haversine_km

FIRST_DAY = at("2017-01-01")
DRIFT_ONSET = 120


def test_road_estimates_beat_air_temperature_baseline_on_holdout(spark, sample_dir):
    estimates = road_temp_estimates(spark, sample_dir).collect()
    reference_sql = """
        SELECT station_name, date_time, avg(air) FILTER (isfinite(air)) AS air_temp,
               avg(road) FILTER (isfinite(road))
        FROM timed_readings WHERE station_name IS NOT NULL AND date_time >= '2018-01-01'
        GROUP BY ALL HAVING air_temp IS NOT NULL
    """
    assert_same_rows([row[:4] for row in estimates], run_sql(reference_sql, sample_dir))
    labelled = [row[2:] for row in estimates if row.measured_road_temp is not None]
    air, measured, estimated = np.array(labelled).T
    assert np.abs(estimated - measured).mean() < 0.5 * np.abs(air - measured).mean()


def test_road_estimates_ignore_holdout_labels_and_cover_unseen_stations(spark):
    nights = [at("2017-12-31 03:00") - timedelta(days=day) for day in range(30)]
    rows = [make_reading(night, 35.0, 30.0) for night in nights] + [
        make_reading(nights[0], -99.99, 30.0)
    ]
    rows += [
        make_reading("2018-01-01 03:00", 55.0, 40.0),
        make_reading("2018-06-01 03:00", None, 20.0, station="New"),
        make_reading("2018-01-01 15:00", math.nan, 50.0),
        make_reading("2018-01-01 16:00", 40.0, math.inf),
    ]
    estimates = estimate_road_temperatures(create_conditions_df(spark, rows))
    assert_same_rows(
        estimates.select("air_temp", "measured_road_temp", "estimated_road_temp"),
        [(40.0, 55.0, 45.0), (20.0, None, 25.0), (50.0, None, 50.0)],
    )


def test_freeze_forecast_beats_persistence_baseline_on_holdout(spark, sample_dir):
    forecast = road_freeze_forecast(spark, sample_dir).collect()
    reference_sql = """
        WITH hours AS (SELECT station_name, date_trunc('hour', date_time) AS hour_start,
                              min(road_temp) <= 32 AS freezing
                       FROM road_points WHERE date_time >= '2018-01-01' GROUP BY ALL)
        SELECT a.*, b.freezing FROM hours a LEFT JOIN hours b
        ON a.station_name = b.station_name AND b.hour_start = a.hour_start + INTERVAL 3 HOURS
    """
    assert_same_rows([row[:4] for row in forecast], run_sql(reference_sql, sample_dir))
    assert all(0 <= row.freeze_probability <= 1 for row in forecast)
    labelled = [row[2:] for row in forecast if row.freezing_later is not None]
    baseline, actual, probability = np.array(labelled, dtype=float).T
    assert np.mean((probability - actual) ** 2) < 0.5 * np.mean(
        (baseline - actual) ** 2
    )


def test_freeze_forecast_ignores_future_readings(spark, tiny_dir):
    conditions = read_table(spark, tiny_dir, "conditions")
    is_future = F.col("date_time") >= wall_clock(TRAINING_END + timedelta(hours=1))
    perturbed = conditions.withColumn(ROAD, F.col(ROAD) + 9 * is_future.cast("int"))

    def forecast_first_hour(readings):
        forecast = forecast_freezing(readings).drop("freezing_later")
        return forecast.where(F.col("hour_start") == wall_clock(TRAINING_END)).collect()

    expected = forecast_first_hour(conditions)
    assert expected
    assert_same_rows(forecast_first_hour(perturbed), expected)


def test_frost_model_satisfies_likelihood_equations(spark, sample_dir):
    hours = accident_count_model(spark, sample_dir).toPandas()
    residual = hours.accident_count - hours.expected_count
    slots = [hours.hour_start.dt.weekday, hours.hour_start.dt.hour]
    assert residual.groupby(slots).sum().abs().max() < 1e-8
    assert abs((residual * hours.freezing_share).sum()) < 1e-8
    base_rates = (
        hours.expected_count / hours.frost_factor**hours.freezing_share
    ).groupby(slots)
    assert (base_rates.max() - base_rates.min()).max() < 1e-9
    assert hours.frost_factor.min() > 1


@pytest.mark.parametrize(
    ("mild", "icy", "factor"),
    [(2, 6, 3.0), (400, 1, 1 / 400), (0, 5, None), (5, 0, None)],
)
def test_frost_factor_is_null_without_finite_optimum(spark, mild, icy, factor):
    readings = [
        make_reading("2017-01-02 07:00", 40.0),
        make_reading("2017-01-09 07:00", 20.0),
    ]
    reports = [make_accident("1/2/2017 7:05")] * mild + [
        make_accident("1/9/2017 7:05")
    ] * icy
    hours = observed_hours(
        create_conditions_df(spark, readings), create_accidents_df(spark, reports)
    )
    fitted = fit_frost_model(hours).select("expected_count", "frost_factor")
    expected = (
        [(float(mild), factor), (float(icy), factor)] if factor else [(None, None)] * 2
    )
    assert_same_rows(fitted, expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_accident_forecast_beats_constant_rate_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast = accident_forecast(spark, data_dir).toPandas()
    reference_sql = """
        SELECT floor(latitude * 10)::INT, floor(longitude * 10)::INT,
               count(*) FILTER (year(event_time) = 2017) AS past,
               count(*) FILTER (calendar_date BETWEEN '2018-01-01' AND '2018-01-14')
        FROM timed_accidents WHERE located GROUP BY ALL HAVING past > 0
    """
    cells = {(y, x): counts for y, x, *counts in run_sql(reference_sql, data_dir)}
    assert len(forecast) == 336 * len(cells) and (forecast.forecast_count > 0).all()
    assert forecast.actual_count.sum() == sum(actual for _, actual in cells.values())

    def poisson_loss(predicted):
        return (predicted - forecast.actual_count * np.log(predicted)).sum()

    baseline = np.array(
        [cells[cell][0] / 8760 for cell in zip(forecast.cell_y, forecast.cell_x)]
    )
    assert poisson_loss(forecast.forecast_count) < poisson_loss(baseline)


def test_accident_forecast_ignores_holdout_accidents(spark):
    train = [
        make_accident("12/31/2017 23:59"),
        make_accident(None),
        make_accident("1/2/2017 7:05", latitude=None),
    ]
    holdout = [
        make_accident("1/1/2018 0:00"),
        make_accident("1/2/2018 9:00", latitude=10.0),
    ]
    without_holdout, with_holdout = (
        forecast_accidents(create_accidents_df(spark, rows)).drop("actual_count")
        for rows in (train, train + holdout)
    )
    assert_same_rows(with_holdout, without_holdout)


def test_climate_groups_converge_with_low_inertia(spark, sample_dir):
    curves = build_daily_curves(read_table(spark, sample_dir, "conditions"))
    rows = sorted(cluster_curves(curves).join(curves, "station_name").collect())
    points = np.array([row.curve for row in rows])
    groups = np.array([row.group_id for row in rows])
    assert list(dict.fromkeys(groups)) == [0, 1, 2, 3]

    centroids = np.array([points[groups == group].mean(axis=0) for group in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == groups).all()
    assert [row.squared_distance for row in rows] == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("levels", "groups"),
    [
        ([5.0, 5.0, 5.0], [0, 0, 0]),
        ([9.0, 1.0, 9.0], [0, 1, 0]),
        ([0.0, 0.001, 0.002, 900.0], [0, 1, 2, 3]),
    ],
)
def test_climate_group_count_is_limited_by_distinct_curves(spark, levels, groups):
    rows = [(f"S{index}", [level] * 24) for index, level in enumerate(levels)]
    clustered = cluster_curves(
        literal_table(spark, rows, "station_name string, curve array<double>")
    )
    assert [row.group_id for row in sorted(clustered.collect())] == groups


def generate_drifting_readings(drifting_hours):
    """Generate readings for six stations with varying solar gain and drift in S2's air sensor."""
    rng = random.Random(0)
    rows = []
    for day in range(280):
        base_temp, seasonality = 45 - 20 * math.cos(day / 58) + rng.gauss(
            0, 5
        ), 1 - math.cos(day / 58)
        for station, hour in product(range(6), (0, 2, 5, 10, 13, 14, 20)):
            drift = (
                0.04
                * max(0, day - DRIFT_ONSET)
                * (station == 2 and hour in drifting_hours)
            )
            solar_gain = 2 * (station + 1) * seasonality if 10 <= hour <= 14 else 0
            road, air = (base_temp + 2 * station + rng.gauss(0, 1) for _ in range(2))
            road = -99.99 if rng.random() < 0.01 else road + solar_gain
            time = FIRST_DAY + timedelta(days=day, hours=hour)
            rows.append(
                make_reading(
                    time, road, air + drift, f"S{station}", f"(47.6{station}, -122)"
                )
            )
    return rows


@pytest.mark.parametrize(("hours", "watch"), [(range(24), None), (range(12, 15), 12)])
def test_detect_drift_flags_only_drifting_sensor_with_onset_and_rate(
    spark, hours, watch
):
    sensors = detect_drift(
        create_conditions_df(spark, generate_drifting_readings(hours))
    ).collect()
    assert Counter(sensor.status for sensor in sensors) == {"steady": 11, "drifting": 1}
    (flagged,) = [sensor for sensor in sensors if sensor.drifting]
    assert (flagged.station_name, flagged.measure, flagged.watch_start) == (
        "S2",
        "air",
        watch,
    )
    assert abs((flagged.drift_start - FIRST_DAY.date()).days - DRIFT_ONSET) <= 14
    assert flagged.degrees_per_month == pytest.approx(1.2, rel=0.15)


def test_detect_drift_reports_reason_when_data_is_insufficient(spark):
    weeks = [FIRST_DAY + timedelta(weeks=n) for n in range(20)]
    rows = [make_reading(time, station="Alone", site="(10, 10)") for time in weeks]
    rows += [
        make_reading(FIRST_DAY, station=f"New{n}", site=f"(47.6{n}, -122)")
        for n in range(4)
    ]
    rows += [
        make_reading(None, station="Timeless"),
        make_reading(FIRST_DAY, station="Lost", site=None),
    ]
    statuses = {
        "Alone": "too_few_neighbours",
        "Timeless": "no_readings",
        "Lost": "no_site",
    }
    statuses |= {f"New{n}": "too_few_weeks" for n in range(4)}
    sensors = detect_drift(
        create_conditions_df(spark, [*rows, make_reading(FIRST_DAY, station=None)])
    )
    assert_same_rows(
        sensors.select("station_name", "status", "measure", "drifting"),
        [
            (*station, measure, None)
            for station in statuses.items()
            for measure in ("road", "air")
        ],
    )


def test_ice_map_interpolates_between_sites_and_reflects_accident_history(spark):
    rows = [
        make_reading(None),
        make_reading("2018-01-01 06:00", -99.99, site="(47.5, -122.3)"),
    ]
    for time in ("2017-12-25 06:00", "2018-01-01 06:00"):
        rows += [
            make_reading(time, 22.0 + n, site=f"({47.5 + 0.03 * n:.2f}, -122.3)")
            for n in range(6)
        ]
    reports = [make_accident("12/25/2017 6:10", latitude=47.545)] * 5
    reports += [
        make_accident("12/25/2017 6:10", latitude=47.605),
        make_accident("soon"),
    ]
    reports += [make_accident("1/1/2018 6:10", latitude=47.605)] * 50

    risks = map_ice_risk(
        create_conditions_df(spark, rows), create_accidents_df(spark, reports)
    )
    by_cell_y = {
        row.cell_y: row for row in risks.where(F.col("cell_x") == -4892).collect()
    }
    south = by_cell_y[1901]
    accident_free = by_cell_y[1902]
    north = by_cell_y[1904]
    assert south.hour_start == north.hour_start == at("2018-01-01 06:00")
    assert 23 < south.road_temp < 24 and 25 < north.road_temp < 26
    assert (
        1 > south.accident_risk > north.accident_risk > accident_free.accident_risk > 0
    )


def test_ice_map_covers_all_cell_hours_within_range_of_reporting_sites(spark):
    # At 14:00 it is warm, and only the farthest of the six sites on the antimeridian reports.
    cluster = [(10 + n / 256, 180.0) for n in range(5)]
    remote_site = (10.0625, 180.0)
    readings_by_hour = {
        at("2018-01-01 06:00"): (20.0, cluster),
        at("2018-01-01 14:00"): (70.0, [remote_site]),
    }
    rows = [
        make_reading(time, road, site=str(site))
        for time, (road, sites) in readings_by_hour.items()
        for site in sites
    ]
    expected = [
        (y, x, time, road)
        for y, x in product(range(390, 415), [*range(7190, 7200), *range(-7200, -7190)])
        for time, (road, sites) in readings_by_hour.items()
        if any(
            haversine_km(((y + 0.5) / 40, (x + 0.5) / 40), site) <= 10 for site in sites
        )
    ]
    risks = map_ice_risk(
        create_conditions_df(spark, rows), create_accidents_df(spark, [])
    )
    assert_same_rows(risks.drop("ice_probability", "accident_risk"), expected)
    assert (400, 7199, at("2018-01-01 14:00"), 70.0) in expected


def test_ice_map_predicts_holdout_accidents(spark, sample_dir):
    risks = ice_risk_map(spark, sample_dir).collect()
    reference_sql = """
        SELECT floor(latitude * 40)::INT, floor(longitude * 40)::INT, hour_start
        FROM timed_accidents WHERE located
    """
    accident_keys = set(run_sql(reference_sql, sample_dir))
    risks.sort(key=lambda row: row.accident_risk)
    has_accident = np.array(
        [(row.cell_y, row.cell_x, row.hour_start) in accident_keys for row in risks]
    )
    ice_accidents = has_accident * np.array([row.ice_probability for row in risks])
    assert ice_accidents[-len(risks) // 10 :].mean() > 3 * ice_accidents.mean()
    assert sum(row.accident_risk for row in risks) == pytest.approx(
        ice_accidents.sum(), rel=0.3
    )
