"""Tests for sensor-to-neighbour comparisons across tiles and batch sizes."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from rimeway.functions.geo import KM_PER_DEGREE
from rimeway.plans.models import drift
from tests.builders import at, create_conditions_df, make_reading
from tests.shuffles import collect_shuffles


def test_neighbour_pairs_are_not_shuffled(spark):
    times = [at("2017-01-02") + timedelta(weeks=n) for n in range(12)]
    rows = [
        make_reading(time, station=f"S{y}{x}", site=f"(7.1{y}, 9.1{x})")
        for y, x, time in product(range(7), range(7), times)
    ]
    shuffles = collect_shuffles(
        spark, lambda: drift.detect_drift(create_conditions_df(spark, rows))
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 8 * len(rows)


def reference_deviations(sites, daily_road_temps):
    """Compute the expected deviation for each station and week by brute force.

    ``daily_road_temps`` maps each day to its temperatures by station index. Distances use a
    planar approximation, so the sites must be near the equator.
    """
    cells = [tuple(math.floor(degrees * 128) for degrees in site) for site in sites]
    differences = defaultdict(lambda: defaultdict(list))
    for day, temps in daily_road_temps.items():
        for cell in {cells[n] for n in temps}:
            members = [n for n in temps if cells[n] == cell]
            centroid = [fmean(axis) for axis in zip(*(sites[n] for n in members))]
            for n in temps:
                if (
                    cells[n] != cell
                    and math.dist(sites[n], centroid) * KM_PER_DEGREE <= 15
                ):
                    differences[n, cell][day // 7].append(
                        temps[n] - fmean(map(temps.get, members))
                    )
    deviations = defaultdict(list)
    for (n, _), weeks in differences.items():
        baseline = fmean(fmean(weeks[week]) for week in sorted(weeks)[:3])
        for week, values in weeks.items():
            deviations[f"S{n}", week].append(fmean(values) - baseline)
    return {
        key: median_low(values)
        for key, values in deviations.items()
        if len(values) >= 3
    }


@pytest.mark.parametrize("watches_per_batch", [40, 1_000_000])
def test_deviations_match_reference_across_tiles_and_batches(
    spark, monkeypatch, watches_per_batch
):
    monkeypatch.setattr(drift, "_WATCHES_PER_BATCH", watches_per_batch)
    rng = random.Random(0)
    # The cell containing S1 and S2 is within range of S0 only on days when S2 has no readings.
    sites = [(0.0, 8.9341), (0.0, 9.0683), (0.0, 9.0702), (0.0, 12.0)]
    sites += [
        (rng.randint(-120, 120) / 1000, rng.randint(8880, 9120) / 1000)
        for _ in range(14)
    ]
    daily_road_temps = {
        day: {n: rng.uniform(20, 60) for n in range(len(sites)) if rng.random() < 0.4}
        for day in range(-20, 50)
    }
    rows = [
        make_reading(
            at("1970-01-01") + timedelta(days=day), value, None, f"S{n}", str(sites[n])
        )
        for day, temps in daily_road_temps.items()
        for n, value in temps.items()
    ]
    buckets = drift._aggregate_time_buckets(create_conditions_df(spark, rows))
    deviations = drift._compute_weekly_deviations(buckets, 15.0, 3).filter(
        F.col("watch_start") == 0
    )
    actual = deviations.join(drift._list_sensors(buckets), "sensor").collect()
    expected = reference_deviations(sites, daily_road_temps)
    assert len(actual) == len(expected)
    assert {
        (row.station_name, row.week): row.deviation for row in actual
    } == pytest.approx(expected)
