"""Tests comparing the skew-handling operators with brute-force reference implementations."""

import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimeway.operators.components import connected_components
from rimeway.operators.encounters import find_earlier_neighbours
from rimeway.operators.lookup import BROADCAST_BYTES_CONFIG_KEY
from rimeway.operators.nearest import with_nearest_site
from rimeway.operators.proximity import join_nearby
from rimeway.operators.quantiles import exact_quantiles, rank_distinct_values
from rimeway.operators.selection import deduplicate_accidents
from rimeway.operators.sites import filter_readings_with_valid_site, list_sites
from rimeway.operators.skew import ROWS_PER_TASK_SETTING, salted_join
from rimeway.plain_sql import plain_sql
from rimeway.plans.places.related_accidents import (
    accident_incident_groups,
    secondary_accidents,
)
from rimeway.plans.quality.clipping import clip_hourly_means
from rimeway.plans.stations.faults import stuck_sensor_runs, temperature_spikes
from rimeway.plans.stations.freezing import freeze_episodes
from rimeway.plans.stations.quantiles import estimate_monthly_quantiles
from rimeway.plans.stations.resampling import station_hourly_resample
from rimeway.sources.tables import literal_table
from tests.builders import (
    make_accident,
    create_accidents_df,
    at,
    create_conditions_df,
    make_reading,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.geometry import haversine_km, generate_random_points


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(ROWS_PER_TASK_SETTING, 10)
    keys = [1] * 100 + [None] * 50 + [2, 3]
    left = literal_table(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key int, own int"
    )
    right = literal_table(
        spark, [(1, 0), (1, 1), (2, 2), (None, 3)], "key int, other int"
    )
    assert_same_rows(
        salted_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_salted_inner_join_handles_skew_on_both_sides(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 5)
    left = literal_table(
        spark, list(enumerate("a" * 20 + "b" * 20 + "c")), "own int, key string"
    )
    right = literal_table(
        spark, list(enumerate("a" * 20 + "b" + "c" * 20)), "n int, key string"
    )
    joined = salted_join(left, right, ["key"], split_partners=True)
    assert_same_rows(joined, left.join(right, "key").select(*joined.columns))


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(df, df.select(F.col("id").cast("int")), ["id"])


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    configure("spark.sql.adaptive.enabled", "false")
    skewed = spark.range(6400, numPartitions=64).withColumn(
        "id", F.floor(F.col("id") / 10_000)
    )
    joined = salted_join(skewed, spark.range(3), ["id"])
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6400 and max(sizes) < 6400 / 3


def test_join_nearby_finds_all_pairs_at_poles_and_antimeridian(spark):
    rng = random.Random(0)
    areas = [
        (47, -122, 0.2, 0.3),
        (0, 180, 0.2, 0.2),
        (89.9, 0, 0.15, 180),
        (-89.5, 179, 0.2, 30),
    ]
    rows, sites = (
        [p for area in areas for p in generate_random_points(rng, 40, *area)]
        for _ in range(2)
    )
    pairs = join_nearby(
        literal_table(spark, rows, "latitude double, longitude double"),
        literal_table(spark, sites, "site_latitude double, site_longitude double"),
        radius_km=10,
    )
    expected = [
        (*row, *site) for row in rows for site in sites if haversine_km(row, site) <= 10
    ]
    assert len(expected) > 500
    assert_same_rows(pairs.drop("distance_km"), expected)


@pytest.mark.parametrize("crowded_sites", [1000, 20], ids=["shortlist", "descent"])
def test_with_nearest_site_handles_dense_site_clusters(spark, crowded_sites):
    rng = random.Random(0)
    sites = generate_random_points(
        rng, 30, 47, -122, 0.2, 0.3
    ) + generate_random_points(rng, 200, 47.1, -122.1, 0.001, 0.001)
    sites_by_text = {f"({a:.7f}, {b:.7f})": (a, b) for a, b in sites}
    sites_by_text |= {f"({a:.8f}, {b:.7f})": (a, b) for a, b in sites[:10]}
    positions = generate_random_points(
        rng, 150, 47, -122, 0.4, 0.5
    ) + generate_random_points(rng, 50, 47.1, -122.1, 0.002, 0.002)
    invalid_positions = [(None, 1.0), (0.0, 0.0), (math.nan, 1e300)]

    def find_nearest(position):
        distance, text = min(
            (haversine_km(position, site), text) for text, site in sites_by_text.items()
        )
        return (text, distance) if distance <= 10 else (None, None)

    actual = with_nearest_site(
        literal_table(
            spark, positions + invalid_positions, "latitude double, longitude double"
        ),
        list_sites(
            create_conditions_df(
                spark, [make_reading(None, site=text) for text in sites_by_text]
            )
        ),
        radius_km=10,
        crowded_sites=crowded_sites,
    )
    expected = [(*position, *find_nearest(position)) for position in positions]
    assert_same_rows(
        actual, expected + [(*position, None, None) for position in invalid_positions]
    )


@pytest.mark.parametrize("limit", [10_000, 0], ids=["broadcast", "parsed"])
def test_filters_readings_by_valid_site_with_and_without_broadcast(
    spark, configure, limit
):
    configure(BROADCAST_BYTES_CONFIG_KEY, limit)
    rows = [
        make_reading(None, site=site)
        for site in ("(1, 2)", "(1, 2)", "(0, 0)", "(91, 2)", None)
    ]
    assert_same_rows(
        filter_readings_with_valid_site(create_conditions_df(spark, rows)), rows[:2]
    )


def test_accident_hotspot_is_aggregated_without_changing_results(spark, tmp_path):
    rng = random.Random(0)
    positions = generate_random_points(rng, 600, 47, -122, 0.0002, 0.0002)
    positions += generate_random_points(rng, 300, 47, -122, 0.01, 0.02)
    reports = [
        make_accident(
            at("2017-01-02 07:50") + timedelta(minutes=8 * rng.randrange(4)),
            f"E{n}",
            *position,
        )
        for n, position in enumerate(positions)
    ]
    data_dir = write_data_folder(tmp_path, accidents=reports[400:])
    for job in (secondary_accidents, accident_incident_groups):
        assert_matches_sql(job(spark, data_dir), plain_sql(job), data_dir)

    hotspot = deduplicate_accidents(create_accidents_df(spark, reports[:600]))
    sizes = [
        group.other_count
        for group in find_earlier_neighbours(hotspot, 0.5, 1, 60).collect()
    ]
    assert sum(sizes) > 100_000 and len(sizes) <= 4 * 600


def test_connected_components_merge_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    nodes = list(range(600))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:500]
    pairs = nodes[500:]
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star]]
    edges += list(zip(pairs[::2], pairs[1::2])) * 2

    labels = connected_components(
        literal_table(spark, edges, "source int, target int"), 100
    )
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert_same_rows(
        labels, [(node, min(members)) for members in components for node in members]
    )


def test_quantiles_are_exact_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rng = random.Random(0)
    groups = {
        "hot": [rng.random() for _ in range(2000)] + [0.25] * 900,
        "single": [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    ranked = rank_distinct_values(
        literal_table(spark, rows, "key string, value double"), ["key"]
    )
    fractions = {"low": 0.0, "p10": 0.1, "p33": 1 / 3, "p90": 0.9, "high": 1.0}
    assert_same_rows(
        ranked.groupBy("key").agg(*exact_quantiles(fractions)),
        [
            (key, *np.quantile(values, list(fractions.values())))
            for key, values in groups.items()
        ],
    )


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    rng = random.Random(0)
    groups = {
        "Busy": [rng.gauss(40, 9) for _ in range(20_000)],
        "Quiet": [3.0, 1.0],
        "": [5.0],
    }
    rows = [
        make_reading("2017-01-09 07:00", value, None, name)
        for name, values in groups.items()
        for value in [*values, math.nan, None]
    ]
    estimates = estimate_monthly_quantiles(
        create_conditions_df(spark, rows).repartition(9)
    ).collect()
    assert len(estimates) == 3
    for row in estimates:
        values = sorted(groups[row.station_name])
        assert row.reading_count == len(values)
        for fraction, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            rank = values.index(estimate) + 1
            assert abs(rank - fraction * len(values)) <= 0.005 * len(values) + 1


@pytest.mark.parametrize(
    "job",
    [stuck_sensor_runs, temperature_spikes, freeze_episodes, station_hourly_resample],
)
def test_sequence_jobs_match_sql_across_dense_sparse_and_empty_days(
    spark, tmp_path, job
):
    rng = random.Random(0)
    time, road, rows = at("2017-01-01"), 30.0, []
    for _ in range(1200):
        time += timedelta(
            minutes=rng.choice([20] * 8 + [120] * 5 + [360, 700, 1500, 5000])
        )
        road = rng.choice([road] * 9 + [10.0, 30.0, 50.0])
        rows.append(make_reading(time, road))
    data_dir = write_data_folder(tmp_path, conditions=rows)
    result = job(spark, data_dir)
    assert_matches_sql(result, plain_sql(job), data_dir)
    assert result.count() > 10


@pytest.mark.parametrize(
    "crowded_readings", [10_000, 30], ids=["in place", "in passes"]
)
def test_sigma_clipping_removes_outliers_until_convergence(spark, crowded_readings):
    rng = random.Random(0)
    noise = [round(rng.gauss(40, 2), 1) for _ in range(200)]
    hourly_values = [[7.0], [0.1] * 40, [33.3] * 40 + [90.0], noise[:20] + [-99.99]]
    hourly_values.append(noise + [60.0, 1e3, 1e12])
    rows = [
        make_reading(
            at("2017-03-12") + timedelta(hours=hour), value, -value, station=None
        )
        for hour, values in enumerate(hourly_values)
        for value in [*values, math.inf]
    ]

    def sigma_clip(values, passes=0):
        mean = statistics.fmean(values)
        threshold = 3 * statistics.stdev(values) if len(set(values)) > 1 else math.inf
        inliers = [value for value in values if abs(value - mean) <= threshold]
        return (
            (len(inliers), mean, passes)
            if inliers == values
            else sigma_clip(inliers, passes + 1)
        )

    expected = []
    for hour, values in enumerate(hourly_values):
        n_inliers, mean, passes = sigma_clip(values)
        for measure, sign in (("road", 1), ("air", -1)):
            start = at("2017-03-12") + timedelta(hours=hour)
            expected.append(
                (
                    measure,
                    start,
                    n_inliers,
                    len(values) - n_inliers,
                    sign * mean,
                    passes,
                )
            )
    assert max(row[-1] for row in expected) >= 3

    conditions = create_conditions_df(spark, [*rows, make_reading(None)])
    assert_same_rows(
        clip_hourly_means(conditions, crowded_readings=crowded_readings), expected
    )
