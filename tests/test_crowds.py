"""Tests that results stay exact and work scales subquadratically under spatial skew."""

import random
import re
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rimeway.functions.clock import HOUR, MINUTE, wall_clock
from rimeway.operators.encounters import find_earlier_neighbours
from rimeway.operators.neighbour_medians import group_neighbours, neighbour_medians
from rimeway.operators.recent_readings import summarize_recent_readings
from rimeway.operators.skew import ROWS_PER_TASK_SETTING
from rimeway.plain_sql import plain_sql
from rimeway.plans.places.hotspots import find_frequent_spots
from rimeway.plans.places.related_accidents import (
    accident_incident_groups,
    secondary_accidents,
)
from rimeway.plans.places.road_conditions import accident_road_conditions
from rimeway.sources.tables import literal_table
from tests.builders import SITE, make_accident, at, write_data_folder
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.geometry import haversine_km, generate_random_points

DAY = date(2017, 1, 2)
SITE_DAY_SCHEMA = "station_location string, calendar_date date"
EVENT_SCHEMA = (
    "event_id string, event_time timestamp_ntz, latitude double, longitude double"
)


def test_neighbour_medians_match_brute_force_with_dense_clusters(spark):
    rng = random.Random(0)
    # Two dense clusters among sparse sites, about one radius apart so search circles split them.
    points = [
        point
        for latitude in (47, 47.09)
        for point in generate_random_points(rng, 150, latitude, -122, 0.004, 0.004)
    ]
    points += generate_random_points(rng, 60, 47, -122, 0.4, 0.4) + points[:5]
    values = [
        [rng.random(), rng.choice([None, 1.0, 2.0, 3.0]), *[None] * 22] for _ in points
    ]
    rows = [
        (f"S{i}", DAY, hourly_values, *point)
        for i, (hourly_values, point) in enumerate(zip(values, points))
    ]

    expected = []
    for i, point in enumerate(points):
        neighbour_indices = [
            j
            for j, other in enumerate(points)
            if j != i and haversine_km(point, other) <= 10
        ]
        for hour, site_value in enumerate(values[i]):
            neighbour_values = [
                values[j][hour]
                for j in neighbour_indices
                if values[j][hour] is not None
            ]
            if site_value is not None and neighbour_values:
                expected.append(
                    (
                        f"S{i}",
                        DAY,
                        hour,
                        site_value,
                        len(neighbour_values),
                        statistics.median(neighbour_values),
                    )
                )

    schema = f"{SITE_DAY_SCHEMA}, hours array<double>, site_latitude double, site_longitude double"
    medians_df = neighbour_medians(
        literal_table(spark, rows, schema), 10, crowded_sites=30
    )
    assert_same_rows(medians_df, expected)


def test_neighbour_group_rows_grow_subquadratically(spark):
    def count_output_rows(site_count):
        points = generate_random_points(
            random.Random(0), site_count, 47, -122, 0.04, 0.06
        )
        schema = f"{SITE_DAY_SCHEMA}, latitude double, longitude double"
        sites_df = literal_table(
            spark, [(f"S{n}", DAY, *point) for n, point in enumerate(points)], schema
        )
        return sum(df.count() for df in group_neighbours(sites_df, sites_df, 10))

    small_count = count_output_rows(1000)
    large_count = count_output_rows(2000)
    assert large_count < 3 * small_count and large_count < 2000**2 / 20


def test_related_accidents_match_sql_for_dense_same_minute_clusters(spark, tmp_path):
    rng = random.Random(0)
    start = at("2017-01-02 07:00")
    # Dense clusters about 150 m and 500 m apart, plus one just outside the incident radius.
    clusters = [(47, 0), (47.00135, 1), (47.0045, 2), (46.99854, 2)]
    accidents = [
        make_accident(start + minute * MINUTE, f"E{latitude}-{n}", *point)
        for latitude, minute in clusters
        for n, point in enumerate(
            generate_random_points(rng, 120, latitude, -122, 0.00005, 0.00005)
        )
    ]
    data_dir = write_data_folder(tmp_path, accidents=accidents)
    for job in (secondary_accidents, accident_incident_groups):
        assert_matches_sql(job(spark, data_dir), plain_sql(job), data_dir)


def test_edge_count_grows_subquadratically_in_dense_area(spark):
    def count_edges(event_count):
        points = generate_random_points(
            random.Random(0), event_count, 47, -122, 0.002, 0.003
        )
        rows = [
            (f"E{n}", at("2017-01-02 07:00"), *point) for n, point in enumerate(points)
        ]
        return find_earlier_neighbours(
            literal_table(spark, rows, EVENT_SCHEMA), 0.15, 0, 15
        ).count()

    assert count_edges(3000) < 2.3 * count_edges(1500)


def test_skewed_site_is_aggregated_across_multiple_tasks(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 1000)
    configure("spark.sql.adaptive.enabled", "false")
    reading_time = wall_clock(at("2017-01-02 07:00")) + F.col("id") * F.lit(
        timedelta(milliseconds=100)
    )
    columns = {"station_location": F.lit(SITE), "reading_time": reading_time}
    readings_df = spark.range(20_000).withColumns(columns)
    events_df = literal_table(
        spark, [("E", at("2017-01-02 07:59"), 47.6, -122.3)], EVENT_SCHEMA
    )
    partial_aggs = [F.count("*").alias("n")]
    merge_aggs = [F.sum("n").alias("n")]
    partials_df = summarize_recent_readings(
        events_df, readings_df, 5, HOUR, partial_aggs, merge_aggs
    )
    readings_per_partition = [
        row[1] for row in partials_df.groupBy(F.spark_partition_id()).sum("n").collect()
    ]
    assert (
        sum(readings_per_partition) == 20_000
        and max(readings_per_partition) < 20_000 / 2
    )


def test_road_conditions_job_shuffles_readings_once(spark, tiny_dir, capsys):
    accident_road_conditions(spark, tiny_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            "reading_time" in columns and "report_no" not in columns
            for columns in exchange_inputs
        )
        == 1
    )


def test_frequent_spots_are_exact_despite_bucket_collisions(spark):
    # With 320 buckets, each frequent spot collides with about twenty rare ones.
    rare_rows = [(n / 100, 5.0) for n in range(7001)]
    rows_at_threshold = [(0.0, 1.0), (-0.0, 1.0)] * 500 + [(2.0, 2.0)] * 1000
    rows = (
        rare_rows
        + rows_at_threshold
        + [(3.0, 3.0)] * 999
        + [(None, 1.0), (float("nan"), 1.0)]
    )
    positions_df = literal_table(spark, rows, "longitude double, latitude double")
    expected = [(0.0, 1.0, 1000, 10_000), (2.0, 2.0, 1000, 10_000)]
    assert_same_rows(find_frequent_spots(positions_df, min_share=0.1), expected)
