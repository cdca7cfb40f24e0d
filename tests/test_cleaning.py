"""Tests for the cleaning job with long time series, many corrections and skewed timestamps."""

import random
from datetime import timedelta

import pytest

from rimeway.operators.lookup import BROADCAST_BYTES_CONFIG_KEY
from rimeway.operators.skew import ROWS_PER_TASK_SETTING
from rimeway.plain_sql import plain_sql
from rimeway.plans.quality.cleaning import publish_clean_readings
from tests.builders import at, make_reading, write_data_folder
from tests.comparison import assert_matches_sql
from tests.shuffles import collect_shuffles

STATION_CADENCES = {
    "Rare": (timedelta(days=30), 100),
    "Usual": (timedelta(hours=3), 3000),
    "Busy": (timedelta(seconds=20), 1500),
}


@pytest.fixture
def network(tmp_path, configure):
    """Write a dataset with too many corrections to broadcast; return its path and reading count."""
    configure(BROADCAST_BYTES_CONFIG_KEY, 2000)
    rng, rows, road_temp = random.Random(0), [], 40.0
    for station_name, (interval, count) in STATION_CADENCES.items():
        for n in range(count):
            road_temp = road_temp if rng.random() < 0.7 else float(rng.randint(20, 60))
            timestamp = at("2017-01-02 20:00") + n * interval
            rows.append(
                make_reading(
                    timestamp,
                    road_temp,
                    rng.uniform(30, 42),
                    station_name,
                    record_id=len(rows),
                )
            )
    updates = [(n, 1, *row[:4], 33.0, row[5]) for n, row in enumerate(rows[::40])]
    rows += [(row[0].upper(), *row[1:3], None, 50.0, 35.0) for row in rows[::30]]
    rows += rows[::50] + [rows[201]] * 300
    return write_data_folder(tmp_path, conditions=rows, condition_updates=updates), len(
        rows
    )


def test_most_readings_are_shuffled_once(spark, configure, network):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir, reading_count = network
    shuffles = collect_shuffles(spark, lambda: publish_clean_readings(spark, data_dir))
    assert sum(shuffle.rows for shuffle in shuffles) < 1.5 * reading_count
    shuffles_with_location = [
        shuffle for shuffle in shuffles if "station_location" in shuffle.columns
    ]
    assert sum(shuffle.rows for shuffle in shuffles_with_location) < 0.2 * reading_count


@pytest.mark.parametrize("rows_per_task", [100, 50_000])
def test_verdicts_are_independent_of_partitioning(
    spark, configure, network, rows_per_task
):
    configure(ROWS_PER_TASK_SETTING, rows_per_task)
    data_dir, _ = network
    verdicts_df = publish_clean_readings(spark, data_dir)
    assert_matches_sql(verdicts_df, plain_sql(publish_clean_readings), data_dir)
