"""Tests for query plans, skew handling and checkpoint directory requirements on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rimeway.functions.clock import MINUTE, wall_clock
from rimeway.operators.sequences import road_points, with_next_point
from rimeway.operators.skew import ROWS_PER_TASK_SETTING, salted_join
from rimeway.plans.profile.weekly import weekly_profile
from rimeway.plans.stations.faults import stuck_sensor_runs, temperature_spikes
from rimeway.plans.stations.freezing import freeze_episodes
from rimeway.plans.stations.resampling import (
    station_hourly_resample,
    time_weighted_profile,
)
from rimeway.schemas import ROAD
from rimeway.sources.workspace import shared_folder
from tests.builders import at


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_weekly_profile_scans_each_input_once_with_pruning_and_pushdown(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(weekly_profile(spark, tiny_dir), capsys)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "date_text:string",
        "date_time:timestamp_ntz,road_surface_temperature:double,air_temperature:double",
    ]
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(date_time,2017-12-31T23:59:59\)", plan
    )
    assert "partial_avg" in plan and "Python" not in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "job", [stuck_sensor_runs, temperature_spikes, freeze_episodes]
)
def test_no_shuffle_partitions_by_station_alone(spark, tiny_dir, capsys, job):
    plan = get_query_plan(job(spark, tiny_dir), capsys)
    shuffle_keys = re.findall(r"hashpartitioning\((.*station_name.*?)\)", plan)
    assert shuffle_keys and all(
        "_block" in keys or "date_time" in keys for keys in shuffle_keys
    )
    assert plan.count("ReadSchema") == 1


@pytest.mark.parametrize("job", [station_hourly_resample, time_weighted_profile])
def test_resampling_scans_once_and_aggregates_blocks_before_station_shuffle(
    spark, tiny_dir, capsys, job
):
    result = job(spark, tiny_dir)
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    (shuffle_input,) = re.findall(
        r"hashpartitioning\(station_name#\d+, \d+\).*\n(.*)", plan
    )
    assert "HashAggregate(keys=[_block" in shuffle_input
    assert plan.count("FileScan") == 1


def test_with_next_point_splits_skewed_day_across_tasks(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 1000)
    configure("spark.sql.adaptive.enabled", "false")
    readings = spark.range(20_000).select(
        F.lit("Busy").alias("station_name"),
        (wall_clock(at("2017-01-02")) + F.col("id") * F.lit(MINUTE / 60)).alias(
            "date_time"
        ),
        F.col("id").cast("double").alias(ROAD),
    )
    result = with_next_point(road_points(readings), "road_temp")
    rows = result.select(
        "road_temp", "next_value", F.spark_partition_id().alias("task")
    ).collect()
    assert [row.next_value for row in sorted(rows)] == [*range(1, 20_000), None]
    assert max(Counter(row.task for row in rows).values()) < 20_000 / 3


def test_salted_join_splits_hot_key_with_nested_map_column(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    configure("spark.sql.adaptive.enabled", "false")
    tags = F.struct(F.create_map(F.lit("lane"), "id")).alias("tags")
    skewed = spark.range(3000).select(F.lit(0).cast("long").alias("site"), "id", tags)
    joined = salted_join(skewed, spark.range(1).toDF("site"), ["site"])
    sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert sizes.total() == 3000 and max(sizes.values()) < 3000 / 2


def make_fake_cluster_session(conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert shared_folder(session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))
