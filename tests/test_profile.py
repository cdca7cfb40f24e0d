"""Tests for the weekly profile on stored tables and the jobs that persist parts of it."""

import itertools
import math
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rimeway.cli import main
from rimeway.operators.alignment import find_unmatched_accidents
from rimeway.period import Period
from rimeway.plans.profile.ad_hoc_sql import query_roads
from rimeway.plans.profile.backfill import backfill_profiles
from rimeway.plans.profile.distinct_cases import (
    estimate_distinct_cases,
    store_case_sketches,
)
from rimeway.plans.profile.orphans import split_orphans
from rimeway.plans.profile.partials import means_for_months, store_monthly_partials
from rimeway.plans.profile.spread import bootstrap_road_means
from rimeway.plans.profile.steps import readings_in_year, weekly_means
from rimeway.plans.profile.strict import BrokenRulesError, publish_or_raise
from rimeway.plans.profile.weekdays import (
    partition_accidents_by_weekday,
    partition_conditions_by_weekday,
)
from rimeway.plans.profile.weekly import (
    InputColumns,
    build_weekly_profile,
    weekly_profile,
)
from rimeway.schemas import REPORT_RANGES
from rimeway.sources.tables import literal_table, read_inputs
from tests.builders import (
    make_accident,
    create_accidents_df,
    at,
    create_conditions_df,
    make_reading,
)
from tests.comparison import assert_same_rows

MONDAY = make_reading("2017-01-02 07:00", 40.0, 30.0)
TUESDAY = make_reading("2017-01-03 08:00", 50.0, 44.0)


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def list_partition_dirs(table_path):
    return {
        str(file.parent.relative_to(table_path))
        for file in list_parquet_files(table_path)
    }


def test_weekly_profile_is_sorted_by_row_position(spark, tiny_dir):
    rows = weekly_profile(spark, tiny_dir).collect()
    assert [row.row_position for row in rows] == list(range(1, len(rows) + 1))


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "station_outages: The stretches" in capsys.readouterr().out
    assert (
        main(["run", "weekly_means", "--data", tiny_dir, "--output", str(tmp_path)])
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "weekly_means"))
    assert_same_rows(output_df, weekly_means(spark, tiny_dir))


def test_job_writes_its_tables_to_output_dir(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "readings_by_weekday",
                "--data",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        len(list(tmp_path.glob("readings_by_weekday_outputs/readings/day_of_week=*")))
        == 7
    )


@pytest.mark.parametrize(
    "job", ["profile_backfill", "stream_csv_load", "stream_station_hourly"]
)
def test_rerun_resumes_from_existing_output(spark, tiny_dir, tmp_path, job):
    def run_job():
        assert main(["run", job, "--data", tiny_dir, "--output", str(tmp_path)]) == 0
        files = set(tmp_path.glob(f"{job}_outputs/**/*.parquet"))
        return files, spark.read.parquet(str(tmp_path / job)).collect()

    (files, rows), (files_after, rows_after) = run_job(), run_job()
    assert files and files == files_after
    assert_same_rows(rows, rows_after)


def test_column_names_and_period_are_configurable(spark):
    rows = [(at("2020-06-01 09:10"), 1.0, 2.0), (at("2017-01-02 09:10"), 7.0, 7.0)]
    conditions_df = literal_table(
        spark, rows, "seen timestamp_ntz, surface double, ambient double"
    )
    accidents_df = literal_table(spark, [("6/8/2020 9:59",)], "happened string")
    columns = InputColumns("seen", "surface", "ambient", "happened")
    profile_df = build_weekly_profile(
        conditions_df, accidents_df, Period.year(2020), columns
    )
    assert_same_rows(profile_df, [(1, "MONDAY", 9, 1.0, 2.0, 1)])


def test_shifting_readings_by_one_week_preserves_profile(spark, tiny_dir):
    conditions_df, accidents_df = read_inputs(spark, tiny_dir)
    shifted_df = conditions_df.withColumn(
        "date_time", F.col("date_time") + F.lit(timedelta(days=7))
    )
    assert_same_rows(
        build_weekly_profile(shifted_df.repartition(5), accidents_df, Period()),
        build_weekly_profile(conditions_df, accidents_df, Period()),
    )


def test_query_roads_accepts_custom_sql_and_time_bounds(spark):
    timestamps = ["2017-03-12 02:29:59", "2017-03-12 02:30", "2017-03-12 03:10", None]
    conditions_df = create_conditions_df(spark, [make_reading(ts) for ts in timestamps])
    statement = "SELECT count(*) FROM Roads WHERE date_time BETWEEN :start AND :end"
    assert (
        query_roads(conditions_df, statement, Period(at("2017-03-12 02:30"))).first()[0]
        == 2
    )


def test_strict_mode_publishes_valid_input_and_preserves_output_on_violation(
    spark, tmp_path
):
    accidents = [make_accident("1/2/2017 7:05")]
    publish_or_raise(
        create_conditions_df(spark, [MONDAY]),
        create_accidents_df(spark, accidents),
        str(tmp_path),
    )
    published_files = list_parquet_files(tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/profile"), [(1, "MONDAY", 7, 40.0, 30.0, 1)]
    )

    dirty_readings = [
        MONDAY,
        make_reading("2017-01-03 08:00", math.nan),
        make_reading("2016-01-01 00:00", None),
    ]
    accidents.append(make_accident("1/3/2017 8:00"))
    with pytest.raises(
        BrokenRulesError, match="accident_weekday.*reading_measures"
    ) as exc_info:
        publish_or_raise(
            create_conditions_df(spark, dirty_readings),
            create_accidents_df(spark, accidents),
            str(tmp_path),
        )
    assert exc_info.value.violations == {"reading_measures": 1, "accident_weekday": 1}
    assert list_parquet_files(tmp_path) == published_files


def test_rerun_overwrites_all_weekday_partitions(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    partition_conditions_by_weekday(
        create_conditions_df(spark, [MONDAY, TUESDAY]), str(tmp_path)
    )
    assert list_partition_dirs(tmp_path / "readings") == {
        "day_of_week=1",
        "day_of_week=2",
    }
    partition_conditions_by_weekday(
        create_conditions_df(spark, [TUESDAY]), str(tmp_path)
    )
    assert list_partition_dirs(tmp_path / "readings") == {"day_of_week=2"}


def test_accidents_with_invalid_timestamps_are_partitioned_separately(spark, tmp_path):
    accidents_df = create_accidents_df(
        spark, [make_accident("1/2/17 7:05"), make_accident("soon")]
    )
    partition_accidents_by_weekday(accidents_df, str(tmp_path))
    valid_df = spark.read.parquet(
        f"{tmp_path}/accidents/time_status=valid/day_of_week=1"
    )
    assert valid_df.first().event_time == at("0017-01-02 07:05")
    invalid_df = spark.read.parquet(f"{tmp_path}/accidents/time_status=invalid")
    assert invalid_df.first().date_text == "soon"


def test_split_orphans_outputs_each_timestamped_accident_exactly_once(spark, tmp_path):
    monday = make_accident("1/2/2017 7:05")
    friday = make_accident("1/6/2017 7:05")
    accidents_df = create_accidents_df(
        spark, [monday, friday, friday, make_accident(None)]
    )
    split = split_orphans(
        create_conditions_df(spark, [MONDAY] * 3), accidents_df, Period(), str(tmp_path)
    )
    assert_same_rows(split.matched, [(*monday, 1)])
    assert_same_rows(split.orphans, [(*friday, 5)] * 2)
    combined_df = split.matched.unionByName(split.orphans)
    assert_same_rows(
        find_unmatched_accidents(combined_df, split.matched), split.orphans
    )


def test_means_from_partial_aggregates_match_full_scan(spark, tiny_dir, tmp_path):
    readings_df = readings_in_year(spark, tiny_dir)
    partials_df = store_monthly_partials(readings_df, str(tmp_path))
    means_df = means_for_months(
        partials_df, [date(2017, month, 1) for month in range(1, 13)]
    )
    assert_same_rows(means_df, weekly_means(spark, tiny_dir))


def test_backfill_adds_missing_periods_and_overwrites_only_requested_period(
    spark, tmp_path
):
    periods = [
        ("monday", at("2017-01-02"), at("2017-01-02 07:00")),
        ("void", at("2017-01-03"), at("2017-01-02")),
        ("tuesday", at("2017-01-03"), None),
    ]

    def run_backfill(readings, requested_periods, **options):
        ranges_df = literal_table(spark, requested_periods, REPORT_RANGES)
        inputs = create_conditions_df(spark, readings), create_accidents_df(spark, [])
        profiles_df = backfill_profiles(
            *inputs, ranges_df, str(tmp_path), periods_per_scan=2, **options
        )
        return sorted(
            (row.range_name, row.avg_road_temp) for row in profiles_df.collect()
        )

    assert run_backfill([MONDAY, TUESDAY], periods[:2]) == [("monday", 40.0)]
    initial_files = list_parquet_files(tmp_path)
    assert run_backfill([MONDAY, TUESDAY], periods) == [
        ("monday", 40.0),
        ("tuesday", 50.0),
    ]
    assert run_backfill([], periods, replace=["tuesday"]) == [("monday", 40.0)]
    assert len(initial_files) == 2 and initial_files < list_parquet_files(tmp_path)


@pytest.mark.parametrize(
    "days",
    [
        [[40.0, 41.0]],
        [[30.0], [50.0, 52.0, 47.0]],
        [[30.0], [31.5, 33.0], [20.0] * 3, [45.0, 44.0], [-99.99]],
        [[40.0] * 900, [40.0] * 800, [40.0] * 700, [10.0]],
    ],
    ids=["one day", "two days", "five days", "one rare resample decides"],
)
def test_bootstrap_standard_error_matches_exhaustive_resampling(spark, days):
    valid_rows = [
        make_reading(at("2017-01-02 07:00") + timedelta(weeks=week), road_temp)
        for week, road_temps in enumerate(days)
        for road_temp in road_temps
    ]
    invalid_rows = [make_reading(None), make_reading("2017-06-05 07:00", air=None)]
    (result,) = bootstrap_road_means(
        create_conditions_df(spark, valid_rows + invalid_rows)
    ).collect()

    resamples = itertools.product(days, repeat=len(days))
    expected_std_error = statistics.pstdev(
        statistics.fmean(sum(sample, [])) for sample in resamples
    )
    assert result.day_count == len(days)
    assert result.avg_road_temp == pytest.approx(statistics.fmean(sum(days, [])))
    assert result.standard_error == pytest.approx(expected_std_error, abs=2e-6)


def test_merged_sketches_estimate_distinct_cases_across_loads(spark, tmp_path):
    def build_sketches(load_name, first_id, date_text):
        reports_df = spark.range(first_id, first_id + 40_000).select(
            F.col("id").cast("string").alias("event_id"),
            F.lit(date_text).alias("date_text"),
        )
        invalid_df = create_accidents_df(
            spark,
            [
                make_accident(date_text, ""),
                make_accident(date_text, None),
                make_accident("soon"),
            ],
        )
        combined_df = invalid_df.unionByName(reports_df, allowMissingColumns=True)
        return store_case_sketches(combined_df, str(tmp_path / load_name))

    sketches_df = build_sketches("a", 0, "1/2/2017 7:05").unionByName(
        build_sketches("b", 10_000, "1/2/2017 8:05")
    )
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    assert sorted(map(tuple, estimate_distinct_cases(sketches_df).collect())) == [
        (-1, -1, 80_000, pytest.approx(50_000, rel=0.03)),
        (1, -1, 80_000, pytest.approx(50_000, rel=0.03)),
        (1, 7, 40_000, pytest.approx(40_000, rel=0.03)),
        (1, 8, 40_000, pytest.approx(40_000, rel=0.03)),
    ]
