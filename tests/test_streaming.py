"""Tests that streaming results are correct regardless of arrival order, batching and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rimeway.plain_sql import plain_sql
from rimeway.plans.ingest.load import load_conditions_csv
from rimeway.schemas import CONDITIONS
from rimeway.sources.csv_feeds import export_objects, stream_object_store
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.tables import literal_table, read_table, stream_table
from rimeway.streaming import (
    accidents,
    csv_load,
    freeze_alerts,
    near_ice,
    profile,
    stations,
)
from rimeway.streaming.live_table import LiveTable
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    SITE,
    make_accident,
    append_parquet_file,
    at,
    make_reading,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, assert_same_rows

INPUT_TABLES = ("conditions", "accidents")

# Maps each entry point to its input tables, start function and output reader.
STREAMS = {
    profile.stream_weekly_profile: (
        INPUT_TABLES,
        profile.start_profile,
        profile.read_profile,
    ),
    stations.stream_station_hourly: (
        ["conditions"],
        stations.start_station_hourly,
        stations.read_station_hourly,
    ),
    stations.stream_station_status: (
        ["conditions"],
        stations.start_station_status,
        stations.read_station_status,
    ),
    accidents.stream_distinct_accidents: (
        ["accidents"],
        accidents.start_distinct_accidents,
        accidents.read_distinct_accidents,
    ),
    accidents.stream_accident_surges: (
        ["accidents"],
        accidents.start_accident_surges,
        accidents.read_accident_surges,
    ),
    freeze_alerts.stream_freeze_alerts: (
        ["conditions"],
        freeze_alerts.start_freeze_alerts,
        freeze_alerts.read_freeze_alerts,
    ),
    near_ice.stream_accidents_near_ice: (
        INPUT_TABLES,
        near_ice.start_accidents_near_ice,
        near_ice.read_accidents_near_ice,
    ),
}


def delete_last_commit(output_dir):
    """Simulate a crash after the output is written but before Spark commits the batch."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_batch_no = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_no)).unlink()
    (commits_dir / f".{last_batch_no}.crc").unlink(missing_ok=True)


def test_csv_objects_are_loaded_exactly_once_after_crash(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", **generate_edge_case_tables())
    lines_df = read_table(spark, data_dir, "condition_lines")
    store = ObjectStore(str(tmp_path), "bucket")
    output_dir = str(tmp_path / "out")

    def export_and_load(name, predicate):
        export_objects(
            lines_df.filter(predicate), store.uri(f"feed/{name}"), CONDITIONS
        )
        records_df = stream_object_store(
            spark, store, "feed", CONDITIONS, files_per_batch=4
        )
        csv_load.start_csv_load(records_df, output_dir).awaitTermination()

    export_and_load("early", F.col("line_no") < 30)
    delete_last_commit(output_dir)
    export_and_load("late", F.col("line_no") >= 30)

    ledger_df = csv_load.read_ledger(spark, output_dir)
    load_result = csv_load.read_loaded(spark, output_dir)
    assert_matches_sql(ledger_df, plain_sql(csv_load.stream_csv_load), data_dir)
    assert_matches_sql(load_result.accepted, plain_sql(load_conditions_csv), data_dir)
    assert load_result.quarantine.count() == sum(
        row.rejected_lines for row in ledger_df.collect()
    )


def test_late_reading_merges_two_alerts_in_running_stream(spark, tmp_path):
    initial_readings = [
        make_reading("2017-01-02 01:00", 30.0),
        make_reading("2017-01-02 04:00", 31.0),
    ]
    data_dir = write_data_folder(tmp_path / "data", conditions=initial_readings)
    output_dir = f"{tmp_path}/out"
    conditions_df = stream_table(spark, data_dir, "conditions")
    query = freeze_alerts.start_freeze_alerts(
        conditions_df, output_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert freeze_alerts.read_freeze_alerts(spark, output_dir).count() == 2
        append_parquet_file(
            data_dir, "conditions", [make_reading("2017-01-02 02:30", 28.0)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        freeze_alerts.read_freeze_alerts(spark, output_dir),
        [("North", at("2017-01-02 01:00"), at("2017-01-02 04:00"), 3, 28.0)],
    )


def corrupt_other_partitions(table_path, keep_partitions):
    """Corrupt files outside `keep_partitions` so reads fail, and return their original contents."""
    target_files = [
        file
        for file in Path(table_path).rglob("*.parquet")
        if file.parent.name not in keep_partitions
    ]
    original_contents = {file: file.read_bytes() for file in target_files}
    for file in target_files:
        file.write_text("not Parquet")
    return original_contents


def to_epoch_day(date_text):
    return (at(date_text) - at("1970-01-01")).days


def test_freeze_alerts_read_only_affected_week_partitions(spark, tmp_path):
    night_readings = [
        make_reading(at("2017-01-01") + timedelta(days=3 * n), 30.0) for n in range(40)
    ]
    freezing_timestamps = [
        at("2017-02-01") + timedelta(hours=n) for n in range(24 * 20 + 1)
    ]
    initial_readings = night_readings + [
        make_reading(ts, 25.0, station="Peak") for ts in freezing_timestamps
    ]
    data_dir = write_data_folder(tmp_path / "in", conditions=initial_readings)
    output_dir = f"{tmp_path}/out"

    def process_available_data():
        conditions_df = stream_table(spark, data_dir, "conditions")
        freeze_alerts.start_freeze_alerts(conditions_df, output_dir).awaitTermination()

    process_available_data()
    original_contents = corrupt_other_partitions(
        f"{output_dir}/alerts", {f"week={to_epoch_day('2017-02-21') // 7}"}
    )
    assert len(original_contents) > 15
    late_readings = [
        make_reading("2000-01-01 00:05", 20.0),
        make_reading("2017-02-21 01:00", 21.0, station="Peak"),
    ]
    append_parquet_file(data_dir, "conditions", late_readings)
    process_available_data()

    for file, content in original_contents.items():
        file.write_bytes(content)
    alerts_df = freeze_alerts.read_freeze_alerts(spark, output_dir)
    assert_matches_sql(
        alerts_df, plain_sql(freeze_alerts.stream_freeze_alerts), data_dir
    )
    assert (
        "Peak",
        at("2017-02-01"),
        at("2017-02-21 01:00"),
        482,
        21.0,
    ) in alerts_df.collect()


def test_near_ice_join_reads_only_affected_day_partitions(spark, tmp_path):
    freezing_readings = [
        make_reading(at("2017-01-01 23:30") + timedelta(days=n), 30.0 - n)
        for n in range(30)
    ]
    data_dir = write_data_folder(tmp_path / "in", conditions=freezing_readings)
    output_dir = f"{tmp_path}/out"
    near_ice.stream_accidents_near_ice(spark, data_dir, output_dir)

    affected_partitions = {
        f"day={to_epoch_day(day)}" for day in ("2017-01-10", "2017-01-11")
    }
    assert (
        len(corrupt_other_partitions(f"{output_dir}/history", affected_partitions))
        == 28
    )
    append_parquet_file(
        data_dir,
        "accidents",
        [make_accident("1/11/2017 0:30"), make_accident("1/1/2000 0:10", "Old")],
    )
    append_parquet_file(data_dir, "conditions", [make_reading("2000-01-01 00:05", 5.0)])
    assert_same_rows(
        near_ice.stream_accidents_near_ice(spark, data_dir, output_dir),
        [
            ("E", at("2017-01-11 00:30"), SITE, 21.0),
            ("Old", at("2000-01-01 00:10"), SITE, 5.0),
        ],
    )


def test_live_table_compacts_old_batches_without_loss_or_duplication(spark, tmp_path):
    schema = "key int, total bigint"

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    table = LiveTable(spark, str(tmp_path), schema, sum_by_key, fan_in=2)
    assert table.read().isEmpty()
    for batch_no in [0, 1, 2, 3, 3, 4, 5]:
        table.update(literal_table(spark, [(1, 10**batch_no)], schema), batch_no)

    assert_same_rows(table.read(), [(1, 111_111)])
    assert_same_rows(table.read(before=3), [(1, 111)])
    scanned_partitions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_partitions == {"batch_no=3", "batch_no=5"}
