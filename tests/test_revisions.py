"""Tests for duplicate, out-of-order and incomplete update batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimeway.plans.revisions.refresh import refresh_profile_versions
from rimeway.plans.revisions.upserts import MergeOnReadTable
from rimeway.schemas import ACCIDENTS, ACCIDENT_UPDATES, CONDITION_UPDATES
from rimeway.sources.tables import literal_table
from tests.builders import (
    make_accident,
    create_accidents_df,
    create_conditions_df,
    make_reading,
)
from tests.comparison import assert_same_rows

INITIAL_ROWS = [
    make_accident("old", event_id) for event_id in ("A", "A", "B", "C", "C", None, "")
]
UPDATES = [
    (9, 1, *make_accident("first", "A"), False),
    (2, 1, *make_accident("gone", "B"), True),
    (3, 1, *make_accident("stray", None), False),
    (4, 1, *make_accident("stray", None), False),
    (5, 2, *make_accident("gone", "A"), True),
    (6, 2, *make_accident("back", "A"), False),
    (7, 2, *make_accident("late", "a"), False),
    (8, 2, *make_accident("stray", ""), True),
]
UNCHANGED_ROWS = [(event_id, "old", None) for event_id in ("C", "C", None, "")]
EXPECTED_AFTER_FIRST_BATCH = [*UNCHANGED_ROWS, ("A", "first", 1)]
EXPECTED_AFTER_SECOND_BATCH = [*UNCHANGED_ROWS, ("A", "back", 2), ("a", "late", 2)]


@pytest.fixture
def table(spark, tmp_path):
    accidents_table = MergeOnReadTable(spark, str(tmp_path), ACCIDENTS, "event_id")
    accidents_table.create(create_accidents_df(spark, INITIAL_ROWS))
    return accidents_table


@pytest.fixture
def updates(spark):
    return literal_table(spark, UPDATES, ACCIDENT_UPDATES)


def read_table_contents(table):
    return table.read().select("event_id", "date_text", "batch_no")


def test_merge_is_idempotent_and_order_independent(table, updates):
    table.merge(updates.filter(F.col("batch_no") == 2))
    table.merge(updates)
    table.merge(updates)
    assert_same_rows(read_table_contents(table), EXPECTED_AFTER_SECOND_BATCH)
    assert_same_rows(table.quarantine().select("update_id"), [(3,), (4,), (8,)])


def test_merging_full_batch_after_partial_batch_applies_all_updates(table, updates):
    table.merge(updates.filter(F.col("update_id").isin(9, 3, 5)))
    table.compact()
    assert_same_rows(read_table_contents(table), [*UNCHANGED_ROWS, ("B", "old", None)])
    table.merge(updates)
    assert_same_rows(read_table_contents(table), EXPECTED_AFTER_SECOND_BATCH)
    assert_same_rows(table.quarantine().select("update_id"), [(3,), (4,), (8,)])


def test_uncommitted_batch_is_ignored_until_retried_after_restart(
    spark, table, updates, tmp_path
):
    table.merge(updates)
    (success_marker,) = tmp_path.glob("deliveries/batch_no=2/*/_SUCCESS")
    success_marker.unlink()
    assert_same_rows(read_table_contents(table), EXPECTED_AFTER_FIRST_BATCH)

    reopened_table = MergeOnReadTable(spark, str(tmp_path), ACCIDENTS, "event_id")
    reopened_table.create(create_accidents_df(spark, []))
    reopened_table.merge(updates)
    assert_same_rows(read_table_contents(reopened_table), EXPECTED_AFTER_SECOND_BATCH)


def test_compaction_preserves_results_with_late_arriving_batch(spark, table, updates):
    tombstone_df = literal_table(
        spark, [(1, 3, *make_accident("gone", "A"), True)], ACCIDENT_UPDATES
    )
    table.merge(updates.filter(F.col("batch_no") == 2).unionByName(tombstone_df))
    table.compact()
    assert all("/base/batch_no=1/" in file for file in table.read().inputFiles())
    assert_same_rows(
        read_table_contents(table),
        [*UNCHANGED_ROWS, ("B", "old", None), ("a", "late", 2)],
    )

    table.merge(updates)
    assert_same_rows(read_table_contents(table), [*UNCHANGED_ROWS, ("a", "late", 2)])
    table.compact()
    assert_same_rows(read_table_contents(table), [*UNCHANGED_ROWS, ("a", "late", 2)])


def test_refresh_adds_one_profile_version_per_batch(spark, tmp_path):
    base_readings = [
        make_reading("2017-01-02 07:00", 1e300, record_id=1),
        make_reading("2017-01-02 07:10", 40.25, record_id=2),
    ]
    corrections = [
        (1, 1, *make_reading("2017-01-02 07:00", 42.25, record_id=1)),
        (2, 3, *make_reading("2017-01-02 08:00", 50.0, record_id=1)),
        (3, 2, *make_reading("2017-01-02 09:00", 50.0, record_id=7)),
    ]

    def refresh(update_rows):
        updates_df = literal_table(spark, update_rows, CONDITION_UPDATES)
        versions_df = refresh_profile_versions(
            create_conditions_df(spark, base_readings), updates_df, str(tmp_path)
        )
        return versions_df.select(
            "batch_no", "hour_of_day", "reading_count", "avg_road_temp"
        )

    assert_same_rows(refresh(corrections[:1]), [(1, 7, 2, 41.25)])
    expected_rows = [(1, 7, 2, 41.25), (3, 7, 1, 40.25), (3, 8, 1, 50.0)]
    assert_same_rows(refresh(corrections[:2]), expected_rows)
    assert_same_rows(refresh(corrections[:2] * 2), expected_rows)
    with pytest.raises(ValueError, match="delivery 2 comes after version 3"):
        refresh(corrections)
    with pytest.raises(ValueError, match="delivery 3 has other rows"):
        refresh(
            [
                *corrections[:2],
                (4, 3, *make_reading("2017-01-02 07:10", 0.0, record_id=2)),
            ]
        )
    assert_same_rows(refresh([]), expected_rows)


def test_refresh_reads_only_affected_buckets(spark, tmp_path):
    base_readings = [
        make_reading("2017-01-02 07:00", 10.0 * n, record_id=n * 10**6)
        for n in range(5)
    ]
    base_readings.append(make_reading("2017-01-02 07:00", 20.0, record_id=None))

    def refresh(readings, batch_no, record_id, road_temp):
        update = (
            batch_no,
            batch_no,
            *make_reading("2017-01-02 07:00", road_temp, record_id=record_id),
        )
        updates_df = literal_table(spark, [update], CONDITION_UPDATES)
        conditions_df = create_conditions_df(spark, readings)
        versions_df = refresh_profile_versions(conditions_df, updates_df, str(tmp_path))
        return versions_df.select("batch_no", "reading_count", "avg_road_temp")

    assert_same_rows(refresh(base_readings, 1, 0, 6.0), [(1, 6, 21.0)])

    # Corrupt all files outside the affected bucket so that reading one would fail the job.
    files = [
        *tmp_path.glob("readings/**/*.parquet"),
        *tmp_path.glob("corrections/**/*.parquet"),
    ]
    unaffected_files = [
        x for x in files if 10**6 not in pq.read_table(x)["record_id"].to_pylist()
    ]
    assert len(unaffected_files) == len(files) - 1 == 6
    for file in unaffected_files:
        file.write_text("not Parquet")
    refresh([], 2, 10**6, 22.0)
    assert_same_rows(
        refresh([], 3, 10**6, 4.0), [(1, 6, 21.0), (2, 6, 23.0), (3, 6, 20.0)]
    )
