"""Tests that archive compaction preserves every reading, even when interrupted."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from rimeway.operators.lookup import BROADCAST_BYTES_CONFIG_KEY
from rimeway.plans.ingest.archive import ReadingArchive, compact_reading_archive
from rimeway.schemas import CONDITIONS
from tests.awkward import generate_edge_case_tables
from tests.builders import at, create_conditions_df, make_reading, write_data_folder
from tests.comparison import assert_same_rows
from tests.shuffles import collect_shuffles


def assert_archive_rows(archive, expected_rows):
    assert_same_rows(archive.read().select(*CONDITIONS.names), expected_rows)


def files_by_month(archive):
    partitions = defaultdict(lambda: defaultdict(list))
    for row in archive.read().collect():
        assert row.month_start == (
            row.date_time and row.date_time.date().replace(day=1)
        )
        partitions[row.month_start][row.file_name].append(row.date_time)
    return partitions


def test_compacts_each_month_into_few_sorted_files(spark, tmp_path):
    rows = generate_edge_case_tables()["conditions"] + [
        make_reading("0017-03-31 23:59:59.999999")
    ]
    rows += [
        make_reading(at("2017-06-01") + timedelta(minutes=7 * n % 1000))
        for n in range(1000)
    ]
    rows += [make_reading("2017-06-01 05:00")] * 900
    archive = ReadingArchive(spark, str(tmp_path))
    archive.land(create_conditions_df(spark, rows), rows_per_file=150)
    archive.compact(rows_per_file=100)

    assert_archive_rows(archive, rows)
    for month, files in files_by_month(archive).items():
        row_counts = [len(timestamps) for timestamps in files.values()]
        assert max(row_counts) <= 100 and len(row_counts) <= 2 * math.ceil(
            sum(row_counts) / 100
        )
        time_ranges = sorted(
            (min(timestamps), max(timestamps)) for timestamps in files.values() if month
        )
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(time_ranges))
    for file in tmp_path.glob("months-*/month_start=2*/*.parquet"):
        timestamps = pq.ParquetFile(file).read()["date_time"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_compaction_is_incremental_and_recovers_from_interruption(spark, tmp_path):
    rows = [
        make_reading("2017-01-31 23:59"),
        make_reading("2017-02-01 00:00"),
        make_reading(None),
    ]
    data_dir = write_data_folder(tmp_path / "in", conditions=rows)
    archive_dir = tmp_path / "archive"
    compact_reading_archive(spark, data_dir, str(archive_dir))
    archive = ReadingArchive(spark, str(archive_dir))
    files_before = files_by_month(archive)
    assert archive.compact() == []

    late_rows = [make_reading("2017-02-01 00:00")]
    archive.land(create_conditions_df(spark, late_rows))
    archive.compact()
    (archive_dir / "commits" / "batch_no=2" / "_SUCCESS").unlink()
    assert_archive_rows(archive, rows + late_rows)
    assert archive.compact() == ["2017-02-01"]
    assert compact_reading_archive(spark, data_dir, str(archive_dir)).count() == 4
    changed_months = [
        month
        for month, files in files_by_month(archive).items()
        if files != files_before[month]
    ]
    assert changed_months == [at("2017-02-01").date()]


def test_compaction_aborts_when_output_is_missing_rows(spark, tmp_path, monkeypatch):
    rows = [make_reading("2017-01-02 07:00")] * 2
    archive = ReadingArchive(spark, str(tmp_path))
    archive.land(create_conditions_df(spark, rows))
    original_write = archive._write_in_order
    monkeypatch.setattr(
        archive, "_write_in_order", lambda df, *args: original_write(df.limit(1), *args)
    )
    with pytest.raises(RuntimeError, match="does not hold the rows"):
        archive.compact()
    assert_archive_rows(archive, rows)


def test_large_table_is_shuffled_once_without_station_strings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rimeway.plans.ingest.archive.ROWS_PER_ARRIVAL", 10)
    station_name = "North" * 30
    rows = [
        make_reading(at("2017-01-02") + timedelta(hours=n), station=station_name)
        for n in range(2000)
    ]
    data_dir = write_data_folder(tmp_path / "in", conditions=rows)
    archive_dir = str(tmp_path / "archive")
    shuffles = collect_shuffles(
        spark, lambda: compact_reading_archive(spark, data_dir, archive_dir)
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 1.1 * len(rows)
    assert sum(shuffle.size for shuffle in shuffles) < len(station_name) * len(rows)
    assert_archive_rows(ReadingArchive(spark, archive_dir), rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 600])
def test_preserves_stations_that_are_not_dictionary_encoded(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONFIG_KEY, broadcast_bytes)
    rows = (
        generate_edge_case_tables()["conditions"]
        + [make_reading("2017-01-02", station="North" * 100)] * 50
    )
    archive = ReadingArchive(spark, str(tmp_path))
    archive.land(create_conditions_df(spark, rows))
    archive.compact()
    assert_archive_rows(archive, rows)
