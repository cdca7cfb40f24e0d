"""Batch backfill of weekly profiles for multiple periods.

Periods overlap, so joining them directly to the input would duplicate rows. Instead, their
boundaries split the timeline into disjoint segments. A single scan aggregates each segment, and
the segment totals are rolled up per period.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot, wall_clock
from rimeway.operators.aggregates import (
    accident_counts,
    pooled_means,
    temperature_partials,
)
from rimeway.operators.alignment import finalize_profile
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import Period
from rimeway.sources.paths import join_path, list_names
from rimeway.sources.tables import literal_table, read_inputs, read_table
from rimeway.sources.workspace import unique_scratch_path

# Batch size per scan, which bounds the size of the broadcast period-to-segment mapping.
PERIODS_PER_SCAN = 200

_PROFILE_SCHEMA = (
    "range_name string, day_of_week int, day_name string, hour_of_day int, "
    "avg_road_temp double, avg_air_temp double, accident_count bigint"
)


def backfill_profiles(
    conditions: DataFrame,
    accidents: DataFrame,
    ranges: DataFrame,
    output_dir: str,
    replace: Collection[str] = (),
    periods_per_scan: int = PERIODS_PER_SCAN,
) -> DataFrame:
    """Write one profile partition to ``output_dir/profiles`` for each period in ``ranges``.

    Accidents and readings are both filtered to the period. A period is skipped if a partition with
    the same name and bounds exists, unless it is listed in ``replace``, so an interrupted backfill
    can be resumed by rerunning it. Returns the stored profiles for all requested periods.
    """
    spark = conditions.sparkSession
    table_path = join_path(output_dir, "profiles")
    existing_partitions = set(list_names(spark, table_path))
    partition_paths = []
    range_rows = ranges.select(
        "range_name", "range_start", "range_end"
    ).toLocalIterator()
    for batch in batched(range_rows, periods_per_scan):
        pending = {}
        for name, start, end in batch:
            period = Period(start, end)
            partition = f"period={_folder_key(name, period)}"
            partition_paths.append(join_path(table_path, partition))
            if name in replace or partition not in existing_partitions:
                pending[name] = period
        if pending:
            _write_periods(
                build_period_profiles(conditions, accidents, pending),
                pending,
                table_path,
            )

    if not partition_paths:
        return literal_table(spark, [], _PROFILE_SCHEMA)
    stored_profiles = spark.read.schema(_PROFILE_SCHEMA).parquet(*partition_paths)
    return stored_profiles.filter(F.col("day_of_week").isNotNull())


def build_period_profiles(
    conditions: DataFrame, accidents: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Build one profile per period, keyed by ``range_name``, in a single scan of each input."""
    boundaries = sorted(
        {
            bound
            for period in periods.values()
            for bound in _half_open_bounds(period)
            if bound
        }
    )
    period_segments = literal_table(
        conditions.sparkSession,
        [
            (name, segment)
            for name, period in periods.items()
            for segment in _covered_segments(period, boundaries)
        ],
        "range_name string, segment int",
    )

    def group_keys(time_col: str) -> list[Column]:
        return [
            _segment_index(F.col(time_col), boundaries).alias("segment"),
            *slot(time_col),
        ]

    scan_period = _bounding_period(periods.values())
    partials = temperature_partials(
        filter_complete_readings(conditions, scan_period), group_keys("date_time")
    )
    counts = accident_counts(accidents, group_keys, scan_period)
    aggregated = (
        partials.unionByName(counts, allowMissingColumns=True)
        .join(F.broadcast(period_segments), "segment")
        .groupBy("range_name", *TIME_SLOT_COLUMNS)
        .agg(*pooled_means(), F.sum("accident_count").alias("accident_count"))
    )
    return finalize_profile(aggregated, "range_name")


def profile_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the weekly profile for every period in ``report_ranges``."""
    output_dir = output_dir or unique_scratch_path(spark, "backfill")
    ranges = read_table(spark, data_dir, "report_ranges")
    return backfill_profiles(*read_inputs(spark, data_dir), ranges, output_dir)


def _write_periods(
    profiles: DataFrame, periods: Mapping[str, Period], table_path: str
) -> None:
    """Overwrite each period's partition with a single file, so it is either complete or absent.

    A period without data gets one row of nulls as a completion marker.
    """
    partition_keys = [
        (name, _folder_key(name, period)) for name, period in periods.items()
    ]
    (
        literal_table(
            profiles.sparkSession, partition_keys, "range_name string, period string"
        )
        .join(profiles, "range_name", "left")
        .repartition(len(periods), "period")
        .sortWithinPartitions("period", *TIME_SLOT_COLUMNS)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(table_path, mode="overwrite", partitionBy="period")
    )


def _folder_key(name: str, period: Period) -> str:
    """Build a filesystem-safe partition value that changes with the period's name and bounds."""
    digest = hashlib.sha256(f"{period.start}|{period.end}|{name}".encode()).hexdigest()
    return f"{re.sub(r'[^A-Za-z0-9]', '_', name)[:60]}-{digest[:16]}"


def _half_open_bounds(period: Period) -> tuple[datetime | None, datetime | None]:
    """Return the period's inclusive start and exclusive end."""
    is_open_ended = period.end in (None, datetime.max)
    return period.start, (
        None if is_open_ended else period.end + timedelta(microseconds=1)
    )


def _bounding_period(periods: Collection[Period]) -> Period:
    starts = [period.start for period in periods]
    ends = [period.end for period in periods]
    return Period(
        None if None in starts else min(starts), None if None in ends else max(ends)
    )


def _covered_segments(period: Period, boundaries: Sequence[datetime]) -> range:
    """Return the period's segment indices, or an empty range if it ends before it starts."""
    start, stop = _half_open_bounds(period)
    first = 0 if start is None else bisect_right(boundaries, start)
    last = len(boundaries) if stop is None else bisect_left(boundaries, stop)
    return range(first, last + 1)


def _segment_index(
    timestamp: Column, boundaries: Sequence[datetime], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the boundaries at or before ``timestamp``."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    left = _segment_index(timestamp, boundaries[:middle], offset)
    right = _segment_index(timestamp, boundaries[middle + 1 :], offset + middle + 1)
    return F.when(timestamp < wall_clock(boundaries[middle]), left).otherwise(right)
