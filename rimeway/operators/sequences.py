"""Time-ordered window operations that spread each station's readings across multiple tasks.

A window partitioned only by station would sort all its readings in a single task. These operators
partition by station and time block, then resolve block boundaries in a second window that
processes only a few rows per block. Their input comes from ``to_points`` or ``mark_points``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import DAY, MINUTE, floor_time
from rimeway.operators.selection import filter_road_readings
from rimeway.operators.shuffles import shuffle_dictionary_encoded
from rimeway.operators.skew import flag_hot_keys, get_sort_partition_count
from rimeway.schemas import ROAD
from rimeway.sources.workspace import checkpoint

# The time block comes first because Spark sorts by a fixed-width prefix much faster than by a string.
_BLOCK_KEYS = ("_block", "station_name")

_SHORT_BLOCK = 5 * MINUTE
_LONG_BLOCK = 84 * DAY


def to_points(readings: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate readings to one point per ``date_time`` and non-null ``station_name``.

    Each point is assigned a time block: one day, or a few minutes if that station-day is a hot key.
    """

    def with_day_block(df: DataFrame) -> DataFrame:
        return df.withColumn("_block", floor_time("date_time", DAY))

    valid = readings.filter(F.col("station_name").isNotNull())
    points = valid.groupBy("date_time", "station_name").agg(agg_expr)
    short_block = F.when(F.col("is_hot"), floor_time("date_time", _SHORT_BLOCK))
    flagged = flag_hot_keys(
        with_day_block(points), _BLOCK_KEYS, source=with_day_block(valid)
    )
    return flagged.withColumn("_block", short_block.otherwise(F.col("_block"))).drop(
        "is_hot"
    )


def mark_points(readings: DataFrame, priority_cols: Sequence[str]) -> DataFrame:
    """Add ``is_point``, true for the first reading per station and time by descending ``priority_cols``.

    ``station_name`` and ``date_time`` must be non-null. Readings are shuffled once, into multi-week
    blocks, so that few fall on a block boundary. Blocks too large for one task are subdivided.
    """
    binned = readings.withColumn("_block", floor_time("date_time", _LONG_BLOCK))
    for width in (DAY, _SHORT_BLOCK):
        block = F.when(F.col("is_hot"), floor_time("date_time", width)).otherwise(
            F.col("_block")
        )
        binned = (
            flag_hot_keys(binned, _BLOCK_KEYS, binned)
            .withColumn("_block", block)
            .drop("is_hot")
        )

    num_partitions = get_sort_partition_count(readings.sparkSession, readings.count())
    shuffled = shuffle_dictionary_encoded(
        binned.withColumn("_block_hash", F.hash(*_BLOCK_KEYS)),
        [name for name, dtype in readings.dtypes if dtype == "string"],
        lambda df: df.repartition(num_partitions, "_block_hash"),
    )
    block_window = Window.partitionBy("_block_hash", *_BLOCK_KEYS)
    prev_time = F.lag("date_time").over(
        block_window.orderBy("date_time", *map(F.desc, priority_cols))
    )
    return shuffled.withColumn("is_point", ~prev_time.eqNullSafe(F.col("date_time")))


def road_points(conditions: DataFrame) -> DataFrame:
    """Return the minimum finite road temperature per station and time, as ``road_temp``."""
    return to_points(filter_road_readings(conditions), F.min(ROAD).alias("road_temp"))


def with_next_point(points: DataFrame, value_col: str) -> DataFrame:
    """Add ``next_time`` and ``next_value`` from the station's next point; null for its last point."""
    partitioned = points.repartition(*_BLOCK_KEYS)
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("date_time")
    lead_cols = {"next_time": "date_time", "next_value": value_col}
    leads = partitioned.withColumns(
        {name: F.lead(src).over(block_window) for name, src in lead_cols.items()}
    )

    # The struct prevents column pruning of the value, so both sides of the join reuse one shuffle.
    first_point = F.struct(
        *[F.min_by(src, "date_time").alias(src) for src in lead_cols.values()]
    )
    next_first_point = F.lead("opener").over(
        Window.partitionBy("station_name").orderBy("_block")
    )
    first_points = partitioned.groupBy(*_BLOCK_KEYS).agg(first_point.alias("opener"))
    next_block_points = first_points.select(
        *_BLOCK_KEYS, next_first_point.alias("_beyond")
    )

    # The points are already sorted by block, so a sort-merge join does not sort them again.
    return leads.join(
        next_block_points.hint("merge"), list(_BLOCK_KEYS), "left"
    ).select(
        *points.drop("_block").columns,
        *[
            F.coalesce(name, f"_beyond.{src}").alias(name)
            for name, src in lead_cols.items()
        ],
    )


def filter_by_window(
    points: DataFrame, value_col: str, radius: int, keep: Column
) -> DataFrame:
    """Add a sliding-window ``surroundings`` column and filter on it with the predicate ``keep``.

    ``surroundings`` is an array of the non-null ``value_col`` from ``radius`` points before through
    ``radius`` points after, regardless of time gaps. Points with an incomplete window are dropped.
    """
    window_values, is_complete, near_boundary = _window_context(value_col, radius)
    windowed = points.withColumns(
        {"surroundings": window_values, "_at_seam": near_boundary}
    )
    is_boundary = F.col("_at_seam")
    return (
        _group_boundary_rows(windowed.filter(is_boundary | keep), is_boundary)
        .withColumn(
            "surroundings",
            F.when(is_complete, F.col("surroundings")).otherwise(window_values),
        )
        .filter(is_complete & keep)
        .drop("_block", "_at_seam")
    )


def label_by_window(
    marked: DataFrame, value: Column, radius: int, label: Column
) -> DataFrame:
    """Add a ``label``, computed from ``surroundings``, to each point in the output of ``mark_points``.

    ``surroundings`` is as in ``filter_by_window``, but null-padded beyond a station's first and last
    point. ``label`` must not evaluate to null, which is reserved for rows that are not points.
    """
    window_values, is_complete, near_boundary = _window_context(
        "_value", radius, ("_block_hash", *_BLOCK_KEYS, "is_point")
    )
    is_point = F.col("is_point")
    is_boundary = F.col("_at_seam")
    output_cols = [*marked.drop("_block_hash", "_block", "is_point").columns, "label"]
    windowed = checkpoint(
        marked.withColumn("_value", value)
        .withColumns(
            {"surroundings": window_values, "_at_seam": is_point & near_boundary}
        )
        .withColumn("label", F.when(is_point & is_complete, label))
        .select(*output_cols, "_at_seam")
    )
    cross_block_values, _, _ = _window_context("_value", radius, ["station_name"])
    boundary_rows = (
        windowed.filter(is_boundary)
        .withColumn("_value", value)
        .withColumn("surroundings", cross_block_values)
        .withColumn("label", F.coalesce("label", label))
    )
    return (
        windowed.filter(~is_boundary)
        .select(*output_cols)
        .union(boundary_rows.select(*output_cols))
    )


def find_runs(
    points: DataFrame,
    label_col: str,
    max_gap: timedelta | None = None,
    minimum_of: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Find each station's maximal runs of consecutive points with the same non-null ``label_col``.

    A gap longer than ``max_gap`` also ends a run. Each row has the label, ``run_start``,
    ``run_end``, ``point_count``, the minimum of each ``minimum_of`` column, and ``next_time``,
    the time of the station's first point after the run. The predicate ``keep`` filters the runs;
    it is applied before the second shuffle to runs that do not touch a block boundary.
    """
    keep = F.lit(True) if keep is None else keep
    single_point_runs = points.select(
        *_BLOCK_KEYS,
        label_col,
        F.col("date_time").alias("run_start"),
        F.col("date_time").alias("run_end"),
        F.lit(1).alias("point_count"),
        F.lit(None).cast("timestamp_ntz").alias("next_time"),
        *minimum_of,
    )
    partial_runs = _merge_adjacent_runs(
        single_point_runs, label_col, max_gap, minimum_of
    )
    is_boundary = (F.col("_run") == 1) | F.col("next_time").isNull()
    regrouped = _group_boundary_rows(
        partial_runs.filter(is_boundary | keep), is_boundary
    )
    return (
        _merge_adjacent_runs(regrouped, label_col, max_gap, minimum_of)
        .filter(keep)
        .drop("_block", "_run")
    )


def _window_context(
    value_col: str, radius: int, partition_cols: Sequence[str] = _BLOCK_KEYS
) -> tuple[Column, Column, Column]:
    """Build expressions for a point's window values, window completeness and block boundary flag."""
    window = Window.partitionBy(*partition_cols).orderBy("date_time")
    values = F.array(
        *[
            F.lead(value_col, offset).over(window)
            for offset in range(-radius, radius + 1)
        ]
    )
    is_complete = (
        F.col("surroundings")[0].isNotNull()
        & F.col("surroundings")[2 * radius].isNotNull()
    )
    # Points within 2 * radius of a boundary have an incomplete window or are needed to complete one.
    out_of_bounds = [
        F.lead(value_col, offset).over(window).isNull()
        for offset in (-2 * radius, 2 * radius)
    ]
    return values, is_complete, out_of_bounds[0] | out_of_bounds[1]


def _group_boundary_rows(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Set ``_block`` to null on boundary rows so they share one window partition per station."""
    return df.withColumn("_block", F.when(~is_boundary, F.col("_block")))


def _merge_adjacent_runs(
    runs: DataFrame,
    label_col: str,
    max_gap: timedelta | None,
    minimum_of: Sequence[str],
) -> DataFrame:
    """Merge adjacent same-label runs within each block. A run with a ``next_time`` is not extended."""
    window = Window.partitionBy(*_BLOCK_KEYS).orderBy("run_start")

    def lag(column: str) -> Column:
        return F.lag(column).over(window)

    continues_run = lag("next_time").isNull() & (lag(label_col) == F.col(label_col))
    if max_gap is not None:
        continues_run &= F.col("run_start") - lag("run_end") <= F.lit(max_gap)
    flagged = runs.withColumns(
        {
            "_starts": ~continues_run.eqNullSafe(True),
            "next_time": F.coalesce("next_time", F.lead("run_start").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("_run", F.count_if("_starts").over(cumulative_window))
    return numbered.groupBy(*_BLOCK_KEYS, "_run", label_col).agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("point_count").alias("point_count"),
        F.max_by("next_time", "run_end").alias("next_time"),
        *[F.min(column).alias(column) for column in minimum_of],
    )
