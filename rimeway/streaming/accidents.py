"""Streaming jobs for accident deduplication and surge detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.functions.geo import CELL_COLUMNS, to_grid_cell
from rimeway.operators.selection import filter_located_accidents, timed_accidents
from rimeway.schemas import ACCIDENTS
from rimeway.sources.paths import join_path
from rimeway.sources.tables import stream_table
from rimeway.sources.workspace import unique_scratch_path
from rimeway.streaming.live_table import LiveTable, keep_latest_by
from rimeway.streaming.runner import start_stream

_SURGE_SCHEMA = (
    "cell_y int, cell_x int, window_start timestamp_ntz, accident_count bigint"
)


def start_distinct_accidents(
    accidents: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the accident stream, appending each report's first occurrence to a table.

    Streaming ``dropDuplicates`` shuffles every copy of a report to one task, whereas an aggregation
    combines them before the shuffle. A report is new if all its occurrences are in one micro-batch.
    """
    spark = accidents.sparkSession
    # In a stream, current_timestamp() is the micro-batch start time and is stable across replays.
    timestamped = accidents.withColumn("seen_at", F.current_timestamp())
    new_accidents = (
        timestamped.groupBy(*ACCIDENTS.names)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    writer = new_accidents.writeStream.outputMode("update").foreachBatch(
        _distinct_accidents_table(spark, output_dir).update
    )
    return start_stream(spark, writer, output_dir, every)


def read_distinct_accidents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the deduplicated accident reports written so far."""
    return _distinct_accidents_table(spark, output_dir).read()


def start_accident_surges(
    accidents: DataFrame,
    output_dir: str,
    cells_per_degree: int = 10,
    min_accidents: int = 4,
    every: str | None = None,
) -> StreamingQuery:
    """Count accidents per grid cell in one-hour windows that slide every 15 minutes.

    A window is written once it reaches ``min_accidents``. Counts only increase, so no row is ever
    retracted.
    """
    spark = accidents.sparkSession
    window = F.window("event_time", "60 minutes", "15 minutes")
    surges = (
        timed_accidents(filter_located_accidents(accidents), full_year=True)
        .select(*to_grid_cell(cells_per_degree), window["start"].alias("window_start"))
        .groupBy(*CELL_COLUMNS, "window_start")
        .agg(F.count("*").alias("accident_count"))
        .filter(F.col("accident_count") >= min_accidents)
    )
    writer = surges.writeStream.outputMode("update").foreachBatch(
        _surges_table(spark, output_dir).update
    )
    return start_stream(spark, writer, output_dir, every)


def read_accident_surges(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the surges detected so far, each with its current accident count."""
    return _surges_table(spark, output_dir).read()


def stream_distinct_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available accidents and return the deduplicated reports."""
    output_dir = output_dir or unique_scratch_path(spark, "live-distinct")
    accidents = stream_table(spark, data_dir, "accidents")
    start_distinct_accidents(accidents, output_dir).awaitTermination()
    return read_distinct_accidents(spark, output_dir)


def stream_accident_surges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available accidents and return surges of four or more per grid cell in an hour."""
    output_dir = output_dir or unique_scratch_path(spark, "live-surges")
    start_accident_surges(
        stream_table(spark, data_dir, "accidents"), output_dir
    ).awaitTermination()
    return read_accident_surges(spark, output_dir)


def _distinct_accidents_table(spark: SparkSession, output_dir: str) -> LiveTable:
    table_path = join_path(output_dir, "distinct_accidents")
    return LiveTable(spark, table_path, ACCIDENTS.toDDL(), merge=lambda df: df)


def _surges_table(spark: SparkSession, output_dir: str) -> LiveTable:
    merge = keep_latest_by([*CELL_COLUMNS, "window_start"])
    return LiveTable(spark, join_path(output_dir, "surges"), _SURGE_SCHEMA, merge)
