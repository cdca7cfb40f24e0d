"""Detect readings with a missing timestamp or a reset station clock."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.lookup import join_lookup
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

# A clock reset moves timestamps back by many years. Smaller lags come from reused record ids.
RESET_LAG = timedelta(days=5 * 365)


def find_reset_clocks(
    conditions: DataFrame, ids_per_block: int = 100, reset_lag: timedelta = RESET_LAG
) -> DataFrame:
    """Return readings whose timestamp is null or lags far behind those of nearby record ids.

    The collector assigns ids in arrival order, so a block of consecutive ids approximates when its
    readings were taken. ``estimated_time`` is the block's median timestamp, counting each id once.
    """
    block = F.floor(F.col("record_id") / ids_per_block).alias("id_block")
    with_id = conditions.filter(F.col("record_id").isNotNull())
    lag = F.col("estimated_time") - F.col("date_time")
    has_invalid_time = F.col("date_time").isNull() | (lag > F.lit(reset_lag))

    # A block is affected only if its earliest timestamp (nulls first) is invalid.
    earliest = F.when(F.every(F.isnotnull("date_time")), F.min("date_time")).alias(
        "date_time"
    )
    times = F.sort_array(F.collect_list("vote"))
    affected_blocks = checkpoint(
        with_id.groupBy("record_id")
        .agg(F.max("date_time").alias("vote"), earliest)
        .groupBy(block)
        .agg(
            F.get(times, F.shiftright(F.size(times), 1)).alias("estimated_time"),
            earliest,
        )
        .filter(F.col("estimated_time").isNotNull() & has_invalid_time)
        .drop("date_time")
    )
    # Prefilter: rows that don't lag far behind even the latest estimate can skip the block lookup.
    latest_estimate = affected_blocks.agg(
        F.max("estimated_time").alias("estimated_time")
    )
    candidates = with_id.join(
        F.broadcast(latest_estimate), has_invalid_time, "left_semi"
    )
    with_estimate = join_lookup(
        candidates.select("*", block), affected_blocks, ["id_block"]
    )
    return with_estimate.filter(has_invalid_time).drop("id_block")


def reset_clock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with a missing or reset timestamp, along with their estimated actual time."""
    return find_reset_clocks(read_table(spark, data_dir, "conditions"))
