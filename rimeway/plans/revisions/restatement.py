"""Restate published accident counts after deliveries of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import slot
from rimeway.operators.selection import timed_accidents
from rimeway.operators.skew import salted_join
from rimeway.operators.versions import get_latest_updates
from rimeway.sources.tables import read_table

_COUNT_COLUMNS = ("old_count", "rows_removed", "rows_added")


def restate_accident_counts(accidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old count, rows removed, rows added and new count per weekday and hour.

    The updated table is never materialized; one scan of the original yields both counts.
    """
    latest_updates = get_latest_updates(updates, "event_id")
    updated_ids = latest_updates.select("event_id", F.lit(True).alias("updated"))
    old = (
        salted_join(
            accidents.select("event_id", "date_text"), updated_ids, ["event_id"], "left"
        )
        .groupBy("date_text")
        .agg(F.count("*").alias("old_count"), F.count("updated").alias("rows_removed"))
    )
    upserts = latest_updates.filter(~F.col("withdrawn"))
    added = upserts.groupBy("date_text").agg(F.count("*").alias("rows_added"))
    return (
        timed_accidents(
            old.unionByName(added, allowMissingColumns=True).fillna(0, _COUNT_COLUMNS)
        )
        .groupBy(slot("event_time"))
        .agg(*[F.sum(column).alias(column) for column in _COUNT_COLUMNS])
        .withColumn(
            "new_count",
            F.col("old_count") - F.col("rows_removed") + F.col("rows_added"),
        )
    )


def accident_count_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident counts by weekday and hour before and after applying all deliveries."""
    return restate_accident_counts(
        read_table(spark, data_dir, "accidents"),
        read_table(spark, data_dir, "accident_updates"),
    )
