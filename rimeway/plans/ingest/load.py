"""Load the CSV feeds into typed, validated tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import slot
from rimeway.operators.time_keys import normalize_event_time
from rimeway.operators.validation import (
    ACCIDENT_FEED,
    CONDITION_FEED,
    FEEDS,
    Feed,
    add_reject_reason,
)
from rimeway.plans.ingest.store import restore_feeds_to_store
from rimeway.sources.csv_feeds import parse_lines, scan_object_store
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.tables import publish, read_table
from rimeway.sources.workspace import unique_scratch_path


class LoadedFeed(NamedTuple):
    """The accepted and quarantined records of a load."""

    accepted: DataFrame
    quarantine: DataFrame


def route_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate records and add a ``status``; only rejected ones keep a reason and ``line_text``.

    Partitioning the output by status writes the table and its quarantine in one pass and one commit.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    return add_reject_reason(records, feed).withColumns(
        {
            "line_text": F.when(is_rejected, F.col("line_text")),
            "status": F.when(is_rejected, "rejected").otherwise("accepted"),
        }
    )


def split_by_status(routed: DataFrame) -> LoadedFeed:
    """Split the output of ``route_records`` into accepted and rejected records."""
    accepted = routed.filter(F.col("status") == "accepted")
    rejected = routed.filter(F.col("status") == "rejected")
    return LoadedFeed(
        accepted=accepted.drop("status", "reject_reason", "line_text"),
        quarantine=rejected.select("object_key", "line_text", "reject_reason"),
    )


def load_conditions(
    spark: SparkSession, store: ObjectStore, object_name: str, output_dir: str
) -> LoadedFeed:
    """Load readings from the object store into ``output_dir/conditions``, overwriting on rerun."""
    records = scan_object_store(spark, store, object_name, CONDITION_FEED.schema)
    routed = route_records(records, CONDITION_FEED)
    return split_by_status(
        publish(routed, output_dir, "conditions", partition_by=["status"])
    )


def load_accidents(
    spark: SparkSession, store: ObjectStore, object_name: str, output_dir: str
) -> LoadedFeed:
    """Load accidents from the object store into ``output_dir/accidents``, with weekday and hour keys."""
    records = scan_object_store(spark, store, object_name, ACCIDENT_FEED.schema)
    routed = route_records(records, ACCIDENT_FEED)
    with_time_keys = normalize_event_time(routed).select(
        *routed.columns, *slot("event_time")
    )
    return split_by_status(
        publish(with_time_keys, output_dir, "accidents", partition_by=["status"])
    )


def find_rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw CSV lines that fail validation, with their feed name and reject reason."""
    validated = add_reject_reason(parse_lines(lines, feed.schema), feed)
    rejected = validated.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        F.lit(feed.name).alias("feed"), *lines.columns, "reject_reason"
    )


def load_conditions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all conditions CSV objects and return the accepted readings from the output table."""
    output_dir = output_dir or unique_scratch_path(spark, "load")
    store = restore_feeds_to_store(spark, data_dir, CONDITION_FEED)
    return load_conditions(spark, store, CONDITION_FEED.name, output_dir).accepted


def load_accidents_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all accident CSV objects and return the accepted records from the output table."""
    output_dir = output_dir or unique_scratch_path(spark, "load")
    store = restore_feeds_to_store(spark, data_dir, ACCIDENT_FEED)
    return load_accidents(spark, store, ACCIDENT_FEED.name, output_dir).accepted


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both feeds' rejected lines with source location and reason, for the supplier to fix."""
    output_dir = output_dir or unique_scratch_path(spark, "rejected-lines")
    feed_dfs = [
        find_rejected_lines(read_table(spark, data_dir, feed.lines_table), feed)
        for feed in FEEDS
    ]
    rejected = reduce(DataFrame.unionByName, feed_dfs)
    return publish(rejected, output_dir, "quarantine")
