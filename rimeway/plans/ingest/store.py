"""Jobs that restore archived CSV lines to an object store and inspect its contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.validation import ACCIDENT_FEED, CONDITION_FEED, FEEDS, Feed
from rimeway.sources.csv_feeds import (
    export_objects,
    scan_accidents_csv,
    scan_conditions_csv,
    scan_object_store,
)
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import unique_scratch_path


def restore_feeds_to_store(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> ObjectStore:
    """Create a store in shared scratch space and export each feed as CSV files under its name."""
    store = ObjectStore(unique_scratch_path(spark, "store"), bucket="feeds")
    for feed in feeds:
        lines = read_table(spark, data_dir, feed.lines_table)
        export_objects(lines, store.uri(feed.name), feed.schema)
    return store


def build_object_inventory(
    spark: SparkSession, store: ObjectStore, prefix: str, feed: Feed
) -> DataFrame:
    """Count total and malformed records for each object under the prefix."""
    records = scan_object_store(spark, store, prefix, feed.schema)
    return records.groupBy(F.lit(feed.name).alias("feed"), "object_key").agg(
        F.count("*").alias("record_count"),
        F.count_if("malformed").alias("malformed_count"),
    )


def scanned_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the conditions CSV files into typed columns without rejecting any records."""
    store = restore_feeds_to_store(spark, data_dir, CONDITION_FEED)
    return scan_conditions_csv(spark, store.uri(CONDITION_FEED.name)).drop("line_text")


def scanned_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accident CSV files into typed columns without rejecting any records."""
    store = restore_feeds_to_store(spark, data_dir, ACCIDENT_FEED)
    return scan_accidents_csv(spark, store.uri(ACCIDENT_FEED.name)).drop("line_text")


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed records per stored object for both feeds."""
    store = restore_feeds_to_store(spark, data_dir, *FEEDS)
    inventories = [
        build_object_inventory(spark, store, feed.name, feed) for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, inventories)
