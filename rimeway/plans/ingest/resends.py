"""Detect resent CSV objects, whose duplicate records are double-counted in downstream metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.lookup import join_lookup
from rimeway.operators.skew import with_group_totals
from rimeway.operators.validation import FEEDS
from rimeway.sources.csv_feeds import filter_record_lines
from rimeway.sources.tables import read_table

_OBJECT = ["feed", "object_key"]


def find_resent_objects(
    lines: DataFrame, min_duplicate_ratio: float = 0.5
) -> DataFrame:
    """Find objects with at least ``min_duplicate_ratio`` of their records attributed to one other object.

    ``lines`` holds raw CSV lines with their ``feed``. Each line is attributed to the largest object
    containing it, with ties broken by the smallest key. This avoids pairwise comparison of objects.
    """
    records = filter_record_lines(lines)
    record_counts = records.groupBy(*_OBJECT).agg(F.count("*").alias("record_count"))
    digest = F.unhex(F.sha2("line_text", 256)).alias("digest")
    hashed_lines = join_lookup(records.select(*_OBJECT, digest), record_counts, _OBJECT)

    original_key = F.min_by(
        "object_key", F.struct(-F.col("record_count"), "object_key")
    )
    distinct_lines = hashed_lines.groupBy(*_OBJECT, "record_count", "digest").count()
    return (
        with_group_totals(
            distinct_lines, ["digest", "feed"], original_key.alias("original_key")
        )
        .filter(F.col("original_key") != F.col("object_key"))
        .groupBy(*_OBJECT, "original_key", "record_count")
        .agg(F.sum("count").alias("repeated_count"))
        .filter(F.col("repeated_count") >= min_duplicate_ratio * F.col("record_count"))
    )


def resent_csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects in both feeds that mostly duplicate another, with the original's key."""
    feed_dfs = [
        read_table(spark, data_dir, feed.lines_table).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in FEEDS
    ]
    return find_resent_objects(reduce(DataFrame.unionByName, feed_dfs))
