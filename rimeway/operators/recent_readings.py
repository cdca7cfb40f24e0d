"""Spatiotemporal join of events to recent readings from nearby sites."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import DAY, HOUR, floor_time, quantize_to_half_minute
from rimeway.operators.lookup import fits_broadcast
from rimeway.operators.proximity import join_nearby
from rimeway.operators.sites import (
    with_valid_site_coordinates,
    filter_readings_with_valid_site,
)
from rimeway.operators.skew import salt_hot_keys, salted_join
from rimeway.sources.workspace import checkpoint

# Must divide a day evenly.
_TIME_BUCKET_WIDTH = 4 * HOUR
_SITE_BUCKET_KEYS = ("_span", "station_location")


def summarize_recent_readings(
    events: DataFrame,
    readings: DataFrame,
    radius_km: float,
    max_age: timedelta,
    at_one_time: Sequence[Column],
    over_time: Sequence[Column],
) -> DataFrame:
    """Aggregate readings per event and site within the radius, over an inclusive ``max_age`` lookback.

    Events must be distinct, with a position and an ``event_time`` on a whole minute. The
    ``at_one_time`` aggregates combine readings per ``station_location`` and ``reading_time``, and
    ``over_time`` merges those results across times under the same column names. Each output row
    has the event, the site, its ``distance_km``, the latest ``reading_time`` and the aggregates.
    A site's readings may be split across rows, even for one timestamp, so aggregates must be
    mergeable.

    Events are first joined to nearby sites active that day, then to readings by site and time
    bucket. The much larger readings table is shuffled once and needs no distance calculations.
    Hot sites are salted across tasks, and readings are pre-aggregated by minute, which bounds the
    join fan-out regardless of how often a site reports.
    """
    lookups = checkpoint(_build_event_lookups(events, readings, radius_km, max_age))
    bucketed = _prefilter_readings(
        readings.withColumn("_span", floor_time("reading_time", _TIME_BUCKET_WIDTH)),
        lookups,
    )
    bucketed, lookups, salt_cols = salt_hot_keys(
        bucketed, lookups, _SITE_BUCKET_KEYS, "_reading_salt"
    )
    join_keys = [*_SITE_BUCKET_KEYS, *salt_cols]

    merge_aggs = [F.max("reading_time").alias("reading_time"), *over_time]
    # Both pre-aggregations, the join and the final aggregation all reuse this partitioning.
    minute_readings = (
        bucketed.repartition(*join_keys)
        .groupBy(*join_keys, "reading_time")
        .agg(*at_one_time)
        .withColumn("_minute", quantize_to_half_minute("reading_time"))
        .groupBy(*join_keys, "_minute")
        .agg(*merge_aggs)
    )
    in_time_window = F.col("reading_time").between(
        F.col("_oldest"), F.col("event_time")
    )
    pairs = salted_join(lookups, minute_readings, join_keys, condition=in_time_window)
    return (
        pairs.groupBy(*join_keys, *events.columns, "distance_km")
        .agg(*merge_aggs)
        .drop("_span", *salt_cols)
    )


def _build_event_lookups(
    events: DataFrame, readings: DataFrame, radius_km: float, max_age: timedelta
) -> DataFrame:
    """Pair each event with every site and time bucket that may contain a matching reading."""
    site_days = readings.select(
        "station_location", floor_time("reading_time", DAY).alias("_day")
    )
    event_buckets = (
        events.withColumn("_oldest", F.col("event_time") - F.lit(max_age))
        .withColumn("_span", floor_time("_oldest", _TIME_BUCKET_WIDTH))
        .withColumn(
            "_span",
            F.explode(F.sequence("_span", "event_time", F.lit(_TIME_BUCKET_WIDTH))),
        )
    )
    with_day = event_buckets.withColumn("_day", floor_time("_span", DAY))
    lookups = join_nearby(
        with_day,
        with_valid_site_coordinates(site_days.distinct()),
        radius_km,
        on=["_day"],
    )
    return lookups.select(*event_buckets.columns, "station_location", "distance_km")


def _prefilter_readings(readings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Filter readings before the shuffle.

    Semi-join on the lookup keys if they fit in a broadcast; otherwise only drop readings without
    a valid site.
    """
    lookup_keys = checkpoint(lookups.select(*_SITE_BUCKET_KEYS).distinct())
    if fits_broadcast(lookup_keys):
        return readings.join(
            F.broadcast(lookup_keys), list(_SITE_BUCKET_KEYS), "left_semi"
        )
    return filter_readings_with_valid_site(readings)
