"""Spatiotemporal self-join that matches each event to recent nearby events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import to_epoch_minutes
from rimeway.functions.geo import POSITION_COLUMNS
from rimeway.operators.clumps import CLUSTER_KEYS, OTHER_POSITION_COLUMNS, Clumps
from rimeway.operators.proximity import join_nearby
from rimeway.sources.workspace import checkpoint

_EVENT_COLUMNS = ("minute", "event_id", "event_time", *POSITION_COLUMNS)


def find_earlier_neighbours(
    events: DataFrame, radius_km: float, min_minutes: int, max_minutes: int
) -> DataFrame:
    """Find each event's neighbours within the radius, ``min_minutes`` to ``max_minutes`` earlier.

    ``events`` has a unique ``event_id``, an ``event_time`` and a position, and is read more than
    once. To avoid a quadratic number of pairs in dense areas, neighbours are aggregated into groups
    within a small grid cell. Each neighbour is in exactly one group. Returns one row per group:

    - ``event_id``, ``event_time``: the later event;
    - ``other_count``: the size of the group;
    - ``other_id``, ``minutes_after``: the group's latest event (ties within a minute go to the
      smallest id) and the minutes elapsed since it.

    An event has at most one group per cell and minute, regardless of density. If ``min_minutes``
    is 0, its own cell and minute is included unless the event is that group's ``other_id``.
    """
    timed_events = events.withColumn("minute", to_epoch_minutes("event_time")).select(
        *_EVENT_COLUMNS
    )
    other_events = timed_events.select("minute", "event_id", *POSITION_COLUMNS)
    other_events = other_events.toDF(
        "other_minute", "other_id", *OTHER_POSITION_COLUMNS
    )
    clusters = Clumps(other_events, radius_km, on=["other_minute"])

    # Merge a cell's fully contained clusters; keep partially overlapping ones separate by minute.
    groups = checkpoint(
        _find_overlapping_clusters(timed_events, clusters, min_minutes, max_minutes)
        .groupBy(
            *_EVENT_COLUMNS,
            *CLUSTER_KEYS,
            F.when(clusters.is_cut, F.col("other_minute")).alias("cut_minute")
        )
        .agg(
            F.sum("other_count").alias("other_count"),
            F.max_by("other_id", "other_minute").alias("other_id"),
            F.max("other_minute").alias("other_minute"),
        )
    )
    contained_groups = groups.filter(F.col("cut_minute").isNull())
    partial_groups = groups.filter(F.col("cut_minute").isNotNull()).drop("cut_minute")
    resolved_groups = (
        clusters.resolve(partial_groups.withColumnRenamed("other_id", "clump_id"))
        .groupBy(*_EVENT_COLUMNS, "other_minute", "clump_id")
        .agg(
            F.sum("other_count").alias("other_count"),
            F.min("other_id").alias("other_id"),
        )
    )
    output_cols = [
        "event_id",
        "event_time",
        "other_count",
        "other_id",
        _minutes_after(),
    ]
    return contained_groups.select(*output_cols).unionByName(
        resolved_groups.select(*output_cols)
    )


def _find_overlapping_clusters(
    events: DataFrame, clusters: Clumps, min_minutes: int, max_minutes: int
) -> DataFrame:
    """Join each event to the clusters in its time window whose bounds overlap its search circle."""

    def time_bucket(minute: Column) -> Column:
        return F.floor(minute / (2 * max(max_minutes, 1)))

    bucket_bounds = [
        time_bucket(F.col("other_minute") + lag) for lag in (min_minutes, max_minutes)
    ]
    in_time_window = _minutes_after().between(min_minutes, max_minutes)
    pairs = join_nearby(
        events.withColumn("span", time_bucket(F.col("minute"))),
        clusters.outlines().withColumn("span", F.explode(F.sequence(*bucket_bounds))),
        clusters.reach_km,
        on=["span"],
        condition=in_time_window & (F.col("other_id") != F.col("event_id")),
        place_position=OTHER_POSITION_COLUMNS,
    )
    return pairs.filter(clusters.is_touched)


def _minutes_after() -> Column:
    return (F.col("minute") - F.col("other_minute")).alias("minutes_after")
