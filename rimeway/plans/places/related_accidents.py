"""Detection of related accidents by spatial and temporal proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.components import with_component
from rimeway.operators.encounters import find_earlier_neighbours
from rimeway.operators.selection import deduplicate_accidents
from rimeway.operators.skew import with_group_totals
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint


def find_secondary_accidents(
    accidents: DataFrame, radius_km: float = 0.5, max_minutes: int = 60
) -> DataFrame:
    """Find events 1 to ``max_minutes`` minutes after a nearby one, with the latest predecessor."""
    events = checkpoint(deduplicate_accidents(accidents))
    latest_predecessor = F.min(F.struct("minutes_after", "other_id"))
    return (
        find_earlier_neighbours(events, radius_km, 1, max_minutes)
        .groupBy("event_id", "event_time")
        .agg(
            F.sum("other_count").alias("forerunner_count"),
            latest_predecessor["other_id"].alias("latest_forerunner"),
            latest_predecessor["minutes_after"].cast("int").alias("minutes_after"),
        )
    )


def group_incidents(
    accidents: DataFrame, radius_km: float = 0.15, max_minutes: int = 15
) -> DataFrame:
    """Assign each event to an incident: a connected component of events close in space and time.

    Events in a neighbour group are all close to each other, so one edge per group yields the same
    components as one edge per member.
    """
    events = checkpoint(deduplicate_accidents(accidents))
    edges = (
        find_earlier_neighbours(events, radius_km, 0, max_minutes)
        .select(F.col("event_id").alias("source"), F.col("other_id").alias("target"))
        .filter(F.col("source") != F.col("target"))
    )
    incidents = with_group_totals(
        with_component(events.select("event_id", "event_time"), "event_id", edges),
        ["component"],
        F.count("*").alias("incident_size"),
        F.min("event_time").alias("incident_start"),
    )
    return incidents.drop("event_time").withColumnRenamed("component", "incident_id")


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible secondary accidents: those within 500 m and one hour after another accident."""
    return find_secondary_accidents(read_table(spark, data_dir, "accidents"))


def accident_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports of the same incident so that incidents can be counted instead of calls."""
    return group_incidents(read_table(spark, data_dir, "accidents"))
