"""End-to-end job that builds and publishes the weekly profile from two CSV feeds in an object store."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, day_of_week, slot
from rimeway.operators.aggregates import merge_partials, partial_sums
from rimeway.operators.alignment import (
    align_profiles,
    finalize_profile,
    flag_weekday_matches,
)
from rimeway.operators.time_keys import normalize_event_time
from rimeway.operators.validation import (
    ACCIDENT_FEED,
    CONDITION_FEED,
    FEEDS,
    ORPHAN_WEEKDAY,
    Feed,
    add_reject_reason,
)
from rimeway.period import YEAR_2017, Period
from rimeway.plans.ingest.store import restore_feeds_to_store
from rimeway.plans.profile.charts import write_chart_series
from rimeway.plans.profile.strict import BrokenRulesError
from rimeway.plans.profile.weekly import check_output_format, write_profile
from rimeway.sources.csv_feeds import scan_object_store
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.tables import publish
from rimeway.sources.workspace import checkpoint, unique_scratch_path

_BAD_LINE = ("feed", "object_key", "line_text", "reject_reason")


@dataclass(frozen=True)
class ProfileJob:
    """Configuration for one run. An object name may also be a prefix or a pattern."""

    store: ObjectStore
    conditions_object: str
    accidents_object: str
    output_dir: str
    period: Period = YEAR_2017
    output_format: str = "parquet"
    strict: bool = False

    def __post_init__(self) -> None:
        check_output_format(self.output_format)


def run_profile_job(spark: SparkSession, job: ProfileJob) -> DataFrame:
    """Read and validate both feeds, publish the profile, and return the published table.

    Writes ``profile``, ``chart_series`` and ``quarantine`` to the output directory, overwriting on
    rerun. The quarantine holds invalid lines and accidents on weekdays without readings,
    deduplicated with a count in ``copies``. In strict mode, a non-empty quarantine raises
    ``BrokenRulesError`` before the profile is written. Each feed is read from the store once.
    """

    def read_and_validate(object_name: str, feed: Feed) -> DataFrame:
        records = scan_object_store(spark, job.store, object_name, feed.schema)
        return add_reject_reason(records, feed).withColumn("feed", F.lit(feed.name))

    conditions = read_and_validate(job.conditions_object, CONDITION_FEED)
    time_in_period = F.when(job.period.contains("date_time"), F.col("date_time"))
    reading_sums, rejected_readings = _aggregate_feed(
        conditions, time_in_period, *partial_sums()
    )

    accidents = _reject_orphans(
        read_and_validate(job.accidents_object, ACCIDENT_FEED), reading_sums
    )
    accident_counts, rejected_accidents = _aggregate_feed(
        accidents, F.col("event_time")
    )

    quarantine = publish(
        rejected_readings.unionByName(rejected_accidents), job.output_dir, "quarantine"
    )
    if job.strict and not quarantine.isEmpty():
        raise BrokenRulesError(
            dict(quarantine.groupBy("reject_reason").sum("copies").collect())
        )

    accident_counts = accident_counts.select(
        *TIME_SLOT_COLUMNS, F.col("copies").alias("accident_count")
    )
    profile = finalize_profile(
        align_profiles(merge_partials(reading_sums), accident_counts)
    )
    published = write_profile(profile, job.output_dir, job.output_format)
    write_chart_series(published, job.output_dir)
    return published


def weekly_profile_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 2017 weekly profile from the archived CSV objects."""
    output_dir = output_dir or unique_scratch_path(spark, "profile-job")
    job = ProfileJob(
        store=restore_feeds_to_store(spark, data_dir, *FEEDS),
        conditions_object=CONDITION_FEED.name,
        accidents_object=ACCIDENT_FEED.name,
        output_dir=output_dir,
    )
    return run_profile_job(spark, job)


def _aggregate_feed(
    validated: DataFrame, time: Column, *agg_exprs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return totals per time slot for valid rows and counts per distinct rejected line, in one pass."""
    is_rejected = F.col("reject_reason").isNotNull()
    grouped = validated.groupBy(
        *slot(F.when(~is_rejected, time)),
        "feed",
        F.when(is_rejected, F.col("object_key")).alias("object_key"),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        "reject_reason",
    )
    aggregated = checkpoint(grouped.agg(F.count("*").alias("copies"), *agg_exprs))
    slot_totals = aggregated.filter(F.col("day_of_week").isNotNull()).drop(*_BAD_LINE)
    return slot_totals, aggregated.filter(is_rejected).select(*_BAD_LINE, "copies")


def _reject_orphans(accidents: DataFrame, reading_slots: DataFrame) -> DataFrame:
    with_weekday = normalize_event_time(accidents).select(
        "*", day_of_week("event_time")
    )
    reason = F.coalesce("reject_reason", F.when(~F.col("matched"), ORPHAN_WEEKDAY))
    return flag_weekday_matches(with_weekday, reading_slots).withColumn(
        "reject_reason", reason
    )
