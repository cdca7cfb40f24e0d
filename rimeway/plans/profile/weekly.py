"""Build the weekly profile from stored readings and accidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS
from rimeway.operators.aggregates import (
    accident_counts,
    mean_temperatures,
    project_measures,
)
from rimeway.operators.alignment import align_profiles, finalize_profile, order_profile
from rimeway.operators.selection import filter_complete_readings
from rimeway.period import YEAR_2017, Period
from rimeway.schemas import AIR, ROAD
from rimeway.sources.paths import join_path
from rimeway.sources.tables import publish, read_inputs
from rimeway.sources.workspace import unique_scratch_path

OUTPUT_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class InputColumns:
    """Names of the four input columns that the profile reads."""

    reading_time: str = "date_time"
    road: str = ROAD
    air: str = AIR
    accident_time: str = "date_text"


def build_weekly_profile(
    conditions: DataFrame,
    accidents: DataFrame,
    period: Period = YEAR_2017,
    columns: InputColumns = InputColumns(),
) -> DataFrame:
    """Compute mean road and air temperatures and the accident count for each weekday and hour.

    The period filters readings only: accidents from any year are counted if their weekday has a
    reading. Readings are weighted equally, rows are not deduplicated, and a side without data is
    null. Each input is scanned once.
    """
    readings = conditions.select(
        F.col(columns.reading_time).alias("date_time"),
        F.col(columns.road).alias(ROAD),
        F.col(columns.air).alias(AIR),
    )
    means = mean_temperatures(
        project_measures(filter_complete_readings(readings, period))
    )
    counts = accident_counts(
        accidents.select(F.col(columns.accident_time).alias("date_text"))
    )
    return finalize_profile(align_profiles(means, counts))


def check_output_format(output_format: str) -> None:
    """Raise ``ValueError`` if ``write_profile`` does not support the format."""
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"output format must be one of {OUTPUT_FORMATS}, not {output_format!r}"
        )


def write_profile(
    profile: DataFrame, output_dir: str, output_format: str = "parquet"
) -> DataFrame:
    """Write a profile to ``output_dir/profile`` as a single sorted file and read it back."""
    check_output_format(output_format)
    ordered = profile.repartition(1).sortWithinPartitions(*TIME_SLOT_COLUMNS)
    if output_format == "parquet":
        return publish(ordered, output_dir, "profile")
    path = join_path(output_dir, "profile")
    ordered.write.csv(path, mode="overwrite", header=True)
    return profile.sparkSession.read.csv(path, schema=profile.schema, header=True)


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 profile with rows numbered from Monday 0:00 to Sunday 23:00."""
    return order_profile(build_weekly_profile(*read_inputs(spark, data_dir)))


def exported_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 2017 profile to CSV and read it back."""
    output_dir = output_dir or unique_scratch_path(spark, "profile-export")
    profile = build_weekly_profile(*read_inputs(spark, data_dir))
    return write_profile(profile, output_dir, "csv")
