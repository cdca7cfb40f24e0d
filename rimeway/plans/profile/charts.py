"""The weekly profile reshaped for charting and reporting tools."""

from pyspark.sql import DataFrame, SparkSession

from rimeway.operators.series import panel_matrix, series_long, series_points
from rimeway.plans.profile.weekly import build_weekly_profile
from rimeway.sources.paths import join_path
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import unique_scratch_path


def write_chart_series(profile: DataFrame, output_dir: str) -> DataFrame:
    """Write a profile's chart lines to ``output_dir/chart_series`` and return them as read back.

    There are at most 21. They go into one file of JSON lines, by panel and then weekday.
    """
    series = (
        series_points(profile)
        .repartition(1)
        .sortWithinPartitions("panel", "day_of_week")
    )
    output_path = join_path(output_dir, "chart_series")
    series.write.json(output_path, mode="overwrite")
    return profile.sparkSession.read.json(output_path, schema=series.schema)


def weekly_chart_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one series per weekday for each of three stacked panels (air, road, accidents)."""
    output_dir = output_dir or unique_scratch_path(spark, "chart")
    profile = build_weekly_profile(*read_inputs(spark, data_dir))
    return write_chart_series(profile, output_dir)


def profile_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile in long format: one row per metric, weekday and hour."""
    return series_long(build_weekly_profile(*read_inputs(spark, data_dir)))


def profile_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile in wide format: one row per metric and hour, one column per weekday."""
    return panel_matrix(profile_points(spark, data_dir))
