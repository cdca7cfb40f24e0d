"""Approximate distinct accident counts by weekday and hour, from mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.operators.selection import timed_accidents
from rimeway.plans.profile.breakdowns import ALL
from rimeway.sources.tables import publish, read_table
from rimeway.sources.workspace import unique_scratch_path

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14


def store_case_sketches(accidents: DataFrame, output_dir: str) -> DataFrame:
    """Write report counts and ID sketches per weekday and hour to ``output_dir/case_sketches``."""
    accidents_with_id = timed_accidents(accidents.filter(F.col("event_id") != ""))
    sketches = accidents_with_id.groupBy(slot("event_time")).agg(
        F.count("*").alias("report_count"),
        F.hll_sketch_agg("event_id", SKETCH_BITS).alias("sketch"),
    )
    return publish(sketches, output_dir, "case_sketches")


def estimate_distinct_cases(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct estimates per weekday and hour, per weekday and overall.

    The sketches may come from multiple loads. Rolled-up keys are set to -1.
    """
    agg_exprs = [
        F.coalesce(F.sum("report_count"), F.lit(0)).alias("report_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_events"),
    ]
    by_weekday = sketches.groupingSets(
        [TIME_SLOT_COLUMNS, ["day_of_week"]], *TIME_SLOT_COLUMNS
    ).agg(*agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    overall = sketches.agg(*agg_exprs)
    return by_weekday.unionByName(overall, allowMissingColumns=True).fillna(
        ALL, TIME_SLOT_COLUMNS
    )


def approx_distinct_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return report counts and estimated distinct cases per weekday and hour, with totals."""
    output_dir = output_dir or unique_scratch_path(spark, "sketches")
    accidents = read_table(spark, data_dir, "accidents")
    return estimate_distinct_cases(store_case_sketches(accidents, output_dir))
