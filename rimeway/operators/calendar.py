"""Time spine generation: evenly spaced timestamps with no gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import wall_clock
from rimeway.period import Period


def generate_time_steps(
    spark: SparkSession, period: Period, step: timedelta, name: str
) -> DataFrame:
    """Generate column ``name`` with a bounded period's start and every later ``step`` within it."""
    if period.start is None or period.end is None:
        raise ValueError("an open period has no last step")
    steps = spark.range((period.end - period.start) // step + 1, numPartitions=1)
    return steps.select(
        (wall_clock(period.start) + F.col("id") * F.lit(step)).alias(name)
    )
