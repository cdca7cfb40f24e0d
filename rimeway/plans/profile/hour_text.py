"""Accident counts using the legacy chart rules, for reconciliation with current figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.parsing import hour_text, lenient_day_of_week
from rimeway.operators.aggregates import count_accidents_by_date_text
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.sources.tables import read_table


def count_by_hour_text(accidents: DataFrame) -> DataFrame:
    """Count accidents by weekday and raw hour string, accepting dates such as 30 February."""
    date_text_counts = count_accidents_by_date_text(accidents)
    return (
        with_column_no_pushdown(
            date_text_counts, "day_of_week", lenient_day_of_week("date_text")
        )
        .filter(F.col("day_of_week").isNotNull())
        .withColumn("hour_text", hour_text("date_text"))
        .groupBy(
            "day_of_week",
            "hour_text",
            F.col("hour_text").cast("int").alias("hour_of_day"),
        )
        .agg(F.sum("accident_count").alias("accident_count"))
    )


def accident_counts_by_hour_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents across all years by weekday and hour string; '7' and '07' are distinct."""
    return count_by_hour_text(read_table(spark, data_dir, "accidents"))
