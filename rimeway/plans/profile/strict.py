"""Strict mode: publish the profile only if every input row passes the data quality rules.

The rules are:

- ``reading_time``: every reading has a timestamp;
- ``reading_measures``: every reading in the period has two finite temperatures;
- ``accident_time``: every accident has a valid timestamp;
- ``accident_weekday``: every such accident falls on a weekday that has a valid reading.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.functions.measures import is_finite
from rimeway.operators.aggregates import count_accidents_by_date_text
from rimeway.operators.alignment import MEASURE_COLUMNS, finalize_profile
from rimeway.operators.time_keys import normalize_event_time
from rimeway.period import YEAR_2017, Period
from rimeway.plans.profile.weekly import write_profile
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint, unique_scratch_path


class BrokenRulesError(ValueError):
    """Raised when inputs fail validation. ``violations`` maps each failed rule to its row count."""

    def __init__(self, violations: dict[str, int]) -> None:
        self.violations = violations
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(violations.items())
        )
        super().__init__(f"profile not published; broken rules: {summary}")


def validate_and_write_profile(
    conditions: DataFrame,
    accidents: DataFrame,
    output_dir: str,
    period: Period = YEAR_2017,
) -> DataFrame:
    """Return a validation report, and write the profile only if all four rules pass.

    The report and the profile share a single scan of each input.
    """
    slot_stats = checkpoint(_aggregate_by_slot(conditions, accidents, period))
    report = _build_validation_report(slot_stats)
    if report.first()["publishable"]:
        write_profile(
            finalize_profile(slot_stats.select(*TIME_SLOT_COLUMNS, *MEASURE_COLUMNS)),
            output_dir,
        )
    return report


def publish_or_raise(
    conditions: DataFrame,
    accidents: DataFrame,
    output_dir: str,
    period: Period = YEAR_2017,
) -> None:
    """Write the profile, or raise ``BrokenRulesError`` and leave existing output unchanged."""
    report = validate_and_write_profile(conditions, accidents, output_dir, period)
    violations = dict(
        report.filter(F.col("violations") > 0)
        .select("rule_name", "violations")
        .collect()
    )
    if violations:
        raise BrokenRulesError(violations)


def strict_profile_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 2017 profile if the inputs pass, and return the per-rule validation report."""
    output_dir = output_dir or unique_scratch_path(spark, "strict-profile")
    return validate_and_write_profile(*read_inputs(spark, data_dir), output_dir)


def _aggregate_by_slot(
    conditions: DataFrame, accidents: DataFrame, period: Period
) -> DataFrame:
    """Aggregate both inputs by time slot, grouping excluded rows under a null slot."""
    in_period = period.contains("date_time")
    is_valid = in_period & is_finite(ROAD) & is_finite(AIR)
    reading_stats = conditions.groupBy(slot(F.when(is_valid, F.col("date_time")))).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("date_time").isNull()).alias("timeless"),
        F.count_if(in_period).alias("in_period"),
        F.avg(F.when(is_valid, F.col(ROAD))).alias("avg_road_temp"),
        F.avg(F.when(is_valid, F.col(AIR))).alias("avg_air_temp"),
    )
    accident_stats = (
        normalize_event_time(count_accidents_by_date_text(accidents))
        .groupBy(slot("event_time"))
        .agg(F.sum("accident_count").alias("accident_count"))
    )
    has_readings = F.count("avg_road_temp").over(Window.partitionBy("day_of_week")) > 0
    return reading_stats.join(
        accident_stats, list(TIME_SLOT_COLUMNS), "full"
    ).withColumn("measured", has_readings)


def _build_validation_report(slot_stats: DataFrame) -> DataFrame:
    def sum_counts(column: str, condition: Column | None = None) -> Column:
        counts = (
            F.col(column) if condition is None else F.when(condition, F.col(column))
        )
        return F.coalesce(F.sum(counts), F.lit(0))

    has_slot = F.col("day_of_week").isNotNull()
    counts_by_rule = {
        "reading_time": (sum_counts("readings"), sum_counts("timeless")),
        "reading_measures": (
            sum_counts("in_period"),
            sum_counts("in_period", ~has_slot),
        ),
        "accident_time": (
            sum_counts("accident_count"),
            sum_counts("accident_count", ~has_slot),
        ),
        "accident_weekday": (
            sum_counts("accident_count", has_slot),
            sum_counts("accident_count", has_slot & ~F.col("measured")),
        ),
    }
    rules = [
        F.struct(
            F.lit(name).alias("rule_name"),
            rows_checked.alias("rows_checked"),
            violations.alias("violations"),
        )
        for name, (rows_checked, violations) in counts_by_rule.items()
    ]
    publishable = F.forall("rules", lambda rule: rule["violations"] == 0).alias(
        "publishable"
    )
    return slot_stats.agg(F.array(*rules).alias("rules")).select(
        F.inline("rules"), publishable
    )
