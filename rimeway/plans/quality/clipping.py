"""Hourly mean temperatures made robust to sensor faults by iterative sigma clipping.

Each iteration permanently drops all values too many standard deviations from the mean of the
remaining values, until an iteration drops nothing. Normal-sized hours are clipped in memory within
one task. Large hours stay distributed and need one aggregation per iteration.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import hour_start
from rimeway.functions.measures import weighted_mean, weighted_stddev
from rimeway.operators.aggregates import stack_measures
from rimeway.operators.lookup import join_lookup
from rimeway.operators.selection import filter_complete_readings
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import checkpoint

# Hours with more readings than this are never collected into a single task.
LARGE_GROUP_THRESHOLD = 100_000

_GROUP_KEYS = ["measure", "hour_start"]
_CLIP_RESULT_SCHEMA = (
    "kept_count bigint, dropped_count bigint, clipped_mean double, rounds int"
)


def clip_hourly_means(
    conditions: DataFrame,
    n_sigma: float = 3.0,
    crowded_readings: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the sigma-clipped mean and the kept and dropped counts per measure and calendar hour.

    ``rounds`` is the number of iterations that dropped at least one value.
    """
    if n_sigma < 1:
        raise ValueError(
            "clipping at less than one standard deviation can drop every value"
        )
    readings = filter_complete_readings(conditions).select(
        hour_start("date_time"), ROAD, AIR
    )
    sizes = readings.groupBy("hour_start").count()
    large_hours = checkpoint(
        sizes.where(F.col("count") > crowded_readings).select("hour_start")
    )
    if large_hours.isEmpty():
        return _clip_in_memory(readings, n_sigma)

    regular_rows = join_lookup(readings, large_hours, ["hour_start"], "left_anti")
    hot_rows = join_lookup(readings, large_hours, ["hour_start"], "left_semi")
    return _clip_in_memory(regular_rows, n_sigma).unionByName(
        _clip_distributed(hot_rows, n_sigma)
    )


def clipped_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean road and air temperature per calendar hour, excluding outliers."""
    return clip_hourly_means(read_table(spark, data_dir, "conditions"))


def _clip_in_memory(readings: DataFrame, n_sigma: float) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple[int, int, float, int]:
        inliers, iterations = values, 0
        while inliers.min() < inliers.max():
            is_outlier = np.abs(inliers - inliers.mean()) > n_sigma * inliers.std(
                ddof=1
            )
            if not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return len(inliers), len(values) - len(inliers), inliers.mean(), iterations

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_udf(hourly_values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, hourly_values))

    value_lists = [F.collect_list(measure).alias(measure) for measure in (ROAD, AIR)]
    hourly_values = stack_measures(
        readings.groupBy("hour_start").agg(*value_lists), "hour_start"
    )
    return hourly_values.withColumn("outcome", clip_udf("value")).select(
        *_GROUP_KEYS, "outcome.*"
    )


def _clip_distributed(readings: DataFrame, n_sigma: float) -> DataFrame:
    """Build a value histogram once, then narrow each group's bounds until it converges."""
    histogram = checkpoint(
        stack_measures(readings, "hour_start").groupBy(*_GROUP_KEYS, "value").count()
    )
    mean = weighted_mean("value", "count")
    margin = F.nanvl(n_sigma * weighted_stddev("value", "count"), F.lit(math.inf))
    min_val, max_val = F.min("value"), F.max("value")
    has_outliers = (min_val < max_val) & (
        (min_val < mean - margin) | (max_val > mean + margin)
    )

    inliers, history = histogram, []
    for iteration in count():
        state = checkpoint(
            inliers.groupBy(*_GROUP_KEYS).agg(
                F.sum("count").alias("size"),
                mean.alias("mean"),
                F.greatest(min_val, mean - margin).alias("low"),
                F.least(max_val, mean + margin).alias("high"),
                has_outliers.alias("drops_more"),
            )
        )
        history.append(state.withColumn("passes", F.lit(iteration)))
        bounds = state.where("drops_more").select(*_GROUP_KEYS, "low", "high")
        if bounds.isEmpty():
            break
        in_bounds = F.col("value").between(F.col("low"), F.col("high"))
        inliers = join_lookup(histogram, bounds, _GROUP_KEYS).where(in_bounds)

    return (
        reduce(DataFrame.unionByName, history)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.min("size").alias("kept_count"),
            (F.max("size") - F.min("size")).alias("dropped_count"),
            F.max_by("mean", "passes").alias("clipped_mean"),
            F.max("passes").alias("rounds"),
        )
    )
