"""Poisson model of frost's multiplicative effect on accidents, with a base rate per hour of week.

For a given frost factor the optimal base rates have a closed form, so the only parameter to fit is
the log of the factor. Its log-likelihood is concave, and each Newton step takes one aggregation.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimeway.functions.clock import TIME_SLOT_COLUMNS
from rimeway.functions.measures import weighted_mean
from rimeway.plans.trends.frost import observed_hours
from rimeway.sources.tables import read_inputs
from rimeway.sources.workspace import checkpoint

_TOLERANCE = 1e-7
_MAX_STEPS = 200

# Bound on the log factor so that exp() stays a positive, finite double.
_MAX_LOG_FACTOR = 700


def fit_frost_model(observations: DataFrame) -> DataFrame:
    """Add the maximum-likelihood ``expected_count`` and ``frost_factor`` to ``observed_hours``.

    Both are null if the factor has no unique, positive, finite estimate.
    """
    observations = checkpoint(observations)
    log_factor = (
        _fit_log_factor(observations) if _has_finite_mle(observations) else None
    )
    slot_window = Window.partitionBy(*TIME_SLOT_COLUMNS)

    weighted = observations.withColumn("weight", _relative_rate(log_factor))
    normalised_weight = F.col("weight") / F.sum("weight").over(slot_window)
    return weighted.select(
        "hour_start",
        "freezing_share",
        "accident_count",
        (F.sum("accident_count").over(slot_window) * normalised_weight).alias(
            "expected_count"
        ),
        F.exp(F.lit(log_factor).cast("double")).alias("frost_factor"),
    )


def accident_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected accidents per observed hour of 2017, and the rate ratio under full frost."""
    return fit_frost_model(observed_hours(*read_inputs(spark, data_dir)))


def _has_finite_mle(observations: DataFrame) -> bool:
    """Return False if all accidents occur at their slot's max freezing share, or all at its min."""
    share = F.col("freezing_share")
    slot_window = Window.partitionBy(*TIME_SLOT_COLUMNS)
    flagged = observations.select(
        "accident_count",
        (share > F.min(share).over(slot_window)).alias("above_mildest"),
        (share < F.max(share).over(slot_window)).alias("below_iciest"),
    )
    with_accidents = flagged.filter(F.col("accident_count") > 0)
    return all(
        with_accidents.agg(
            F.bool_or("above_mildest"), F.bool_or("below_iciest")
        ).first()
    )


def _fit_log_factor(observations: DataFrame) -> float | None:
    """Fit the log factor by Newton's method, using bisection when a step would leave the bracket."""
    low = -_MAX_LOG_FACTOR - 1.0
    high = _MAX_LOG_FACTOR + 1.0
    estimate = 0.0
    for _ in range(_MAX_STEPS):
        gradient, curvature = _log_likelihood_derivatives(observations, estimate)
        low, high = (estimate, high) if gradient > 0 else (low, estimate)
        next_estimate = estimate + gradient / curvature if curvature > 0 else math.inf
        if not low <= next_estimate <= high:
            next_estimate = (low + high) / 2
        if abs(next_estimate - estimate) < _TOLERANCE:
            return next_estimate if abs(next_estimate) <= _MAX_LOG_FACTOR else None
        estimate = next_estimate
    raise ArithmeticError("the frost factor did not converge")


def _log_likelihood_derivatives(
    observations: DataFrame, log_factor: float
) -> tuple[float, float]:
    """Return the first derivative and negated second derivative of the log-likelihood."""
    share = F.col("freezing_share")
    accident_count = F.col("accident_count")
    expected_share = weighted_mean(share, "weight")
    variance = weighted_mean(share * share, "weight") - expected_share * expected_share
    slot_derivatives = (
        observations.withColumn("weight", _relative_rate(log_factor))
        .groupBy(*TIME_SLOT_COLUMNS)
        .agg(
            (
                F.sum(accident_count * share) - F.sum(accident_count) * expected_share
            ).alias("slope"),
            (F.sum(accident_count) * variance).alias("curvature"),
        )
    )
    return tuple(slot_derivatives.agg(F.sum("slope"), F.sum("curvature")).first())


def _relative_rate(log_factor: float | None) -> Column:
    """Return each hour's rate, normalised by its slot's maximum to avoid overflow."""
    exponent = F.col("freezing_share") * F.lit(log_factor).cast("double")
    return F.exp(
        exponent - F.max(exponent).over(Window.partitionBy(*TIME_SLOT_COLUMNS))
    )
