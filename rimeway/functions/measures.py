"""Predicates and statistics for temperature measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimeway.functions.columns import ColumnOrName, as_column

FREEZING_POINT = 32.0  # degrees Fahrenheit

# Sentinel value that a faulty sensor reports instead of a temperature.
FAULT_VALUE = -99.99

# Plausible road and air temperatures in degrees Fahrenheit. FAULT_VALUE is outside this range.
PLAUSIBLE_RANGE = (-70.0, 160.0)

# A standard deviation below this is treated as floating-point noise in a constant column.
_ZERO_SPREAD_TOLERANCE = 1e-9

# Mean absolute error in degrees: the default for models without validation data, and a lower bound.
DEFAULT_MEAN_ERROR = 3.0
_MIN_MEAN_ERROR = 0.1


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def plausible_temperature_or_null(temperature: ColumnOrName) -> Column:
    """Null out temperatures outside ``PLAUSIBLE_RANGE``. Models train only on in-range values."""
    temperature = as_column(temperature)
    return F.when(temperature.between(*PLAUSIBLE_RANGE), temperature)


def is_freezing(temperature: ColumnOrName) -> Column:
    """Check whether a temperature is at or below the freezing point."""
    return as_column(temperature) <= FREEZING_POINT


def freezing_probability(estimate: ColumnOrName, mean_abs_error: float) -> Column:
    """Return the probability of freezing, assuming logistic errors with the given MAE."""
    scale = max(mean_abs_error, _MIN_MEAN_ERROR) / (2 * math.log(2))
    return 1 / (1 + F.exp((as_column(estimate) - FREEZING_POINT) / scale))


def canonical_double(value: ColumnOrName) -> Column:
    """Normalize signed zeros and NaNs to one bit pattern each, for bytewise comparison."""
    return F.nanvl(as_column(value) + 0.0, F.lit(math.nan))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the weighted mean, or null if the weights sum to 0."""
    return F.try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def weighted_stddev(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation with frequency weights.

    Over k rows, sum(w (x - mean)^2) = k (cov(w x, x) - mean cov(w, x)). Spark accumulates
    covariances around running means, so this avoids the precision loss of a raw sum of squares.
    """
    value = as_column(value)
    weight = as_column(weight)
    sum_sq_deviations = F.count(value) * (
        F.covar_pop(weight * value, value)
        - weighted_mean(value, weight) * F.covar_pop(weight, value)
    )
    return F.sqrt(
        F.try_divide(F.greatest(sum_sq_deviations, F.lit(0.0)), F.sum(weight) - 1)
    )


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return the Pearson correlation of two columns.

    The columns must be null in the same rows. Return null if either is constant, where ``corr``
    would divide by zero.
    """
    stddev_x = F.stddev_pop(x)
    stddev_y = F.stddev_pop(y)
    has_variance = (stddev_x > _ZERO_SPREAD_TOLERANCE) & (
        stddev_y > _ZERO_SPREAD_TOLERANCE
    )
    return F.when(has_variance, F.try_divide(F.covar_pop(x, y), stddev_x * stddev_y))


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of an ascending array without nulls.

    For an even-length array, average the two middle values.
    """
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
