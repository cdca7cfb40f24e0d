"""Per-station linear regression of road temperature on air temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.operators.selection import filter_station_readings
from rimeway.schemas import AIR, ROAD
from rimeway.sources.tables import read_table


def fit_road_to_air(conditions: DataFrame, min_readings: int = 30) -> DataFrame:
    """Return each station's least-squares fit and RMSE, or nulls if its air temperature is constant.

    The fit uses only means and covariances, so it benefits from partial aggregation.
    """
    slope = F.when(
        F.min(AIR) < F.max(AIR), F.try_divide(F.covar_pop(ROAD, AIR), F.var_pop(AIR))
    )
    residual_variance = F.var_pop(ROAD) - slope * F.covar_pop(ROAD, AIR)
    return (
        filter_station_readings(conditions)
        .groupBy("station_name")
        .agg(
            F.count("*").alias("reading_count"),
            slope.alias("slope"),
            (F.avg(ROAD) - slope * F.avg(AIR)).alias("intercept"),
            # Floating-point error can make the variance of a perfect fit slightly negative.
            F.sqrt(
                F.when(residual_variance < 0, 0.0).otherwise(residual_variance)
            ).alias("rmse"),
        )
        .filter(F.col("reading_count") >= min_readings)
    )


def road_air_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress road temperature on air temperature for each station with at least 30 readings."""
    return fit_road_to_air(read_table(spark, data_dir, "conditions"))
