"""Approximate road temperature quantiles per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.functions.clock import month_start
from rimeway.operators.selection import filter_road_readings
from rimeway.schemas import ROAD
from rimeway.sources.tables import read_table

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_monthly_quantiles(
    conditions: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate p05, p50 and p95 per station and month, with rank error within ``relative_error``.

    Tasks shuffle small quantile sketches, so no single task has to sort a whole station-month.
    """
    estimates = F.percentile_approx(
        ROAD, list(_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        filter_road_readings(conditions)
        .groupBy("station_name", month_start("date_time"))
        .agg(F.count("*").alias("reading_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("estimates")
    )


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p05, p50 and p95 road temperatures for every station and month."""
    return estimate_monthly_quantiles(read_table(spark, data_dir, "conditions"))
