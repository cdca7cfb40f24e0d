"""Ad hoc SQL queries over the readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rimeway.operators.selection import sql_over_view
from rimeway.period import YEAR_2017, Period
from rimeway.sources.tables import read_table

ROADS_VIEW = "Roads"
SELECT_RANGE = f"SELECT * FROM {ROADS_VIEW} WHERE date_time BETWEEN :start AND :end"


def query_roads(
    conditions: DataFrame, statement: str = SELECT_RANGE, period: Period = YEAR_2017
) -> DataFrame:
    """Run SQL against the ``Roads`` view, binding the period to ``:start`` and ``:end``."""
    bounds = {"start": period.start or datetime.min, "end": period.end or datetime.max}
    return sql_over_view(conditions, ROADS_VIEW, statement, bounds)


def readings_range_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 2017 readings from the ``Roads`` view using SQL."""
    return query_roads(read_table(spark, data_dir, "conditions"))
