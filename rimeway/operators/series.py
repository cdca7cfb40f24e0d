"""Reshape a weekly profile for charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.clock import DAY_NAMES, TIME_SLOT_COLUMNS, day_name

# Maps each metric to its axis label, in panel order from top to bottom.
PANELS = {
    "avg_air_temp": "Air Temperature (Fahrenheit)",
    "avg_road_temp": "Road Temperature (Fahrenheit)",
    "accident_count": "Number of Accidents",
}


def series_long(profile: DataFrame) -> DataFrame:
    """Unpivot the profile to one row per metric, weekday and hour, dropping null values."""
    return _unpivot_metrics(profile).filter(F.col("value").isNotNull())


def series_points(profile: DataFrame) -> DataFrame:
    """Return one series per panel and weekday, as an array of 0 to 24 ``points`` sorted by hour."""
    point = F.when(F.col("value").isNotNull(), F.struct("hour_of_day", "value"))
    series = (
        _unpivot_metrics(profile)
        .groupBy("metric", "day_of_week")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    panel_index = F.array_position(F.lit(list(PANELS)), F.col("metric")).cast("int")
    return series.select(
        panel_index.alias("panel"),
        "metric",
        F.element_at(F.lit(list(PANELS.values())), panel_index).alias("axis_label"),
        "day_of_week",
        day_name(),
        "points",
    )


def panel_matrix(points: DataFrame) -> DataFrame:
    """Pivot to one row per metric and hour, with the columns ``monday`` to ``sunday``."""
    weekday_cols = [
        F.max(F.when(F.col("day_of_week") == day_number, F.col("value"))).alias(
            name.lower()
        )
        for day_number, name in enumerate(DAY_NAMES, start=1)
    ]
    return points.groupBy("metric", "hour_of_day").agg(*weekday_cols)


def _unpivot_metrics(profile: DataFrame) -> DataFrame:
    unpivoted = profile.unpivot(
        list(TIME_SLOT_COLUMNS), list(PANELS), "metric", "value"
    )
    return unpivoted.select("metric", *TIME_SLOT_COLUMNS, "value")
