"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROAD = "road_surface_temperature"
AIR = "air_temperature"

CONDITIONS = StructType(
    [
        StructField("station_name", StringType()),
        StructField("station_location", StringType()),
        StructField("date_time", TimestampNTZType()),
        StructField("record_id", LongType()),
        StructField(ROAD, DoubleType()),
        StructField(AIR, DoubleType()),
    ]
)

ACCIDENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("date_text", StringType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("object_key", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

_DELIVERY_FIELDS = [
    StructField("update_id", LongType()),
    StructField("batch_no", IntegerType()),
]

CONDITION_UPDATES = StructType([*_DELIVERY_FIELDS, *CONDITIONS])

ACCIDENT_UPDATES = StructType(
    [*_DELIVERY_FIELDS, *ACCIDENTS, StructField("withdrawn", BooleanType())]
)

REPORT_RANGES = StructType(
    [
        StructField("range_name", StringType()),
        StructField("range_start", TimestampNTZType()),
        StructField("range_end", TimestampNTZType()),
    ]
)
