"""Builders for small test inputs."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rimeway.schemas import ACCIDENTS, CONDITIONS
from rimeway.sources.tables import INPUT_SCHEMAS, literal_table

SITE = "(47.6, -122.3)"


def at(text):
    return datetime.fromisoformat(text)


def make_reading(time, road=40.0, air=35.0, station="North", site=SITE, record_id=None):
    return (
        station,
        site,
        at(time) if isinstance(time, str) else time,
        record_id,
        road,
        air,
    )


def make_accident(time, event_id="E", latitude=47.6, longitude=-122.3):
    if isinstance(time, datetime):
        time = f"{time.month}/{time.day}/{time.year} {time.hour}:{time.minute:02}"
    return (event_id, time, longitude, latitude)


def create_conditions_df(spark, rows):
    return literal_table(spark, rows, CONDITIONS)


def create_accidents_df(spark, rows):
    return literal_table(spark, rows, ACCIDENTS)


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table in ``data_dir``."""
    table_path = Path(data_dir, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    schema = INPUT_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row)) for row in rows]
    part_number = len(list(table_path.iterdir()))
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(table, table_path / f"part-{part_number:03}.parquet")


def write_data_folder(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
