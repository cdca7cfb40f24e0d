"""Helpers for running Python UDFs over text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rimeway.functions.columns import ColumnOrName, as_column

# Spark's default batch size suits small rows. Text uses several times more memory in Python.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024


def build_udf_column(
    spark: SparkSession,
    make_row_fn: Callable[[], Callable],
    return_type: str,
    *columns: ColumnOrName,
) -> Column:
    """Build a column of ``return_type`` by applying a row function to ``columns`` in an Arrow UDF.

    Each task calls ``make_row_fn`` once to load its model and get the row function. Sets the
    session's Arrow batch size limit to 2 MiB unless a byte limit is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            yield pa.array(
                list(map(row_fn, *map(_values, batch.flatten()))), arrow_type
            )

    fields = [
        as_column(column).alias(f"_{index}") for index, column in enumerate(columns)
    ]
    return process_batches(F.struct(*fields))


def _values(field: pa.Array) -> list:
    """Convert an Arrow array to a Python list.

    Spark strings may contain invalid UTF-8, which is decoded as the replacement character.
    """
    if not pa.types.is_string(field.type):
        return field.to_pylist()
    encoded = field.view(pa.binary()).to_pylist()
    return [None if text is None else text.decode(errors="replace") for text in encoded]
