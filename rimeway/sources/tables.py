"""Parquet table I/O. Each input is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeway import schemas
from rimeway.sources.paths import exists, join_path, list_names

INPUT_SCHEMAS = {
    "conditions": schemas.CONDITIONS,
    "accidents": schemas.ACCIDENTS,
    "condition_lines": schemas.CSV_LINES,
    "accident_lines": schemas.CSV_LINES,
    "condition_updates": schemas.CONDITION_UPDATES,
    "accident_updates": schemas.ACCIDENT_UPDATES,
    "report_ranges": schemas.REPORT_RANGES,
}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000


class Partitions(NamedTuple):
    """Selected values of an integer partition column, used for partition pruning."""

    column: str
    values: Collection[int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Partitions":
        """Collect the distinct partition values in ``df`` to the driver."""
        return cls(column, [row[0] for row in df.select(column).distinct().collect()])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its explicit schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the conditions and accidents tables from ``data_dir``."""
    return read_table(spark, data_dir, "conditions"), read_table(
        spark, data_dir, "accidents"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and newly arriving files."""
    # File streams require a directory or glob; the braces make a glob that also matches one file.
    pattern = join_path(data_dir, "{" + name + ".parquet}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(**stream_options(files_per_batch)).parquet(pattern)


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options, overriding Spark's default of skipping files over a week old."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table at ``path`` with ``df`` and write a ``_SUCCESS`` marker."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed ``write_table`` call."""
    return exists(spark, join_path(path, "_SUCCESS"))


def read_folders(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    partitions: Partitions | None = None,
) -> DataFrame:
    """Read the given directories of the table at ``base_path``.

    ``partitions`` prunes subdirectories by path; with a filter, Spark would list them all first.
    """
    if partitions is not None:
        partition_names = {
            f"{partitions.column}={value}" for value in partitions.values
        }
        entries = ((path, name) for path in paths for name in list_names(spark, path))
        paths = [
            join_path(path, name) for path, name in entries if name in partition_names
        ]
    if not paths:
        return literal_table(spark, [], schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*paths).select(*schema.names)


def publish(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``output_dir`` and read it back.

    A rerun overwrites that table and leaves the rest of the directory untouched.
    """
    path = join_path(output_dir, name)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
