"""Compact small files of incoming readings into a few time-sorted files per month."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimeway.functions.clock import month_start
from rimeway.functions.columns import row_hash
from rimeway.operators.shuffles import shuffle_dictionary_encoded
from rimeway.schemas import CONDITIONS
from rimeway.sources.batch_table import BatchTable
from rimeway.sources.paths import join_path, list_names
from rimeway.sources.tables import literal_table, read_table
from rimeway.sources.workspace import unique_scratch_path

ROWS_PER_FILE = 1_000_000
ROWS_PER_ARRIVAL = 10_000
_MIN_WRITE_TASKS = 24

# With many stations, values rarely repeat within a small file, so strings need strong compression.
_CODEC = "zstd"

_LANDING = "landing"
_MONTH = "month_start"
_UNKNOWN_MONTH = "unknown"

# Target number of files per write task, which limits the number of undersized files per month.
_FILES_PER_TASK = 3


class _ArchiveManifest(NamedTuple):
    """Relative paths of the month partitions, compacted landing files and pending landing files."""

    months: dict[str, str]
    absorbed: list[str]
    waiting: list[str]


class ReadingArchive:
    """Readings stored as small Parquet files in ``landing`` and as compacted monthly partitions.

    Compaction writes new partitions alongside the old ones, verifies them, and only then commits a
    new manifest. Readers therefore always see each row exactly once, and an interrupted run can
    simply be restarted. Replaced files are retained for in-flight readers. Only one job may run
    compaction at a time.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        manifest_schema = StructType.fromDDL("path string")
        self._commits = BatchTable(
            spark, join_path(base_dir, "commits"), manifest_schema
        )

    def land(self, readings: DataFrame, rows_per_file: int = ROWS_PER_ARRIVAL) -> None:
        """Append readings to ``landing`` in arrival order. Other writers may also add files there."""
        writer = readings.select(*CONDITIONS.names).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.mode("append").parquet(
            join_path(self._folder, _LANDING), compression=_CODEC
        )

    def read(self) -> DataFrame:
        """Return all readings with their ``month_start`` and source ``file_name``."""
        manifest = self._contents()
        df = self._scan([*manifest.months.values(), *manifest.waiting])
        return df.select(*CONDITIONS.names, month_start("date_time"), "file_name")

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Rewrite the month partitions that have new readings and return their partition values.

        Readings with a null timestamp get their own partition. Large months are range-partitioned
        by time, so they are written in parallel and any two files overlap in at most one timestamp.
        """
        manifest = self._contents()
        pending_months = (
            self._scan(manifest.waiting).select(_month()).distinct().collect()
        )
        affected_months = sorted(row[_MONTH] for row in pending_months)
        if not affected_months:
            return []
        replaced_paths = [
            manifest.months[month]
            for month in affected_months
            if month in manifest.months
        ]
        source_df = self._scan([*replaced_paths, *manifest.waiting])
        checksums = _checksums(source_df)

        generation = f"months-{uuid.uuid4().hex}"
        month_counts = [row_count for row_count, _ in checksums.values()]
        self._write_in_order(source_df, generation, month_counts, rows_per_file)
        new_partitions = {
            month: f"{generation}/{_MONTH}={month}" for month in affected_months
        }
        if _checksums(self._scan(list(new_partitions.values()))) != checksums:
            raise RuntimeError(
                f"{generation} does not hold the rows that it was to replace"
            )

        commit_paths = [
            *(manifest.months | new_partitions).values(),
            *manifest.absorbed,
            *manifest.waiting,
        ]
        commit_df = literal_table(
            self._spark, [[path] for path in commit_paths], self._commits.schema
        )
        self._commits.add((self._commits.latest() or 0) + 1, commit_df)
        return affected_months

    def _contents(self) -> _ArchiveManifest:
        last_commit = self._commits.latest()
        committed = {
            row.path
            for row in self._commits.read(
                [last_commit] if last_commit else []
            ).collect()
        }
        file_names = list_names(self._spark, join_path(self._folder, _LANDING))
        landed = {
            f"{_LANDING}/{name}"
            for name in file_names
            if not name.startswith(("_", "."))
        }
        partition_dirs = (path for path in committed if not path.startswith(_LANDING))
        month_paths = {path.rpartition("=")[2]: path for path in partition_dirs}
        return _ArchiveManifest(
            month_paths, sorted(landed & committed), sorted(landed - committed)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_table(
                self._spark, [], f"{CONDITIONS.toDDL()}, file_name string"
            )
        reader = self._spark.read.schema(CONDITIONS).option("recursiveFileLookup", True)
        df = reader.parquet(*(join_path(self._folder, path) for path in paths))
        return df.withColumn(
            "file_name", F.substring_index("_metadata.file_path", "/", -2)
        )

    def _write_in_order(
        self,
        df: DataFrame,
        generation: str,
        month_counts: list[int],
        rows_per_file: int,
    ) -> None:
        rows_per_task = _FILES_PER_TASK * rows_per_file

        def repartition_for_write(encoded: DataFrame) -> DataFrame:
            if max(month_counts) <= rows_per_task:
                return encoded.repartition(len(month_counts), _month())
            return encoded.repartitionByRange(
                sum(month_counts) // rows_per_task, "date_time", "spread"
            )

        # The salt lets a hot timestamp span multiple tasks, even if its readings are duplicates.
        # It is limited to two bytes because hashes do not compress.
        salt = F.shiftrightunsigned(F.xxhash64(*df.columns), 48).alias("spread")
        salted = df.select(*CONDITIONS.names, salt)
        (
            shuffle_dictionary_encoded(
                salted, ["station_name", "station_location"], repartition_for_write
            )
            .select(*CONDITIONS.names, _month())
            .sortWithinPartitions(_MONTH, "date_time")
            .write.option("maxRecordsPerFile", rows_per_file)
            .parquet(
                join_path(self._folder, generation),
                partitionBy=_MONTH,
                compression=_CODEC,
            )
        )


def compact_reading_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the readings as small files, compact them by month, and return the archived readings."""
    output_dir = output_dir or unique_scratch_path(spark, "archive")
    archive = ReadingArchive(spark, output_dir)
    if archive.read().isEmpty():
        # Seed the archive from the table. Repartition a small table so it still yields many files.
        readings = read_table(spark, data_dir, "conditions")
        is_small = readings.count() < _MIN_WRITE_TASKS * ROWS_PER_ARRIVAL
        archive.land(readings.repartition(_MIN_WRITE_TASKS) if is_small else readings)
    archive.compact()
    return archive.read()


def _month() -> Column:
    return F.coalesce(
        month_start("date_time").cast("string"), F.lit(_UNKNOWN_MONTH)
    ).alias(_MONTH)


def _checksums(df: DataFrame) -> dict[str, tuple]:
    """Return each month's row count and order-independent checksum (the sum of its row hashes)."""
    hash_sum = F.sum(row_hash(CONDITIONS.names).cast("decimal(28)"))
    month_stats = df.groupBy(_month()).agg(F.count("*"), hash_sum).collect()
    return {month: (count, checksum) for month, count, checksum in month_stats}
