"""Append-only Parquet tables partitioned by batch number."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from rimeway.sources.paths import join_path, list_names
from rimeway.sources.tables import (
    Partitions,
    is_write_complete,
    read_folders,
    write_table,
)

_PREFIX = "batch_no="


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch_no=N`` partition per delivery or micro-batch.

    A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial
    batch and a restarted job can safely replay every batch. Assumes a single writer.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list(filter(self.has, self._started()))

    def latest(self) -> int | None:
        """Return the highest committed batch number, or None if there is none."""
        return next(filter(self.has, reversed(self._started())), None)

    def has(self, batch_no: int) -> bool:
        """Return whether the batch is committed."""
        return is_write_complete(self.spark, self._path(batch_no))

    def add(
        self, batch_no: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_no):
            write_table(
                df.select(*self.schema.names), self._path(batch_no), partition_by
            )

    def read(
        self, batches: Sequence[int] | None = None, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the given committed batches (all by default), including the ``batch_no`` column."""
        paths = list(map(self._path, self.batches() if batches is None else batches))
        schema = StructType([StructField("batch_no", IntegerType()), *self.schema])
        return read_folders(self.spark, self.folder, paths, schema, partitions)

    def _started(self) -> list[int]:
        names = list_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def _path(self, batch_no: int) -> str:
        return join_path(self.folder, f"{_PREFIX}{batch_no}")
