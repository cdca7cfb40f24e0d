"""A log of update deliveries, keyed by batch number and content digest.

A job may run while a delivery is still being uploaded and see more rows on the next run. Each
version of a delivery is therefore stored separately, and is treated as a duplicate only if all of
its rows are identical to those of a stored version.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rimeway.functions.columns import row_hash
from rimeway.sources.paths import join_path, list_names
from rimeway.sources.tables import (
    Partitions,
    is_write_complete,
    read_folders,
    write_table,
)


class DeliveryVersion(NamedTuple):
    """A version of a delivery, identified by batch number and content digest."""

    batch_no: int
    digest: str


def list_delivery_versions(updates: DataFrame) -> list[DeliveryVersion]:
    """Return the sorted delivery versions in ``updates``, ignoring row order and duplicate rows."""
    row_hashes = updates.select(
        "batch_no", row_hash(updates.columns).alias("hash")
    ).distinct()
    digest = F.format_string("%d-rows-%016x", F.count("*"), F.bit_xor("hash"))
    return sorted(
        DeliveryVersion(*row)
        for row in row_hashes.groupBy("batch_no").agg(digest).collect()
    )


@dataclass(frozen=True)
class DeliveryLog:
    """A table with one ``batch_no=N/offer=DIGEST`` partition per version, visible once committed."""

    spark: SparkSession
    folder: str
    schema: StructType

    def offers(self) -> list[DeliveryVersion]:
        """Return the committed delivery versions in ascending order."""
        versions = (
            DeliveryVersion(int(batch_no), digest)
            for batch_no in self._values(self.folder, "batch_no")
            for digest in self._values(
                join_path(self.folder, f"batch_no={batch_no}"), "offer"
            )
        )
        return sorted(
            version
            for version in versions
            if is_write_complete(self.spark, self._path(version))
        )

    def add(
        self, version: DeliveryVersion, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the retained rows of a delivery version unless it is already committed."""
        if not is_write_complete(self.spark, self._path(version)):
            write_table(
                df.select(*self.schema.names), self._path(version), partition_by
            )

    def read(
        self, versions: Iterable[DeliveryVersion], partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the given versions with their ``batch_no``. Versions of a delivery may share rows."""
        schema = StructType([StructField("batch_no", IntegerType()), *self.schema])
        paths = [self._path(version) for version in versions]
        return read_folders(self.spark, self.folder, paths, schema, partitions)

    def _values(self, path: str, column: str) -> list[str]:
        partition_specs = (name.partition("=") for name in list_names(self.spark, path))
        return [value for name, _, value in partition_specs if name == column]

    def _path(self, version: DeliveryVersion) -> str:
        return join_path(
            self.folder, f"batch_no={version.batch_no}", f"offer={version.digest}"
        )
