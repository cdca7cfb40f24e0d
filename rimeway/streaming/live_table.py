"""A merge-on-read Parquet sink for rows that later micro-batches can update."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimeway.operators.versions import get_latest_versions
from rimeway.sources.batch_table import BatchTable
from rimeway.sources.tables import Partitions

# Merges rows from several micro-batches, each tagged with its ``batch_no``, into one row per key.
Merge = Callable[[DataFrame], DataFrame]


def keep_latest_by(keys: Sequence[str]) -> Merge:
    """Return an update-mode merge function that keeps the latest micro-batch's row per key."""
    return lambda rows: get_latest_versions(rows, keys, order=["batch_no"])


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the merge function for append mode."""
    return rows


class LiveTable:
    """A merge-on-read table where each micro-batch writes only its changed rows, one per key.

    Compaction is tiered: every ``fan_in``-th micro-batch compacts the last ``fan_in`` batches,
    itself included, and likewise for ``fan_in ** 2`` and higher powers. Reads therefore open few
    directories, and write amplification is logarithmic. Superseded directories are retained for
    in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        schema: str,
        merge: Merge,
        fan_in: int = 16,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._batches = BatchTable(spark, table_path, StructType.fromDDL(schema))
        self._merge = merge
        self._fan_in = fan_in
        self._partition_by = partition_by

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Intended for ``foreachBatch`` and idempotent on replay."""
        if self._batches.has(batch_id):
            # Spark rebuilds the stream's state only if the replayed batch is actually evaluated.
            changes.write.format("noop").mode("append").save()
            return
        batches_to_compact = self._folders(
            batch_id - self._span(batch_id) + 1, batch_id - 1
        )
        if batches_to_compact:
            tagged_changes = changes.withColumn("batch_no", F.lit(batch_id))
            changes = self._merge(
                tagged_changes.unionByName(self._batches.read(batches_to_compact))
            )
        if self._partition_by:
            changes = changes.hint("rebalance", *self._partition_by)
        self._batches.add(batch_id, changes, self._partition_by)

    def read(
        self,
        before: int | None = None,
        partitions: Partitions | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest snapshot, or the one preceding the micro-batch ID ``before``.

        Only the given ``partitions`` are read. ``narrow`` filters rows before the merge, and must
        keep either all rows of a key or none.
        """
        last_batch_id = self._batches.latest() if before is None else before - 1
        batch_ids = [] if last_batch_id is None else self._folders(0, last_batch_id)
        df = self._batches.read(batch_ids, partitions)
        if narrow is not None:
            df = narrow(df)
        return (self._merge(df) if len(batch_ids) > 1 else df).select(
            *self._batches.schema.names
        )

    def _span(self, batch_id: int) -> int:
        """Return how many micro-batches, ending with ``batch_id``, its directory covers."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _folders(self, first_batch_id: int, last_batch_id: int) -> list[int]:
        """Return the IDs of the batch directories that cover the given inclusive range."""
        batch_ids = []
        while last_batch_id >= first_batch_id:
            batch_ids.append(last_batch_id)
            last_batch_id -= self._span(last_batch_id)
        return batch_ids
