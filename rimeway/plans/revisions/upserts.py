"""Merge deliveries of corrected, late-arriving and withdrawn records into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimeway.operators.skew import salted_join
from rimeway.operators.versions import has_id, get_latest_versions
from rimeway.schemas import ACCIDENTS, CONDITIONS
from rimeway.sources.batch_table import BatchTable
from rimeway.sources.delivery_log import (
    DeliveryLog,
    DeliveryVersion,
    list_delivery_versions,
)
from rimeway.sources.paths import join_path
from rimeway.sources.tables import literal_table, read_table
from rimeway.sources.workspace import unique_scratch_path

_DELIVERY_COLUMNS = "update_id bigint, withdrawn boolean, status string"


class MergeOnReadTable:
    """A merge-on-read table that upserts delivered records by ``key``.

    Corrections are scattered across the table, so copy-on-write would need a full rewrite per
    delivery. Instead, each delivery commits its latest record versions to ``deliveries``, and reads
    merge them with the ``base`` snapshot. Commits are atomic, idempotent and order-independent.
    Replaying a delivery with different rows adds those rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> None:
        def open_table(name: str, ddl: str) -> BatchTable:
            return BatchTable(spark, join_path(path, name), StructType.fromDDL(ddl))

        self._spark = spark
        self._key = key
        self._columns = schema.names
        record_ddl = schema.toDDL()
        delivery_schema = StructType.fromDDL(f"{record_ddl}, {_DELIVERY_COLUMNS}")
        self._deliveries = DeliveryLog(
            spark, join_path(path, "deliveries"), delivery_schema
        )
        # Each base is a full snapshot. The same-numbered "folded" batch lists its deliveries.
        self._bases = open_table("base", f"{record_ddl}, changed_in int")
        self._folded = open_table("folded", "delivery int, digest string")

    def create(self, df: DataFrame) -> None:
        """Write the initial load unless it already exists."""
        self._bases.add(0, df.withColumn("changed_in", F.lit(None).cast("int")))

    def merge(self, updates: DataFrame) -> None:
        """Commit each delivery in ``updates`` separately, skipping exact replays."""
        if "withdrawn" not in updates.columns:
            updates = updates.withColumn("withdrawn", F.lit(False))
        has_key = has_id(self._key)
        with_status = updates.withColumns(
            {
                "status": F.when(has_key, "applied").otherwise("quarantined"),
                # Updates without an id are not versions of one record, so each is its own group.
                "stray_id": F.when(~has_key, F.col("update_id")),
            }
        )
        for delivery in list_delivery_versions(updates):
            batch = with_status.filter(F.col("batch_no") == delivery.batch_no)
            latest = get_latest_versions(batch, [self._key, "stray_id"])
            self._deliveries.add(delivery, latest, partition_by=["status"])

    def read(self) -> DataFrame:
        """Return current records with the ``batch_no`` that last changed each (null if none)."""
        return self._after(self._deliveries.offers())

    def quarantine(self) -> DataFrame:
        """Return the updates that were not applied because they have no id."""
        updates = self._deliveries.read(self._deliveries.offers())
        return (
            updates.filter(F.col("status") == "quarantined").drop("status").distinct()
        )

    def compact(self) -> None:
        """Write the current records as a new base snapshot, so reads become a plain scan again.

        Earlier snapshots are retained for concurrent readers.
        """
        deliveries = self._deliveries.offers()
        current = self._after(deliveries).withColumnRenamed("batch_no", "changed_in")
        version = (self._folded.latest() or 0) + 1
        self._folded.add(
            version, literal_table(self._spark, deliveries, self._folded.schema)
        )
        self._bases.add(version, current)

    def _after(self, deliveries: list[DeliveryVersion]) -> DataFrame:
        base, compacted = self._base()
        pending = [
            delivery.batch_no for delivery in deliveries if delivery not in compacted
        ]
        if not pending:
            return base

        join_keys = [self._key]
        versions = self._deliveries.read(deliveries).filter(
            F.col("status") == "applied"
        )
        changed_ids = (
            versions.filter(F.col("batch_no").isin(pending))
            .select(*join_keys)
            .distinct()
        )
        # A compacted delivery can still supersede a late-arriving one with a lower batch number.
        latest = get_latest_versions(versions, join_keys).join(
            changed_ids, join_keys, "left_semi"
        )
        upserts = latest.filter(~F.col("withdrawn")).select(*base.columns)
        return salted_join(base, changed_ids, join_keys, "left_anti").unionByName(
            upserts
        )

    def _base(self) -> tuple[DataFrame, set[DeliveryVersion]]:
        """Return the latest base snapshot and the deliveries compacted into it."""
        version = self._bases.latest()
        if version is None:
            raise FileNotFoundError(
                f"{self._bases.folder} has no first load; create the table"
            )
        base = self._bases.read([version]).withColumn("batch_no", F.col("changed_in"))
        manifest = self._folded.read([version]).collect() if version else []
        compacted = {DeliveryVersion(row.delivery, row.digest) for row in manifest}
        return base.select(*self._columns, "batch_no"), compacted


def upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all corrected and late-arriving readings and return the current table."""
    output_dir = output_dir or unique_scratch_path(spark, "readings")
    table = MergeOnReadTable(spark, output_dir, CONDITIONS, "record_id")
    table.create(read_table(spark, data_dir, "conditions"))
    table.merge(read_table(spark, data_dir, "condition_updates"))
    return table.read()


def upsert_accidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all amended, late-arriving and withdrawn reports and return the current accidents."""
    output_dir = output_dir or unique_scratch_path(spark, "accidents")
    table = MergeOnReadTable(spark, output_dir, ACCIDENTS, "event_id")
    table.create(read_table(spark, data_dir, "accidents"))
    table.merge(read_table(spark, data_dir, "accident_updates"))
    return table.read()
