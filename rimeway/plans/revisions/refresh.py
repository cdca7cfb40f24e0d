"""Incrementally refresh weekly mean temperatures as corrections arrive, keeping every version.

The first run stores each reading's contribution to the profile, bucketed by record id range, along
with each bucket's partial sums. Later deliveries recompute only the affected buckets. Sums are only
ever added: subtracting a corrected spike from a total would leave its rounding error behind.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimeway.functions.clock import TIME_SLOT_COLUMNS, slot
from rimeway.operators.aggregates import (
    PARTIAL_AGG_COLUMNS,
    pooled_means,
    temperature_partials,
)
from rimeway.operators.lookup import join_lookup
from rimeway.operators.selection import filter_complete_readings
from rimeway.operators.versions import has_id, get_latest_versions
from rimeway.period import YEAR_2017, Period
from rimeway.schemas import AIR, ROAD
from rimeway.sources.batch_table import BatchTable
from rimeway.sources.delivery_log import (
    DeliveryLog,
    DeliveryVersion,
    list_delivery_versions,
)
from rimeway.sources.paths import join_path
from rimeway.sources.tables import Partitions, read_table
from rimeway.sources.workspace import checkpoint, unique_scratch_path

# Ranges of 65,536 consecutive ids are hashed into buckets. Stored tables depend on both constants.
_RUN_BITS = 16
_BUCKETS = 16_384

_READING_SCHEMA = f"record_id bigint, date_time timestamp_ntz, {ROAD} double, {AIR} double, bucket bigint"
_SLOT_SCHEMA = "day_of_week int, hour_of_day int"
_PARTIAL_SCHEMA = f"bucket bigint, {_SLOT_SCHEMA}, road_sum double, road_n bigint, air_sum double, air_n bigint"
_VERSION_SCHEMA = (
    f"{_SLOT_SCHEMA}, reading_count bigint, avg_road_temp double, avg_air_temp double"
)


def refresh_profile_versions(
    conditions: DataFrame,
    updates: DataFrame,
    output_dir: str,
    period: Period = YEAR_2017,
) -> DataFrame:
    """Append a version to ``output_dir/profile_versions`` per new delivery and return all versions.

    ``conditions`` is read only on the first run, and ``updates`` can omit earlier deliveries.
    Stored versions are immutable, so a delivery is rejected if it arrives out of order or is
    replayed with different rows. Those rows can be resubmitted as a new delivery.
    """
    spark = conditions.sparkSession

    def open_table(table_cls: type, name: str, ddl: str):
        return table_cls(spark, join_path(output_dir, name), StructType.fromDDL(ddl))

    versions = open_table(BatchTable, "profile_versions", _VERSION_SCHEMA)
    originals = open_table(BatchTable, "readings", _READING_SCHEMA)
    log = open_table(DeliveryLog, "corrections", f"update_id bigint, {_READING_SCHEMA}")
    bucket_sums = open_table(BatchTable, "bucket_sums", _PARTIAL_SCHEMA)

    for delivery in _find_new_deliveries(
        list_delivery_versions(updates), log.offers(), versions.latest()
    ):
        batch = updates.filter(
            (F.col("batch_no") == delivery.batch_no) & has_id("record_id")
        )
        log.add(
            delivery,
            _bucket_readings(get_latest_versions(batch, ["record_id"])),
            ["bucket"],
        )

    logged = log.offers()
    last_batch_no = bucket_sums.latest()
    pending = [
        delivery
        for delivery in logged
        if last_batch_no is None or delivery.batch_no > last_batch_no
    ]
    if not pending:
        return versions.read()

    originals.add(
        0, _bucket_readings(filter_complete_readings(conditions, period)), ["bucket"]
    )
    affected, unchanged = None, bucket_sums.read([])
    if last_batch_no is not None:
        affected = Partitions.of(log.read(pending), "bucket")
        unchanged = bucket_sums.read([last_batch_no]).filter(
            ~F.col("bucket").isin(affected.values)
        )
    changed = _partials_by_validity_range(
        originals.read([0], affected), log.read(logged, affected), period
    )
    partials = checkpoint(changed.unionByName(unchanged, allowMissingColumns=True))

    for batch_no, _ in pending:
        slots = partials.filter(_is_current_as_of(batch_no)).groupBy(*TIME_SLOT_COLUMNS)
        versions.add(
            batch_no, slots.agg(F.sum("road_n").alias("reading_count"), *pooled_means())
        )
    buckets = partials.filter(_is_current_as_of(pending[-1].batch_no)).groupBy(
        "bucket", *TIME_SLOT_COLUMNS
    )
    bucket_sums.add(
        pending[-1].batch_no,
        buckets.agg(*(F.sum(x).alias(x) for x in PARTIAL_AGG_COLUMNS)),
    )
    return versions.read()


def incremental_profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 2017 mean temperatures by weekday and hour as of each delivery."""
    output_dir = output_dir or unique_scratch_path(spark, "refresh")
    return refresh_profile_versions(
        read_table(spark, data_dir, "conditions"),
        read_table(spark, data_dir, "condition_updates"),
        output_dir,
    )


def _find_new_deliveries(
    incoming: Sequence[DeliveryVersion],
    logged: Sequence[DeliveryVersion],
    last_version: int | None,
) -> list[DeliveryVersion]:
    new = [delivery for delivery in incoming if delivery not in logged]
    if (
        new
        and last_version is not None
        and (batch_no := new[0].batch_no) <= last_version
    ):
        if any(delivery.batch_no == batch_no for delivery in logged):
            raise ValueError(
                f"delivery {batch_no} has other rows than when its version was stored"
            )
        raise ValueError(
            f"delivery {batch_no} comes after version {last_version} was stored"
        )
    return new


def _bucket_readings(readings: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64(F.shiftright("record_id", _RUN_BITS)), F.lit(_BUCKETS))
    return readings.withColumn("bucket", bucket).hint("rebalance", "bucket")


def _is_current_as_of(batch_no: int) -> Column:
    was_added = F.col("added_in").isNull() | (F.col("added_in") <= batch_no)
    return was_added & (
        F.col("replaced_in").isNull() | (F.col("replaced_in") > batch_no)
    )


def _partials_by_validity_range(
    originals: DataFrame, updates: DataFrame, period: Period
) -> DataFrame:
    """Compute partial sums per bucket, slot and validity range (``added_in``, ``replaced_in``)."""
    first_changes = updates.groupBy("record_id").agg(
        F.min("batch_no").alias("replaced_in")
    )
    base = join_lookup(originals.drop("batch_no"), first_changes, ["record_id"], "left")

    # Deduplicating to one row per id and delivery bounds the window partition size.
    version_window = Window.partitionBy("record_id").orderBy("added_in")
    corrections = (
        get_latest_versions(updates, ["record_id", "batch_no"])
        .withColumnRenamed("batch_no", "added_in")
        .withColumn("replaced_in", F.lead("added_in").over(version_window))
    )
    rows = base.unionByName(
        filter_complete_readings(corrections, period), allowMissingColumns=True
    )
    return temperature_partials(
        rows, ["bucket", "added_in", "replaced_in", *slot("date_time")]
    )
