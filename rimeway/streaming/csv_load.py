"""Exactly-once ingestion of readings from CSV objects, with a ledger of the loaded objects."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimeway.operators.lookup import join_lookup
from rimeway.operators.validation import CONDITION_FEED
from rimeway.plans.ingest.load import LoadedFeed, route_records, split_by_status
from rimeway.schemas import CONDITIONS
from rimeway.sources.csv_feeds import (
    export_objects,
    filter_record_lines,
    stream_object_store,
)
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.paths import exists, join_path
from rimeway.sources.tables import read_table
from rimeway.sources.workspace import unique_scratch_path
from rimeway.streaming.live_table import LiveTable, keep_all
from rimeway.streaming.runner import start_stream

_LEDGER_SCHEMA = (
    "object_key string, accepted_lines bigint, rejected_lines bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


def start_csv_load(
    records: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append readings from ``stream_object_store`` to a table, quarantining invalid records."""
    spark = records.sparkSession
    loaded_table = _loaded_table(spark, output_dir)
    ledger_table = _ledger_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loaded_table.update(batch_df.withColumn("loaded_in", F.lit(batch_id)), batch_id)
        # Build the ledger from the stored rows, so the tables agree and the CSV is parsed once.
        stored_df = loaded_table.read(
            before=batch_id + 1, narrow=lambda df: _filter_batch_rows(df, batch_id)
        )
        ledger_table.update(_build_ledger_entries(stored_df), batch_id)

    writer = route_records(records, CONDITION_FEED).writeStream.foreachBatch(
        process_batch
    )
    return start_stream(spark, writer, output_dir, every)


def read_loaded(spark: SparkSession, output_dir: str) -> LoadedFeed:
    """Return the accepted readings and rejected lines loaded so far."""
    return split_by_status(_loaded_table(spark, output_dir).read().drop("loaded_in"))


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each object's accepted and rejected line counts and accepted timestamp range."""
    return _ledger_table(spark, output_dir).read()


def stream_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the readings as CSV objects to a landing zone, load them and return the ledger."""
    output_dir = output_dir or unique_scratch_path(spark, "live-load")
    store = ObjectStore(output_dir, bucket="landed")

    def load_available_objects() -> None:
        records = stream_object_store(spark, store, CONDITION_FEED.name, CONDITIONS)
        start_csv_load(records, output_dir).awaitTermination()

    lines = read_table(spark, data_dir, CONDITION_FEED.lines_table)
    if exists(spark, store.uri(CONDITION_FEED.name)):
        # Load previously landed objects first, so the ledger shows which are still missing.
        load_available_objects()
        loaded_keys = read_ledger(spark, output_dir).select("object_key")
        lines = join_lookup(lines, loaded_keys, ["object_key"], "left_anti")
        if filter_record_lines(lines).isEmpty():
            return read_ledger(spark, output_dir)
    export_objects(
        lines, store.uri(f"{CONDITION_FEED.name}/{uuid.uuid4().hex}"), CONDITIONS
    )
    load_available_objects()
    return read_ledger(spark, output_dir)


def _filter_batch_rows(df: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows loaded by a micro-batch, excluding earlier rows compacted into it."""
    return df.filter((F.col("batch_no") == batch_id) & (F.col("loaded_in") == batch_id))


def _build_ledger_entries(routed_records: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == "accepted"
    return routed_records.groupBy("object_key").agg(
        F.count_if(is_accepted).alias("accepted_lines"),
        F.count_if(~is_accepted).alias("rejected_lines"),
        F.min(F.when(is_accepted, F.col("date_time"))).alias("first_time"),
        F.max(F.when(is_accepted, F.col("date_time"))).alias("last_time"),
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Merge ledger entries by object key, since one object can span several micro-batches."""
    return entries.groupBy("object_key").agg(
        F.sum("accepted_lines").alias("accepted_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _loaded_table(spark: SparkSession, output_dir: str) -> LiveTable:
    routing_ddl = "reject_reason string, line_text string, loaded_in int, status string"
    schema = f"object_key string, {CONDITIONS.toDDL()}, {routing_ddl}"
    table_path = join_path(output_dir, "conditions")
    return LiveTable(spark, table_path, schema, keep_all, partition_by=["status"])


def _ledger_table(spark: SparkSession, output_dir: str) -> LiveTable:
    return LiveTable(
        spark, join_path(output_dir, "ledger"), _LEDGER_SCHEMA, _merge_ledger_entries
    )
