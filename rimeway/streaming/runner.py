"""Helpers for starting streaming queries with a shared configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rimeway.sources.paths import join_path

# State never expires, so it must be stored off-heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints to ``output_dir/progress``.

    ``every`` is the trigger interval, such as "1 minute". With ``None``, the query processes all
    available data and stops. Set ``state_partitions`` for a query with few keys, to avoid
    committing one state store per shuffle partition on a large cluster.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_dir = join_path(output_dir, "progress")
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _override_conf(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the session's settings on startup, so they can be restored as soon as it starts.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
