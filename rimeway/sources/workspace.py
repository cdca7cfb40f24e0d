"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rimeway.sources.paths import join_path


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder. A cluster must name one,
    because its machines don't share their disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rimeway-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
