"""Helpers for building document keys and isolating input columns from intermediate columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.sources.workspace import checkpoint


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build the ``key`` that joins results back to their rows, even with duplicate or null ids.

    Spark treats nulls inside a struct as equal, so the key is null-safe in joins and grouping.
    """
    return F.struct(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")
    ).alias("key")


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add its ``key``."""
    return pack_rows(documents).select("row", document_key("row.doc_id", "row.text"))


def tie_breaker() -> Column:
    """Return a sort expression that orders packed rows by their non-text columns, of any type."""
    return F.to_json(F.col("row").dropFields("text"))


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct, adding ``columns`` or replacing fields of the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def apply_sharded_index(
    df: DataFrame, num_shards: int, apply_shard: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply an index that is too large for a single broadcast, using one pass per shard.

    Rows are checkpointed between passes, so the common single-shard case materializes nothing.
    """
    for shard in range(num_shards):
        df = apply_shard(checkpoint(df) if shard else df, shard)
    return df
