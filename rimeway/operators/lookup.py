"""Size-aware joins for lookup tables that are usually small but grow with the data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rimeway.operators.skew import salted_join
from rimeway.sources.workspace import checkpoint

BROADCAST_BYTES_CONFIG_KEY = "spark.rimeway.broadcast.maxBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_BYTES = 32
_FIELD_BYTES = 8

# Number of bits each key sets within one 64-bit word of the Bloom filter.
_BITS_PER_KEY = 3


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and a salted shuffle join otherwise.

    The size is checked up front because Spark only learns a computed table's size after shuffling.
    """
    lookup = checkpoint(lookup)
    if not fits_broadcast(lookup):
        return salted_join(df, lookup, keys, how, split_partners=how == "inner")
    joined = df.join(F.broadcast(lookup), list(keys), how)
    return joined.select(*df.columns, *joined.drop(*df.columns).columns)


def bloom_anti_join(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join without shuffling most rows, even if ``exclusions`` is too large to broadcast.

    In that case a Bloom filter rules out a match for most rows, and only possible matches are
    joined. Both inputs are read several times.
    """
    if fits_broadcast(exclusions):
        return join_lookup(df, exclusions, keys, "left_anti")
    word_index = F.pmod(
        F.xxhash64(*keys), F.lit(max(1, max_broadcast_rows(df.sparkSession, fields=2)))
    )
    bit_positions = [
        F.pmod(F.hash(F.lit(n), *keys), F.lit(64)) for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = checkpoint(
        exclusions.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )

    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    is_hit = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    unmatched, candidates = (
        probed.filter(predicate).select(*df.columns) for predicate in (~is_hit, is_hit)
    )
    return unmatched.union(
        checkpoint(join_lookup(candidates, exclusions, keys, "left_anti"))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a scan of ``df``."""
    max_bytes = _max_broadcast_bytes(df.sparkSession)
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(_ROW_BYTES))
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= max_bytes


def max_broadcast_rows(spark: SparkSession, fields: int, text_bytes: int = 0) -> int:
    """Return how many rows fit in a broadcast, given the field count and text bytes per row."""
    return max(0, _max_broadcast_bytes(spark)) // (
        _ROW_BYTES + fields * _FIELD_BYTES + text_bytes
    )


def _max_broadcast_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return _FIELD_BYTES + F.zeroifnull(F.octet_length(F.to_json(field.name)))
    if isinstance(field.dataType, (StringType, BinaryType)):
        return _FIELD_BYTES + F.zeroifnull(F.octet_length(field.name))
    return F.lit(_FIELD_BYTES)
