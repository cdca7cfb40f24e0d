"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level encodes the member keys. The second encodes the first level's false positives in
the universe, the third encodes the members that match the second, and so on until no false
positives remain. A key is a member if and only if it passes an odd number of levels. The cascade
uses a few bytes per member regardless of key length, and lookups need no join.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rimeway.sources.workspace import checkpoint

# False positive probability (FPP) of each level after the first. 1/2 would minimize the cascade's
# size, but it needs more levels and each one costs a Spark job.
_LATER_LEVEL_FPP = 1 / 32
_WORD_BITS = 64


class BloomLevel(NamedTuple):
    """One Bloom filter in the cascade. Each has its own seed so hash collisions don't persist."""

    seed: int
    probes: int
    words: np.ndarray

    def passes(self, keys: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the keys whose probed bits are all set."""
        word_idx, bit_mask = _probe_positions(
            keys, self.seed, self.probes, len(self.words)
        )
        return (self.words[word_idx] & bit_mask != 0).all(axis=1)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, universe_size: int
) -> list[BloomLevel]:
    """Build the cascade levels for ``members_df``, whose ``key`` values must be distinct.

    ``universe_df`` contains every key that will be looked up. It is scanned once and may contain
    duplicates; only the few keys that pass the first level are shuffled. ``universe_size`` is an
    estimate that affects the cascade's size but not its correctness.
    """
    num_keys = members_df.count()
    if num_keys == 0:
        return []
    levels = [
        _build_level(
            members_df, num_keys, _first_level_fpp(num_keys, universe_size), seed=0
        )
    ]
    candidates_df = _filter_by_bloom_level(
        universe_df.select("key"), levels[0]
    ).withColumn("is_listed", F.lit(False))
    combined_df = members_df.select("key", F.lit(True).alias("is_listed")).union(
        candidates_df
    )
    labeled_df = checkpoint(
        combined_df.groupBy("key").agg(F.max("is_listed").alias("is_listed"))
    )

    encoded_df = labeled_df.filter("is_listed")
    false_positives_df = labeled_df.filter(~F.col("is_listed"))
    while num_keys := false_positives_df.count():
        levels.append(
            _build_level(
                false_positives_df, num_keys, _LATER_LEVEL_FPP, seed=len(levels)
            )
        )
        encoded_df, false_positives_df = false_positives_df, checkpoint(
            _filter_by_bloom_level(encoded_df, levels[-1])
        )
    return levels


def is_listed(levels: Sequence[BloomLevel], keys: Sequence[str]) -> np.ndarray:
    """Return a membership mask for ``keys``. It is exact for keys in the cascade's universe."""
    is_member = np.zeros(len(keys), bool)
    active_indexes = np.arange(len(keys))
    for level in levels:
        active_indexes = active_indexes[
            level.passes([keys[index] for index in active_indexes])
        ]
        is_member[active_indexes] ^= True
    return is_member


def estimate_cascade_bytes(num_members: int, universe_size: int) -> float:
    """Return a conservative estimate of a cascade's size in bytes, to check before building it."""
    if num_members == 0:
        return 0
    first_level_bits = _bits(num_members, _first_level_fpp(num_members, universe_size))
    return (first_level_bits + 2 * _bits(num_members, _LATER_LEVEL_FPP)) / 8


def _first_level_fpp(num_members: int, universe_size: int) -> float:
    """Return the FPP giving about one false positive per member, capped at ``_LATER_LEVEL_FPP``."""
    return min(_LATER_LEVEL_FPP, num_members / max(universe_size, 1))


def _bits(num_keys: int, fpp: float) -> float:
    return -num_keys * math.log(fpp) / math.log(2) ** 2


def _build_level(
    keys_df: DataFrame, num_keys: int, fpp: float, seed: int
) -> BloomLevel:
    """Build one Bloom filter on the executors, collecting only its aggregated 64-bit words."""
    num_probes = round(-math.log2(fpp))
    num_words = math.ceil(_bits(num_keys, fpp) / _WORD_BITS)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, bit_mask = _probe_positions(
                batch["key"].to_pylist(), seed, num_probes, num_words
            )
            yield pa.record_batch(
                {"word_no": word_idx.ravel(), "bits": bit_mask.ravel()}
            )

    bits_df = keys_df.select("key").mapInArrow(set_bits, "word_no long, bits long")
    nonzero_words = (
        bits_df.groupBy("word_no").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word_no"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomLevel(seed, num_probes, words)


def _filter_by_bloom_level(keys_df: DataFrame, level: BloomLevel) -> DataFrame:
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(tuple(level))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                BloomLevel(*broadcast_level.value).passes(batch["key"].to_pylist())
            )

    return keys_df.mapInArrow(filter_batches, keys_df.schema)


def _probe_positions(
    keys: Sequence[str], seed: int, num_probes: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key and probe, using double hashing."""
    digests = b"".join(map(xxh3_128_digest, map(str.encode, keys), repeat(seed)))
    hash_pairs = np.frombuffer(digests, "<u8").reshape(-1, 2)
    probe_hashes = hash_pairs[:, :1] + hash_pairs[:, 1:] * np.arange(
        num_probes, dtype=np.uint64
    )
    # Discard the low bits, which have a short period in an arithmetic progression.
    word_idx, bit_idx = np.divmod((probe_hashes >> 16).astype(np.int64), _WORD_BITS)
    return word_idx % num_words, 1 << bit_idx
