"""Detect near-duplicate documents with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant that is at most ceil(r/2) bit flips from
each. Every fingerprint emits all variants within that radius, a shuffle groups equal variants, and
the resulting candidate pairs are verified. This finds all near duplicates without an all-pairs
comparison in any bucket.

A variant's shuffle bucket is the XOR fold of its bits. Folding is linear, so flip masks can be
grouped by bucket offset in the same way for every fingerprint. Each group is shuffled as a single
row and expanded afterwards. At distance 3, the 2,081 variants need 56 rows for a thousand buckets
and 211 rows for a million.
"""

import math
from functools import partial, reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rimeway.functions.arrays import expand_ranges, label_components
from rimeway.llm.batches import build_udf_column
from rimeway.llm.rows import document_key, pack_documents, tie_breaker, unpack_rows
from rimeway.operators.components import connected_components
from rimeway.operators.skew import flag_hot_keys, salted_join, with_group_totals
from rimeway.sources.workspace import checkpoint

# The Hamming ball has 679,121 variants at this distance, and twelve times as many at the next.
MAX_DISTANCE = 8
VARIANTS_PER_BUCKET = 2**19

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BLOCK = 2**16


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes, so ties give 0. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0 and is
    matched like any other.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Duplicate input rows each produce an output row. A
    document with a null id still connects its neighbours, but ``component_id`` is null only if the
    component has no other id. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    # With both join inputs materialized, Spark can also split skewed keys too small to be salted.
    grouped = salted_join(
        fingerprints,
        checkpoint(_find_representatives(fingerprints, max_distance)),
        ["fingerprint"],
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken deterministically.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    representative_keys = (
        _find_representatives(fingerprints, max_distance)
        .filter("is_leading")
        .select(F.col("leader").alias("key"))
    )
    # Deduplicate hot keys first, so that each task drops their duplicates before the shuffle.
    packed = flag_hot_keys(pack_documents(documents), ["key"], fingerprints)
    is_hot = F.col("is_hot")
    candidates = packed.filter(~is_hot).union(
        _deduplicate_by_key(packed.filter(is_hot))
    )
    return unpack_rows(
        _deduplicate_by_key(candidates.join(representative_keys, "key", "left_semi"))
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that has a neighbour.

    Input fingerprints must be distinct. The bucket count scales with the number of fingerprints,
    which keeps memory per task bounded.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    flip_masks = _bit_flip_masks(math.ceil(max_distance / 2))
    num_buckets = max(2, fingerprints.count() * len(flip_masks) / variants_per_bucket)
    bucket_bits = math.ceil(math.log2(num_buckets))
    ball = _Ball.split(flip_masks, bucket_bits)
    broadcast_ball = fingerprints.sparkSession.sparkContext.broadcast(tuple(ball))

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(
            *_find_candidate_pairs(bucket, _Ball(*broadcast_ball.value)), max_distance
        )

    # Rows are small but expensive to process, so Spark must not coalesce these partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    base_bucket = _xor_fold(F.col("fingerprint"), bucket_bits).alias("home")
    edges = (
        fingerprints.select("fingerprint", base_bucket)
        .repartition(num_partitions, "fingerprint")
        .select("*", F.posexplode(F.lit(ball.moves)).alias("part", "move"))
        .select(
            F.col("home").bitwiseXOR(F.col("move")).alias("bucket"),
            "fingerprint",
            "part",
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "source long, target long")
    )
    return connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash = partial(_simhash, shingle_words=shingle_words)
    encoded = F.col("text").cast("binary")
    fingerprint = build_udf_column(
        documents.sparkSession, lambda: simhash, "long", encoded
    )
    return checkpoint(
        documents.select(document_key(), fingerprint.alias("fingerprint"))
    )


def _simhash(encoded: bytes | None, shingle_words: int) -> int:
    # On bytes, lower() and split() recognize only ASCII letters and whitespace.
    words = (encoded or b"").lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key of its component's representative document.

    The representative has the smallest id, and ``is_leading`` marks its fingerprint. Identical
    fingerprints are deduplicated first.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    )
    components = find_fingerprint_components(distinct, max_distance).join(
        distinct, "fingerprint"
    )
    with_representatives = with_group_totals(
        components, ["component"], F.min("own").alias("first")
    )
    representative = F.coalesce("first", "own")
    return distinct.join(
        with_representatives.select("fingerprint", "first"), "fingerprint", "left"
    ).select(
        "fingerprint",
        representative["key"].alias("leader"),
        (representative == F.col("own")).alias("is_leading"),
    )


def _deduplicate_by_key(packed: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tie_breaker()))
    return (
        packed.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
    )


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    bits = [1 << position for position in range(_BITS)]
    masks = (
        sum(set_bits) for n in range(radius + 1) for set_bits in combinations(bits, n)
    )
    return np.fromiter(masks, np.uint64)


def _xor_fold(bits: Column, width: int) -> Column:
    slices = [F.shiftrightunsigned(bits, start) for start in range(0, _BITS, width)]
    return reduce(lambda acc, x: acc.bitwiseXOR(x), slices).bitwiseAND(2**width - 1)


class _Ball(NamedTuple):
    """The flip masks of a Hamming ball, grouped by bucket offset.

    Group i has ``sizes[i]`` masks, each of which XORs the bucket id with ``moves[i]``.
    """

    flips: np.ndarray
    moves: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def split(cls, flip_masks: np.ndarray, bucket_bits: int) -> "_Ball":
        slices = [flip_masks >> start for start in range(0, _BITS, bucket_bits)]
        bucket_offsets = (np.bitwise_xor.reduce(slices) % 2**bucket_bits).astype(
            np.int64
        )
        order = np.argsort(bucket_offsets)
        groups = np.unique(bucket_offsets[order], return_index=True, return_counts=True)
        return cls(flip_masks[order], *groups)


def _find_candidate_pairs(
    bucket: pa.Table, ball: _Ball
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    This preserves connectivity: if the variant is the midpoint of a near-duplicate pair, the
    nearest fingerprint is within the distance threshold of both members.
    """
    group_ids = bucket["part"].to_numpy()
    row_indices, mask_indices = expand_ranges(
        ball.starts[group_ids], ball.sizes[group_ids]
    )
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)[row_indices]
    variants = fingerprints ^ ball.flips[mask_indices]

    sorted_variants = np.sort(variants)
    shared_variants = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    is_shared = pc.is_in(pa.array(variants), shared_variants).to_numpy(
        zero_copy_only=False
    )
    fingerprints = fingerprints[is_shared]
    variants = variants[is_shared]

    order = np.lexsort(
        (fingerprints, np.bitwise_count(fingerprints ^ variants), variants)
    )
    fingerprints = fingerprints[order]
    variants = variants[order]
    return fingerprints[np.searchsorted(variants, variants)], fingerprints


def _verify_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> pa.Table:
    """Keep pairs within ``max_distance``, reduced to at most one outgoing edge per fingerprint."""
    is_match = np.bitwise_count(left ^ right) <= max_distance
    fingerprints, endpoints = np.unique(
        np.stack([left[is_match], right[is_match]]), return_inverse=True
    )
    fingerprints = fingerprints.view(np.int64)
    roots = fingerprints[
        label_components(endpoints[0], endpoints[1], len(fingerprints))
    ]
    return pa.table(
        {
            "source": fingerprints[fingerprints != roots],
            "target": roots[fingerprints != roots],
        }
    )
