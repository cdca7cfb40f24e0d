"""Additive fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph is hashed to a vector of 256 lanes, and a text's fingerprint is the sum of those
vectors modulo 2^16. The result is order-independent, and inserting or deleting a paragraph adds or
subtracts its vector without reading the rest of the text. Half of the lanes are uniformly
distributed, which makes accidental collisions negligible but does not prevent adversarial ones.
The other half are +1 or -1 and form a random projection, so the inner product of two fingerprints
estimates how many paragraphs their texts share.

A paragraph is a line with surrounding whitespace trimmed; blank lines are ignored. Null or blank
text has the zero fingerprint, and a null fingerprint is treated as zero.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import shake_128
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from rimeway.llm.batches import build_udf_column

_LANE_DTYPE = np.dtype("<u2")
_UNIFORM_LANES = 128
_SIGN_LANES = 128
_UNIFORM_BYTES = _UNIFORM_LANES * _LANE_DTYPE.itemsize
_DIGEST_BYTES = _UNIFORM_BYTES + _SIGN_LANES // 8
_PARAGRAPHS_PER_BLOCK = 4096


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a binary ``fingerprint`` of each row's full ``text``, without a shuffle.

    Texts with the same multiset of paragraphs share a fingerprint, as do all null and blank texts.
    Text length is unlimited, all columns other than ``fingerprint`` are preserved, and empty input
    produces empty output. The same applies to ``update_fingerprints`` and ``compare_versions``.
    """
    fingerprint = build_udf_column(
        documents.sparkSession, lambda: _compute_fingerprint, "binary", "text"
    )
    return documents.withColumn("fingerprint", fingerprint)


def update_fingerprints(df: DataFrame, deleted: str, inserted: str) -> DataFrame:
    """Update ``fingerprint`` from the paragraphs in the ``deleted`` and ``inserted`` text columns.

    The cost depends only on the size of the change. Either text may be null. Updates commute, so
    deleting a paragraph that is not yet present is cancelled out by inserting it later.
    """
    input_columns = ("fingerprint", deleted, inserted)
    return df.withColumn(
        "fingerprint",
        build_udf_column(
            df.sparkSession, lambda: _update_fingerprint, "binary", *input_columns
        ),
    )


def compare_versions(documents: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Add ``fingerprint``, plus ``<version>_fingerprint`` and ``<version>_likeness`` per version.

    Each version names another text column. Its fingerprint is derived from that of ``text`` by
    deleting and inserting only the paragraphs that differ. The similarity score (likeness) is 1
    if and only if the fingerprints are equal, which includes two empty texts. Otherwise it
    estimates the Dice coefficient (twice the shared paragraphs divided by the total in both texts)
    from the fingerprints alone, with a standard error of about 0.09.
    """
    schema = "fingerprint binary, versions array<struct<fingerprint: binary, likeness: double>>"
    comparison = build_udf_column(
        documents.sparkSession,
        lambda: _compare_text_versions,
        schema,
        "text",
        *versions,
    )
    columns = {"fingerprint": comparison["fingerprint"]}
    for index, version in enumerate(versions):
        for field in ("fingerprint", "likeness"):
            columns[f"{version}_{field}"] = comparison["versions"][index][field]
    return documents.withColumns(columns)


def _split_paragraphs(text: str | None) -> list[str]:
    return list(filter(None, map(str.strip, (text or "").split("\n"))))


def _sum_paragraph_hashes(paragraphs: Iterable[str]) -> np.ndarray:
    total = np.zeros(_UNIFORM_LANES + _SIGN_LANES, _LANE_DTYPE)
    for block in batched(paragraphs, _PARAGRAPHS_PER_BLOCK):
        digest_bytes = b"".join(
            shake_128(text.encode()).digest(_DIGEST_BYTES) for text in block
        )
        digests = np.frombuffer(digest_bytes, np.uint8).reshape(len(block), -1)
        bit_counts = np.unpackbits(digests[:, _UNIFORM_BYTES:], axis=1).sum(
            axis=0, dtype=_LANE_DTYPE
        )
        total[:_UNIFORM_LANES] += (
            digests[:, :_UNIFORM_BYTES].view(_LANE_DTYPE).sum(axis=0, dtype=_LANE_DTYPE)
        )
        total[_UNIFORM_LANES:] += 2 * bit_counts - len(block)
    return total


def _compute_fingerprint(text: str | None) -> bytes:
    return _sum_paragraph_hashes(_split_paragraphs(text)).tobytes()


def _update_fingerprint(
    fingerprint: bytes | None, deleted: str | None, inserted: str | None
) -> bytes:
    delta = _sum_paragraph_hashes(_split_paragraphs(inserted)) - _sum_paragraph_hashes(
        _split_paragraphs(deleted)
    )
    return (
        delta
        if fingerprint is None
        else delta + np.frombuffer(fingerprint, _LANE_DTYPE)
    ).tobytes()


def _compare_text_versions(
    text: str | None, *versions: str | None
) -> tuple[bytes, list[tuple[bytes, float]]]:
    base_counts = Counter(_split_paragraphs(text))
    base_vector = _sum_paragraph_hashes(base_counts.elements())
    comparisons = []
    for version_counts in (Counter(_split_paragraphs(version)) for version in versions):
        deleted = (base_counts - version_counts).elements()
        inserted = (version_counts - base_counts).elements()
        version_vector = (
            base_vector
            - _sum_paragraph_hashes(deleted)
            + _sum_paragraph_hashes(inserted)
        )
        comparisons.append(
            (
                version_vector.tobytes(),
                _estimate_similarity(base_vector, version_vector),
            )
        )
    return base_vector.tobytes(), comparisons


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    a, b = (
        vector[_UNIFORM_LANES:].astype(np.int16).astype(float)
        for vector in (left, right)
    )
    # Adding 1 to the denominator keeps the similarity of unequal fingerprints below 1.
    return max(0.0, float(2 * (a @ b) / (a @ a + b @ b + 1)))
