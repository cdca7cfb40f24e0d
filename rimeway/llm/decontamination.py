"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows k edits is split into k + 1 n-grams. Each edit affects at most one of them, so
any passage within k edits contains at least one n-gram unchanged. Documents are scanned for exact
n-gram matches, and the window around each match is verified with Myers' bit-parallel edit distance.
The filter has no false negatives.

An edit inserts, deletes or replaces one word. Case, punctuation and whitespace are ignored.

A document may contain only some lines of an item, for example after line deduplication. The parts
of an item are therefore searched for separately, each with its own edit distance threshold.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rimeway.functions.arrays import expand_ranges
from rimeway.llm.batches import build_udf_column
from rimeway.llm.rows import apply_sharded_index, pack_rows, unpack_rows
from rimeway.llm.words import word_spans, tokenize_words
from rimeway.sources.workspace import checkpoint

# An index uses about 20 bytes per word.
MAX_INDEX_WORDS = 10_000_000

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, start: int, end: int>>"
# Odd multiplier for the polynomial hash that combines word hashes into an n-gram hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = 0.2,
    min_item_words: int = 5,
    max_index_words: int = MAX_INDEX_WORDS,
    min_part_words: int = 8,
    long_line_chars: int = 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items (``item_id``, ``text``) in each document.

    An item of n words matches with up to ``floor(max_error_rate * n)`` edits. Each leak contains
    the item id, the minimum edit ``distance``, and the ``start`` and ``end`` of the matching
    passage as zero-based code point offsets. Ties go to the passage that ends first. Leaks are
    sorted by item id.

    A multi-line item also matches on any part of at least ``min_part_words`` words: a line, a group
    of consecutive shorter lines, or the text left after line deduplication removes lines of at
    least ``long_line_chars``. A partial match is reported only if the full item is not found, using
    the distance and passage of the part with the highest word count minus edit distance.

    Items with fewer than ``min_item_words`` words can appear in any text by chance, so they must
    match exactly and span complete lines or the entire text.

    Documents and items that are null or have no words never match. Duplicate items count once, and
    an item without an id is reported with a null id. Duplicate documents get the same leaks.
    Documents are never shuffled; a benchmark larger than ``max_index_words`` is processed in
    multiple passes. Texts are never truncated, all columns other than ``leaks`` are preserved, and
    empty input produces empty output.
    """
    if not 0 <= max_error_rate < 1 or min(min_item_words, min_part_words) < 1:
        raise ValueError(
            "the error rate must be from 0 to under 1, and a match needs a word"
        )
    spark = documents.sparkSession
    word_hashes = build_udf_column(
        spark, lambda: _hash_words_signed, "array<long>", "text"
    )
    hash_parts = partial(_hash_item_parts, min_part_words, long_line_chars)
    parts = build_udf_column(spark, lambda: hash_parts, "array<array<long>>", "text")
    unique_items = (
        benchmark.select(
            F.col("item_id").cast("long"),
            word_hashes.alias("words"),
            parts.alias("parts"),
        )
        .groupBy("item_id", "words")
        .agg(F.array_distinct(F.flatten(F.collect_set("parts"))).alias("parts"))
    )
    items = checkpoint(unique_items).filter(F.size("words") > 0)
    indexed_words = F.size("words") + F.size(F.flatten("parts"))
    total_words = items.agg(F.zeroifnull(F.sum(indexed_words))).first()[0]
    num_shards = math.ceil(total_words / max_index_words)

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards)) == shard
        )
        index = _build_ngram_index(
            shard_items.toArrow(), max_error_rate, min_item_words
        )
        broadcast_index = spark.sparkContext.broadcast(index)
        shard_leaks = build_udf_column(
            spark,
            lambda: partial(_find_text_leaks, broadcast_index.value),
            _LEAKS_SCHEMA,
            "row.text",
        )
        return df.withColumn("leaks", F.concat("leaks", shard_leaks))

    packed_df = pack_rows(documents).withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    leaks_df = apply_sharded_index(packed_df, num_shards, search_shard)
    return unpack_rows(leaks_df, leaks=F.sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return the rows with no leaks, unchanged. Accepts the same options as ``find_leaks``."""
    leaks_df = find_leaks(
        pack_rows(documents).select("row", "row.text"), benchmark, **match_options
    )
    return unpack_rows(leaks_df.filter(F.size("leaks") == 0))


def find_closest_passage(item: Sequence[int], window: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end offset of the best match of ``item`` in ``window``.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow items of any length.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)

    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, word in enumerate(window, 1):
        equal = word_masks.get(word, 0) | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _hash_words(text: str | None) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, tokenize_words(text))), np.uint64
    )


def _hash_words_signed(text: str | None) -> np.ndarray:
    return _hash_words(text).view(np.int64)


def _hash_item_parts(
    min_words: int, long_line_chars: int, text: str | None
) -> list[tuple[int, ...]]:
    """Return the word hashes of each item part that is long enough to rule out a chance match."""
    lines = (text or "").strip().split("\n")
    hashed_lines = [_hash_words_signed(line).tolist() for line in lines]
    short_indices = {
        i for i, line in enumerate(lines) if len(line.strip()) < long_line_chars
    }
    # The first and last lines survive deduplication if they share a line with other document text.
    last = len(hashed_lines) - 1
    dedup_variants = [
        [hashed_lines[i] for i in sorted(short_indices.union(boundary_indices))]
        for boundary_indices in ([], [0], [last], [0, last])
    ]
    parts = {
        tuple(chain(*part))
        for part in chain(_iter_line_groups(hashed_lines, min_words), dedup_variants)
    }
    total_words = sum(map(len, hashed_lines))
    return sorted(part for part in parts if min_words <= len(part) < total_words)


def _iter_line_groups(
    lines: list[list[int]], min_words: int
) -> Iterator[list[list[int]]]:
    """Yield each non-empty line with any preceding short lines needed to reach ``min_words``."""
    group = deque()
    for line in filter(None, lines):
        group.append(line)
        while sum(map(len, group)) - len(group[0]) >= min_words:
            group.popleft()
        yield list(group)
        if len(line) >= min_words:
            group.clear()


def _iter_ngram_hashes(
    words: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hashes of the n-grams starting at every word position."""
    hashes = words
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + words[length:]


def _build_ngram_index(
    items: pa.Table, max_error_rate: float, min_item_words: int = 1
) -> dict:
    """Build an index of item words and hash-sorted n-grams as plain arrays that any task can load.

    Any ``parts`` are indexed as additional items, and ``owners`` maps them to their parent items.
    """
    word_lists = items["words"].combine_chunks()
    parent_indices = np.arange(len(items))
    if "parts" in items.column_names:
        parts = items["parts"].combine_chunks()
        word_lists = pa.concat_arrays(
            [word_lists, parts.flatten().cast(word_lists.type)]
        )
        parent_indices = np.concatenate(
            [parent_indices, parts.value_parent_indices().to_numpy()]
        )
    words = word_lists.flatten().to_numpy().view(np.uint64)
    sizes = word_lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    is_short = sizes < min_item_words
    max_edits = np.where(is_short, 0, np.floor(sizes * max_error_rate + 1e-9)).astype(
        np.int64
    )

    item_idx, ngram_idx = expand_ranges(np.zeros_like(sizes), max_edits + 1)
    offsets, ends = (
        sizes[item_idx] * n // (max_edits[item_idx] + 1)
        for n in (ngram_idx, ngram_idx + 1)
    )
    lengths = set((ends - offsets).tolist())
    hashes = np.zeros(len(item_idx), np.uint64)
    for length, ngram_hashes in _iter_ngram_hashes(words, lengths):
        mask = ends - offsets == length
        hashes[mask] = ngram_hashes[starts[item_idx[mask]] + offsets[mask]]

    # Most document positions match no indexed n-gram; a Bloom filter rejects them without a search.
    bloom_filter = np.zeros(16 * len(hashes) + 1, bool)
    bloom_filter[hashes % len(bloom_filter)] = True
    entries = np.unique(np.rec.fromarrays([hashes, item_idx], names="hash,item"))
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "owners": parent_indices,
        "is_short": is_short,
        "extents": np.column_stack([starts, sizes, max_edits]),
        "words": words,
        "piece_lengths": lengths,
        "piece_hashes": entries["hash"].copy(),
        "piece_items": entries["item"].copy(),
        "maybe": bloom_filter,
    }


def _find_ngram_matches(index: dict, words: np.ndarray) -> dict[range, list[int]]:
    """Return the start positions of each exact n-gram match, keyed by its index entry range."""
    hits = defaultdict(list)
    for _, hashes in _iter_ngram_hashes(words, index["piece_lengths"]):
        positions = np.flatnonzero(index["maybe"][hashes % len(index["maybe"])])
        low = np.searchsorted(index["piece_hashes"], hashes[positions], "left")
        high = np.searchsorted(index["piece_hashes"], hashes[positions], "right")
        for hit in np.flatnonzero(low < high).tolist():
            hits[range(low[hit], high[hit])].append(int(positions[hit]))
    return hits


def _iter_candidates(
    index: dict, words: np.ndarray
) -> Iterator[tuple[int, Iterable[int]]]:
    """Yield each candidate item to verify, with the positions of its n-gram matches.

    Many items may share a prefix that occurs many times in a text. They share one position list,
    so memory grows with the text length plus the number of items rather than their product.
    """
    position_lists = defaultdict(list)
    for entries, positions in _find_ngram_matches(index, words).items():
        items = index["piece_items"][entries.start : entries.stop]
        for item in items[
            _has_enough_word_overlap(index, items, words, positions)
        ].tolist():
            position_lists[item].append(positions)
    return (
        (item, chain.from_iterable(lists)) for item, lists in position_lists.items()
    )


def _has_enough_word_overlap(
    index: dict, items: np.ndarray, words: np.ndarray, positions: list[int]
) -> np.ndarray:
    """Flag items that could match, counting one edit per word missing from the search windows."""
    starts, sizes, max_edits = index["extents"][items].T
    windows = _merge_search_windows(positions, int((sizes + max_edits).max()))
    window_words = np.sort(np.concatenate([words[low:high] for low, high in windows]))
    item_idx, word_idx = expand_ranges(starts, sizes)
    item_words = index["words"][word_idx]
    is_missing = (
        window_words.take(np.searchsorted(window_words, item_words), mode="clip")
        != item_words
    )
    return np.bincount(item_idx, is_missing) <= max_edits


def _merge_search_windows(positions: Iterable[int], radius: int) -> list[list[int]]:
    """Return the intervals within ``radius`` of each position, merging any that overlap."""
    windows = []
    for position in sorted(positions):
        low = max(0, position - radius)
        high = position + radius
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    return windows


def _find_closest_match(
    item: list[int], max_edits: int, words: np.ndarray, positions: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return the distance and start/end word offsets of the best match within ``max_edits``."""
    candidates = []
    for low, high in _merge_search_windows(positions, len(item) + max_edits):
        distance, length = find_closest_passage(item, words[low:high].tolist())
        candidates.append((distance, low + length))
    distance, end = min(candidates)
    if distance > max_edits:
        return None
    preceding_words = words[max(0, end - len(item) - max_edits) : end].tolist()
    _, length = find_closest_passage(item[::-1], preceding_words[::-1])
    return distance, end - length, end


def _line_word_offsets(text: str) -> set[int]:
    """Return the word offsets of each line start and of the end of the text."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    return {0, *np.searchsorted(word_spans(text)[:, 0], ends).tolist()}


def _find_exact_line_match(
    item: list[int], line_offsets: set[int], words: np.ndarray, positions: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return the distance and start/end word offsets of the first exact match on whole lines."""
    for start in sorted(positions):
        end = start + len(item)
        if (
            start in line_offsets
            and end in line_offsets
            and words[start:end].tolist() == item
        ):
            return 0, start, end
    return None


def _find_text_leaks(index: dict, text: str | None) -> list[tuple]:
    words = _hash_words(text)
    matches = defaultdict(list)
    line_offsets = None
    for item_idx, positions in _iter_candidates(index, words):
        offset, size, max_edits = index["extents"][item_idx].tolist()
        item = index["words"][offset : offset + size].tolist()
        if index["is_short"][item_idx]:
            line_offsets = line_offsets or _line_word_offsets(text)
            match = _find_exact_line_match(item, line_offsets, words, positions)
        else:
            match = _find_closest_match(item, max_edits, words, positions)
        if match:
            distance, start, end = match
            parent_idx = int(index["owners"][item_idx])
            matches[parent_idx].append(
                (item_idx != parent_idx, distance - size, distance, end, start)
            )

    leaks = []
    spans = word_spans(text) if matches else None
    for parent_idx, item_matches in matches.items():
        *_, distance, end, start = min(item_matches)
        item_id = index["item_ids"][parent_idx].as_py()
        leaks.append((item_id, distance, spans[start, 0], spans[end - 1, 1]))
    return leaks
