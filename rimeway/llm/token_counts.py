"""Incremental token counting that avoids re-encoding a whole document after each edit.

Byte-level BPE first splits text into pre-tokens and never merges across them. Each document stores
a segment tree whose leaves are short runs of whole pre-tokens and whose internal nodes hold the
character and token counts of their subtrees. An edit locates the affected leaves by character
offset, re-encodes only those, and propagates the changes to the root. The count always matches
that of a full re-encode.
"""

import base64
import math
import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.llm.batches import build_udf_column

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRE_TOKEN = regex.compile(PRE_TOKEN_PATTERN)

# These character pairs always mark a pre-token boundary, regardless of the surrounding text.
_SAFE_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s|(?<=[\p{L}\p{N}])[^\p{L}\p{N}]")

_PRE_TOKEN_CACHE_SIZE = 2**18
_CHARS, _TOKENS = 0, 1

Ranks = dict[bytes, int]


def load_ranks(path: str | None = None) -> Ranks:
    """Load a ``.tiktoken`` vocabulary, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``.

    The file is read on the driver, so executors don't need a copy.
    """
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, vocab_path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def count_tokens(
    documents: DataFrame, ranks: Ranks, leaf_chars: int = 256
) -> DataFrame:
    """Add ``n_tokens`` and a binary ``token_tree`` for each full ``text``, without a shuffle.

    Store the tree with the text for use by ``apply_edits``; it takes at most 32 bytes per
    ``leaf_chars`` characters. Null or empty text has 0 tokens, special token names are treated as
    ordinary text, and duplicate texts get the same count. Text length is unlimited. Other columns
    are preserved unless they share a name with an output column. Empty input gives empty output.
    """
    schema = "tokens long, tree binary"
    result = _build_counter_column(
        documents, ranks, leaf_chars, _count_text_tokens, schema, "text"
    )
    return documents.withColumns(
        {"n_tokens": result["tokens"], "token_tree": result["tree"]}
    )


def apply_edits(documents: DataFrame, ranks: Ranks, leaf_chars: int = 256) -> DataFrame:
    """Update ``text``, ``token_tree`` and ``n_tokens`` from ``edits``, and add ``reencoded_chars``.

    ``edits`` is an array of (``offset``, ``deleted``, ``inserted``): a zero-based code point
    offset, the number of code points to delete, and the text to insert. Edits apply sequentially,
    so a later insertion at the same offset appears earlier in the text. Ranges are clamped to the
    text, null fields default to 0 or empty, and null text stays null only if it has no edits. The
    tree is rebuilt if it is null or its character count differs from the text length.
    """
    schema = "text string, tokens long, tree binary, reencoded long"
    edits = F.transform(
        "edits", lambda x: F.struct(x["offset"], x["deleted"], x["inserted"])
    )
    edits = edits.cast("array<struct<offset: long, deleted: long, inserted: string>>")
    args = ("text", "token_tree", edits)
    result = _build_counter_column(
        documents, ranks, leaf_chars, _apply_text_edits, schema, *args
    )
    field_by_column = {"text": "text", "n_tokens": "tokens", "token_tree": "tree"}
    columns = {name: result[field] for name, field in field_by_column.items()}
    return documents.withColumns(columns | {"reencoded_chars": result["reencoded"]})


def _build_counter_column(
    documents: DataFrame,
    ranks: Ranks,
    leaf_chars: int,
    row_fn: Callable,
    return_type: str,
    *args,
) -> Column:
    if leaf_chars < 1:
        raise ValueError("a leaf has at least one character")
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)

    def build_row_fn():
        return partial(row_fn, _LeafTokenCounter(broadcast_ranks.value, leaf_chars))

    return build_udf_column(documents.sparkSession, build_row_fn, return_type, *args)


class _LeafTokenCounter:
    """Splits text into leaves and counts their tokens, tracking total work in ``encoded_chars``."""

    def __init__(self, ranks: Ranks, leaf_chars: int) -> None:
        encoder = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._tokens = lru_cache(_PRE_TOKEN_CACHE_SIZE)(
            lambda x: len(encoder.encode_ordinary(x))
        )
        self.leaf_chars = leaf_chars
        self.encoded_chars = 0

    def leaves(self, text: str, min_chars: int = 0) -> np.ndarray:
        """Return character and token counts per leaf. Only the last leaf may be undersized."""
        self.encoded_chars += len(text)
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(
                text, start + max(min_chars, self.leaf_chars)
            )
            end = boundary.start() if boundary else len(text)
            pre_tokens = _PRE_TOKEN.findall(text[start:end], concurrent=False)
            # Bypass the cache for oversized leaves, whose huge pre-tokens would only bloat it.
            count = (
                self._tokens
                if end - start < 8 * self.leaf_chars
                else self._tokens.__wrapped__
            )
            leaves.append((end - start, sum(map(count, pre_tokens))))
            start = end
        return np.array(leaves, "<i4").reshape(-1, 2)


def _build_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a segment tree array: root at 1, children of n at 2n and 2n + 1, and leaves last."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * width, 2), "<i4")
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = (
            tree[width : 2 * width : 2] + tree[width + 1 : 2 * width : 2]
        )
        width //= 2
    return tree


def _find_leaf(tree: np.ndarray, offset: int) -> tuple[int, int]:
    """Return the node index and start offset of the leaf containing the character at ``offset``."""
    node, start = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if offset >= start + (left_chars := int(tree[node, _CHARS])):
            node, start = node + 1, start + left_chars
    return node, start


def _splice(
    counter: _LeafTokenCounter,
    tree: np.ndarray,
    text: str,
    start: int,
    end: int,
    inserted: str,
) -> np.ndarray:
    """Return the updated tree after replacing ``text[start:end]`` with ``inserted``.

    The re-encoded region includes one character of context on each side. This leaves the character
    pairs at its edges unchanged, so they remain valid pre-token boundaries.
    """
    first, first_start = _find_leaf(tree, max(start - 1, 0))
    last, last_start = _find_leaf(tree, max(min(end, len(text) - 1), 0))
    region = (
        text[first_start:start]
        + inserted
        + text[end : last_start + int(tree[last, _CHARS])]
    )

    nodes = range(first, last + 1)
    chars_per_leaf = math.ceil(len(region) / len(nodes))
    if chars_per_leaf > 4 * counter.leaf_chars:
        parts = [tree[len(tree) // 2 : first], counter.leaves(region), tree[last + 1 :]]
        leaves = np.concatenate(parts)
        return _build_tree(leaves[leaves[:, _CHARS] > 0])

    leaves = counter.leaves(region, chars_per_leaf)
    for index, node in enumerate(nodes):
        delta = (leaves[index] if index < len(leaves) else 0) - tree[node]
        tree[[node >> shift for shift in range(node.bit_length())]] += delta
    return tree


def _count_text_tokens(
    counter: _LeafTokenCounter, text: str | None
) -> tuple[int, bytes]:
    tree = _build_tree(counter.leaves(text or ""))
    return int(tree[1, _TOKENS]), tree.tobytes()


def _apply_text_edits(
    counter: _LeafTokenCounter,
    text: str | None,
    stored: bytes | None,
    edits: list[dict] | None,
) -> tuple[str | None, int, bytes, int]:
    encoded_before = counter.encoded_chars
    tree = np.frombuffer(stored, "<i4").reshape(-1, 2).copy() if stored else None
    if tree is None or tree[1, _CHARS] != len(text or ""):
        tree = _build_tree(counter.leaves(text or ""))
    for edit in edits or ():
        text = text or ""
        inserted = edit["inserted"] or ""
        start = min(max(edit["offset"] or 0, 0), len(text))
        end = min(start + max(edit["deleted"] or 0, 0), len(text))
        tree = _splice(counter, tree, text, start, end, inserted)
        text = text[:start] + inserted + text[end:]
    return (
        text,
        int(tree[1, _TOKENS]),
        tree.tobytes(),
        counter.encoded_chars - encoded_before,
    )
