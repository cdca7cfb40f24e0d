"""Word tokenization for the models and benchmark search: lowercased, with punctuation removed."""

import string
from itertools import batched

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models exclude longer words, so limiting vocabulary size also bounds memory use.
MAX_KNOWN_WORD_LENGTH = 64

# Chinese and Japanese are written without spaces, so each of their letters is treated as a word.
_OTHER, _DIGIT, _MARK, _LETTER, _UNSPACED_LETTER = range(5)
_CHAR_CLASS_PATTERNS = {
    _DIGIT: r"\p{N}+",
    _MARK: r"\p{M}+",
    _LETTER: r"\p{L}+",
    _UNSPACED_LETTER: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]+",
}
# Unicode has no letters or digits beyond its first four planes.
_NUM_CODE_POINTS = 4 * 2**16


def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table by code point; lookups are 5x as fast as a regex."""
    characters = "".join(map(chr, range(_NUM_CODE_POINTS)))
    classes = np.full(_NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


_CHAR_CLASS_TABLE = _build_char_class_table()


def tokenize_words(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric words. Null text gives an empty list."""
    code_points, classes = _classify_code_points((text or "").lower())
    code_points = np.where(classes == _OTHER, ord(" "), code_points)
    if len(unspaced := np.flatnonzero(classes == _UNSPACED_LETTER)):
        code_points = np.insert(
            code_points, np.concatenate([unspaced, unspaced + 1]), ord(" ")
        )
    return _decode_and_split(code_points)


def word_spans(text: str) -> np.ndarray:
    """Return zero-based (start, end) code point offsets for each of ``tokenize_words(text)``."""
    _, classes = _classify_code_points(f" {text} ")
    in_word = classes != _OTHER
    is_joinable = (classes != _OTHER) & (classes != _UNSPACED_LETTER)
    is_break = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_break & in_word[1:])
    ends = np.flatnonzero(is_break & in_word[:-1])
    return np.column_stack([starts, ends])


def letter_runs(text: str | None) -> list[str]:
    """Return lowercase runs of letters, chunked to at most ``MAX_KNOWN_WORD_LENGTH`` characters."""
    code_points, classes = _classify_code_points((text or "").lower())
    if not (classes >= _LETTER).any():
        return []
    runs = _decode_and_split(np.where(classes >= _MARK, code_points, ord(" ")))
    if max(map(len, runs)) <= MAX_KNOWN_WORD_LENGTH:
        return runs
    return [
        "".join(chunk) for run in runs for chunk in batched(run, MAX_KNOWN_WORD_LENGTH)
    ]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def keep_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, keeping or dropping ties as a group.

    Only the count histogram is collected, which has fewer than sqrt(2n) rows for n occurrences.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows")).collect()
    cumulative_rows = 0
    for count, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.filter(F.col("count") > count)
    return counts


def _classify_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return code_points, _CHAR_CLASS_TABLE.take(code_points, mode="clip")


def _decode_and_split(code_points: np.ndarray) -> list[str]:
    return code_points.tobytes().decode("utf-32-le").split()
