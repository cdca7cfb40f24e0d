"""Toxic passage detection using maximal-scoring segments, with calibrated document scores.

Each word is scored as its log-odds of coming from a toxic document minus a fixed penalty, so the
cumulative score falls over ordinary text and rises over toxic passages. The Ruzzo-Tompa algorithm
finds all maximal segments in linear time. In clean text of n words, the expected number of segments
scoring above s is about K * n * exp(-lambda * s), following Karlin-Altschul extreme-value
statistics. This gives each passage a p-value adjusted for document length. Significant passages are
aggregated into the document's evidence score.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.llm.batches import build_udf_column
from rimeway.llm.words import (
    MAX_KNOWN_WORD_LENGTH,
    keep_most_frequent,
    word_spans,
    tokenize_words,
)
from rimeway.sources.workspace import checkpoint

# Dirichlet priors back off from a word to its longest stem, then to each shorter stem, and finally
# to the corpus. An unseen inflection therefore inherits the estimate for its stem.
_STEM_LENGTHS = (3, 5, 7)
_STEM_MARKER = "-"

# Calibration uses out-of-fold word scores, so each example is scored as unseen data.
_NUM_FOLDS = 5
_ALL_FOLDS_INDEX = _NUM_FOLDS

# Pseudo-observations (evidence, toxic, count) that stabilize calibration with few or no labels.
_PRIOR_EXAMPLES = [(0.0, 0, 9), (3.0, 1, 1)]
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50

_WORD_CACHE_SIZE = 2**18

# Maps (text, fold) to (word count, maximal segments).
Scanner = Callable[[str | None, int], tuple[int, list[tuple]]]

_FINDINGS_SCHEMA = "evidence double, passages array<struct<start: int, end: int, score: double, p_value: double>>"


class ExponentialTail(NamedTuple):
    """Tail of clean segment scores: ``density * exp(-decay * s)`` segments per word exceed s."""

    decay: float
    density: float


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the segment score distribution, and logistic calibration coefficients."""

    word_scores: Broadcast
    tail: ExponentialTail
    significance: float
    intercept: float
    slope: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 250_000,
    prior_strength: float = 20.0,
    word_cost: float = 1.25,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``max_examples`` labels by ID hash and keeps the ``max_features`` most frequent
    words and stems. The prior has the weight of ``prior_strength`` documents. Words are
    deduplicated per document and texts per label, so duplicates don't skew the odds. Labels with a
    null ID or value are ignored, and conflicting labels resolve to toxic. A model trained without
    labels detects no passages.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    train_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    train_labels = train_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(train_labels), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    examples = checkpoint(labelled.select("text", "toxic").distinct()).withColumn(
        "fold", fold
    )

    spark = documents.sparkSession
    features, log_odds = _compute_log_odds(
        *_count_features(examples, max_features), prior_strength
    )
    word_scores = spark.sparkContext.broadcast(
        (features, (log_odds - word_cost).astype("float32"))
    )
    tail = _fit_tail(examples.filter(F.col("toxic") == 0), word_scores)

    evidence = _build_findings_column(
        spark, word_scores, tail, significance, F.col("fold")
    )["evidence"]
    binned = examples.select(F.round(evidence, 2).alias("evidence"), "toxic")
    coefs = _fit_logistic([*binned.groupBy("evidence", "toxic").count().collect()])
    return ToxicityModel(word_scores, tail, significance, *coefs)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    Each passage has zero-based ``start`` and ``end`` code point offsets, a ``score`` and a
    ``p_value``; score ties resolve to the shorter span. Scoring uses only the text and never
    truncates it, so duplicate texts get the same score. Null or empty text gets no passages and the
    minimum score. Other columns are preserved unless they share a name with an output column. Empty
    input gives empty output.
    """
    findings = _build_findings_column(
        documents.sparkSession,
        model.word_scores,
        model.tail,
        model.significance,
        F.lit(_ALL_FOLDS_INDEX),
    )
    probability = 1 / (1 + F.exp(-model.intercept - model.slope * findings["evidence"]))
    return documents.withColumns(
        {"score": probability, "passages": findings["passages"]}
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, end, score), in linear time (Ruzzo-Tompa).

    Each positive score starts a segment. It is merged with all segments back to the most recent one
    that starts at a lower cumulative score, provided that one also ends lower. ``lower`` is a back
    pointer to that segment, which avoids rescanning the same segments.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    segments: list[_Segment] = []
    for index in np.flatnonzero(scores > 0).tolist():
        start = index
        low = totals[index]
        high = totals[index + 1]
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            predecessor = segments[lower]
            del segments[lower:]
            start = predecessor.start
            low = predecessor.low
            lower = predecessor.lower
        segments.append(_Segment(start, index + 1, low, high, lower))
    return [
        (segment.start, segment.end, float(segment.high - segment.low))
        for segment in segments
    ]


class _Segment(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    lower: int


def _stems(word: str) -> list[str]:
    return [
        word[:length] + _STEM_MARKER for length in _STEM_LENGTHS if length < len(word)
    ]


def _longest_known_stem(features: dict[str, int], word: str) -> int:
    """Return the feature index of the longest known stem, or -1 for the corpus-level fallback."""
    return next(
        (features[stem] for stem in reversed(_stems(word)) if stem in features), -1
    )


def _distinct_features(text: str | None) -> list[str]:
    words = set(tokenize_words(text))
    stems = {stem for word in words for stem in _stems(word)}
    return [*(word for word in words if len(word) <= MAX_KNOWN_WORD_LENGTH), *stems]


def _count_features(
    examples: DataFrame, max_features: int
) -> tuple[list[str], np.ndarray]:
    """Return the most frequent features and their document frequencies by fold and label."""
    spark = examples.sparkSession
    features = build_udf_column(
        spark, lambda: _distinct_features, "array<string>", "text"
    )
    cell = (2 * F.col("fold") + F.col("toxic")).alias("cell")
    cell_counts = F.array(
        *(F.count_if(F.col("cell") == n).cast("int") for n in range(2 * _NUM_FOLDS))
    )
    counts = (
        examples.select(features.alias("features"), cell)
        .select(F.explode_outer("features").alias("feature"), "cell")
        .groupBy("feature")
        .agg(F.count("*").alias("count"), cell_counts.alias("cells"))
    )
    top_features = keep_most_frequent(
        checkpoint(counts).dropna(), max_features
    ).toArrow()
    flat_counts = top_features["cells"].combine_chunks().flatten().to_numpy()
    return top_features["feature"].to_pylist(), flat_counts.reshape(-1, _NUM_FOLDS, 2)


def _compute_log_odds(
    names: list[str], counts: np.ndarray, prior_strength: float
) -> tuple[dict[str, int], np.ndarray]:
    """Return feature indices and log-odds, with a row per held-out fold and then one for all data.

    The last column is all zeros and is used for out-of-vocabulary words.
    """
    features = {name: index for index, name in enumerate(names)}
    stripped_names = [name.removesuffix(_STEM_MARKER) for name in names]
    parents = np.array(
        [_longest_known_stem(features, name) for name in stripped_names], int
    )

    log_odds = np.empty((_NUM_FOLDS + 1, len(names) + 1))
    for fold in range(_NUM_FOLDS + 1):
        clean, toxic = counts[:, np.arange(_NUM_FOLDS) != fold].sum(axis=1).T
        toxic_rate = np.full(
            len(names) + 1, (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        )
        # Each iteration propagates the prior one level down the stem hierarchy.
        for _ in range(len(_STEM_LENGTHS) + 1):
            prior = prior_strength * toxic_rate[parents]
            toxic_rate[:-1] = (toxic + prior) / (toxic + clean + prior_strength)
        odds = toxic_rate / (1 - toxic_rate)
        log_odds[fold] = np.log(odds / odds[-1])
    return features, log_odds


def _build_scanner(features: dict[str, int], scores: np.ndarray) -> Scanner:
    @lru_cache(_WORD_CACHE_SIZE)
    def get_feature_index(word: str) -> int:
        return (
            features[word] if word in features else _longest_known_stem(features, word)
        )

    def scan(text: str | None, fold: int) -> tuple[int, list[tuple]]:
        indices = np.fromiter(map(get_feature_index, tokenize_words(text)), int)
        return len(indices), find_maximal_segments(scores[fold, indices])

    return scan


def _fit_tail(clean_examples: DataFrame, word_scores: Broadcast) -> ExponentialTail:
    """Fit an exponential distribution to clean examples' segment scores by maximum likelihood."""

    def summarize_segments(
        scan: Scanner, text: str | None, fold: int
    ) -> tuple[int, int, float]:
        num_words, segments = scan(text, fold)
        return num_words, len(segments), sum(score for _, _, score in segments)

    def build_row_fn():
        return partial(summarize_segments, _build_scanner(*word_scores.value))

    schema = "words long, segments long, score double"
    stats = build_udf_column(
        clean_examples.sparkSession, build_row_fn, schema, "text", "fold"
    )
    totals = (
        clean_examples.select(stats.alias("found"))
        .select("found.*")
        .groupBy()
        .sum()
        .first()
    )
    num_words, num_segments, total_score = (1 + (total or 0) for total in totals)
    # Round to remove floating-point differences caused by summation order.
    return ExponentialTail(
        decay=round(num_segments / total_score, 6), density=num_segments / num_words
    )


def _build_findings_column(
    spark: SparkSession,
    word_scores: Broadcast,
    tail: ExponentialTail,
    significance: float,
    fold: Column,
) -> Column:
    def build_row_fn():
        return partial(
            _find_significant_passages,
            _build_scanner(*word_scores.value),
            tail,
            significance,
        )

    return build_udf_column(spark, build_row_fn, _FINDINGS_SCHEMA, "text", fold)


def _find_significant_passages(
    scan: Scanner,
    tail: ExponentialTail,
    significance: float,
    text: str | None,
    fold: int,
) -> tuple[float, list[tuple]]:
    """Return the evidence score and the significant passages of a text.

    Evidence measures how far passages exceed the significance threshold, on a log scale. Segments
    just short of the threshold contribute slightly, so texts without passages can still be ranked.
    """
    num_words, segments = scan(text, fold)
    log_threshold = math.log(-math.log1p(-significance))
    excess, passages, spans = 0.0, [], None
    for start, end, score in segments:
        log_expected = math.log(tail.density * num_words) - tail.decay * score
        excess += np.logaddexp(0, log_threshold - log_expected)
        if log_expected < log_threshold:
            spans = word_spans(text) if spans is None else spans
            p_value = -math.expm1(-math.exp(log_expected))
            passages.append((spans[start, 0], spans[end - 1, 1], score, p_value))
    return math.log1p(excess), passages


def _fit_logistic(histogram: list[tuple]) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (evidence, toxic, count) rows by Newton's method."""
    evidence, toxic, weights = np.array(sorted([*histogram, *_PRIOR_EXAMPLES])).T
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        gradient = inputs.T @ (weights * (toxic - probs)) - _RIDGE_PENALTY * coefs
        hessian = (
            inputs.T * weights * probs * (1 - probs)
        ) @ inputs + _RIDGE_PENALTY * np.eye(2)
        coefs += np.linalg.solve(hessian, gradient)
    return float(coefs[0]), max(0.0, float(coefs[1]))
