"""Word-based language identification with character n-gram backoff.

A word in the vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known 6-grams, backing off to 5-grams and so on down to single letters.
A language that lacks a known feature gets a floor frequency just below the lowest in the model.
Scores are stored as gains over that floor, so the model is sparse and does not need an entry for
every combination of feature and language.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.functions.arrays import expand_ranges
from rimeway.llm.batches import build_udf_column
from rimeway.llm.rows import pack_rows, unpack_rows
from rimeway.llm.words import letter_runs, keep_most_frequent
from rimeway.operators.lookup import join_lookup
from rimeway.sources.workspace import checkpoint

UNDETERMINED = "und"

_NGRAM_LENGTHS = (6, 5, 4, 3, 2, 1)
# Prefix that distinguishes n-grams from whole words in the shared feature dictionary.
_NGRAM_MARKER = "#"


class LanguageModel(NamedTuple):
    """Sparse model where feature f has ``sizes[f]`` (language, gain) entries from ``starts[f]``.

    Languages are sorted by training word count in descending order.
    """

    languages: list[str]
    features: dict[str, int]
    starts: np.ndarray
    sizes: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray


def train_language_model(
    documents: DataFrame,
    examples_per_language: int = 10_000,
    max_entries: int = 300_000,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring duplicates and rows where either is null.

    Languages with more than ``examples_per_language`` distinct texts are downsampled to about that
    many by text hash. The model keeps the ``max_entries`` most frequent (language, word) pairs and
    the same number of (language, n-gram) pairs.
    """
    labelled_df = documents.select("lang", "text").dropna()
    distinct_texts = labelled_df.select("lang", F.xxhash64("text")).distinct()
    with_counts_df = join_lookup(
        labelled_df, distinct_texts.groupBy("lang").count(), ["lang"]
    )
    sampled_df = with_counts_df.where(
        F.pmod(F.xxhash64("text"), F.col("count")) < examples_per_language
    )

    tokens = build_udf_column(
        documents.sparkSession, lambda: letter_runs, "array<string>", "text"
    )
    occurrences = (
        sampled_df.select("lang", "text")
        .distinct()
        .select("lang", tokens.alias("words"))
        .select(
            "lang", F.lit(0).alias("kind"), F.explode_outer("words").alias("feature")
        )
    )
    word_counts = checkpoint(
        occurrences.groupBy("lang", "kind", "feature").count()
    ).dropna()
    ngram_counts = checkpoint(_count_ngrams(word_counts))
    entries = _top_feature_frequencies(word_counts, max_entries).unionByName(
        _top_feature_frequencies(ngram_counts, max_entries)
    )
    return _build_model(entries.toArrow().to_pandas())


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on each row's text.

    The score is the top language's normalized likelihood times the fraction of words with a known
    feature, so an unknown script scores 0. Ties go to the language with more training words. The
    result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Duplicate texts get the same prediction, and texts are never truncated. All other
    columns are preserved, and empty input produces empty output.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def build_predictor():
        return partial(_predict_language, LanguageModel(*broadcast_model.value))

    prediction = build_udf_column(
        spark, build_predictor, "lang string, score double", "text"
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return rows, unchanged, that reach ``min_score`` in one of ``languages`` (default: any).

    If the model has no languages to predict, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(
        pack_rows(documents).select("row", "row.text"), model
    )
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return unpack_rows(
        predictions.where(is_target_language & (F.col("score") >= min_score))
    )


def _count_ngrams(words: DataFrame) -> DataFrame:
    """Count n-grams over distinct words, because out-of-vocabulary words resemble rare ones."""
    ngram_length = F.col("kind")
    padded = F.when(ngram_length > 1, F.format_string(" %s ", "feature")).otherwise(
        F.col("feature")
    )
    ngram = F.concat(
        F.lit(_NGRAM_MARKER), F.col("padded").substr(F.col("start"), ngram_length)
    )
    return (
        words.select(
            "lang", "feature", F.explode(F.lit(list(_NGRAM_LENGTHS))).alias("kind")
        )
        .select("lang", "kind", padded.alias("padded"))
        .where(F.length("padded") >= ngram_length)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("padded") - ngram_length + 1)),
        )
        .groupBy("lang", "kind", ngram.alias("feature"))
        .count()
    )


def _top_feature_frequencies(counts: DataFrame, max_entries: int) -> DataFrame:
    """Return the most frequent entries, each with the ``total`` count for its language and kind."""
    totals = counts.groupBy("lang", "kind").agg(F.sum("count").alias("total"))
    return keep_most_frequent(counts, max_entries).join(totals, ["lang", "kind"])


def _build_model(entries: pd.DataFrame) -> LanguageModel:
    frequency = entries["count"] / entries["total"]
    floor = frequency.groupby(entries["kind"]).transform("min") / 2
    word_totals = (
        entries["total"].where(entries["kind"] == 0, 0).groupby(entries["lang"]).max()
    )
    languages = word_totals.sort_values(ascending=False, kind="stable").index

    feature_ids, feature_names = pd.factorize(entries["feature"])
    order = np.argsort(feature_ids)
    sizes = np.bincount(feature_ids)
    return LanguageModel(
        languages=languages.tolist(),
        features={name: feature_id for feature_id, name in enumerate(feature_names)},
        starts=np.cumsum(sizes) - sizes,
        sizes=sizes,
        entry_languages=languages.get_indexer(entries["lang"])[order],
        entry_gains=np.log(frequency / floor).to_numpy(float)[order],
    )


def _longest_known_ngrams(features: dict[str, int], word: str) -> list[int]:
    """Return the feature ids of a word's known n-grams, using the largest n that has any."""
    for length in _NGRAM_LENGTHS:
        padded = f" {word} " if length > 1 else word
        ngrams = [
            _NGRAM_MARKER + padded[i : i + length]
            for i in range(len(padded) - length + 1)
        ]
        if feature_ids := [features[ngram] for ngram in ngrams if ngram in features]:
            return feature_ids
    return []


def _predict_language(model: LanguageModel, text: str | None) -> tuple[str, float]:
    words = letter_runs(text)
    if not words or not model.languages:
        return UNDETERMINED, 0.0

    word_ids = list(map(model.features.get, words))
    feature_ids = [word_id for word_id in word_ids if word_id is not None]
    weights = [1.0] * len(feature_ids)
    for word in (word for word, word_id in zip(words, word_ids) if word_id is None):
        if ngram_ids := _longest_known_ngrams(model.features, word):
            feature_ids += ngram_ids
            weights += [1 / len(ngram_ids)] * len(ngram_ids)

    feature_ids = np.array(feature_ids, int)
    feature_idx, entry_idx = expand_ranges(
        model.starts[feature_ids], model.sizes[feature_ids]
    )
    gains = model.entry_gains[entry_idx] * np.array(weights)[feature_idx]
    scores = np.bincount(model.entry_languages[entry_idx], gains, len(model.languages))
    # Words in a text are not independent, so treat n words as sqrt(n) observations.
    likelihoods = np.exp((scores - scores.max()) / np.sqrt(len(words)))
    coverage = round(sum(weights)) / len(words)
    return model.languages[scores.argmax()], float(coverage / likelihoods.sum())
