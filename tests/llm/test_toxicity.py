import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rimeway.llm.jobs import toxicity_scores
from rimeway.llm.tables import read_corpus_table
from rimeway.llm.toxicity import (
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    create_corpus_df,
    add_conflicting_columns,
)

# These insults are made up for the test.
INSULTS = ["grumblewort", "snarfed", "snarfing", "snarfer", "blurg"]
VOCABULARY = generate_text(0, 300).split()


def reference_segments(scores, offset=0):
    """Find the top-scoring segment (shortest on ties) by brute force, then recurse on each side."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda x: (sum(scores[x[0] : x[1]]), x[0] - x[1]), default=(0, 0)
    )
    if (best_score := sum(scores[start:end])) <= 0:
        return []
    left = reference_segments(scores[:start], offset)
    right = reference_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, best_score), *right]


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def generate_clean_text(seed, word_count):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=word_count))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    insults = [
        " ".join(rng.sample(INSULTS, 3)) if n % 8 == 0 else "" for n in range(600)
    ]
    rows = [
        (n, f"{generate_clean_text(n, 40)} {insult}")
        for n, insult in enumerate(insults)
    ]
    labels = [(n, 1, int(bool(insult))) for n, insult in enumerate(insults)]
    edge_case_rows = [
        (700, None),
        (701, ""),
        (None, "blurg"),
        rows[0],
        (702, "unlabelled"),
    ]
    edge_case_labels = [
        (700, 1, 1),
        (701, 1, 0),
        (None, 1, 0),
        (702, None, None),
        (0, 1, 0),
        (999, 1, 1),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows + edge_case_rows), "toxic", "fold"
    )
    return train_toxicity_model(
        documents_df, create_corpus_df(spark, "labels", labels + edge_case_labels)
    )


def test_detects_toxic_passages_at_any_position(spark, model):
    toxic_text = "Grumblewort, blurg SNARFED"
    rows = [
        (1, None),
        (2, ""),
        (None, generate_clean_text(1001, 200_000)),
        (4, f"{toxic_text}! {generate_clean_text(1002, 200_000)} {toxic_text}"),
        (5, "you snarfable snarfish blurg"),
        (5, "you snarfable snarfish blurg"),
    ]
    scored_rows = score_toxicity(
        add_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    passages = [
        [row.text[span.start : span.end] for span in row.passages]
        for row in scored_rows
    ]
    assert passages == [
        [],
        [],
        [],
        [toxic_text, toxic_text],
        *[["snarfable snarfish blurg"]] * 2,
    ]
    assert (
        0 < scored_rows[0].score == scored_rows[1].score == scored_rows[2].score < 0.05
    )
    assert (
        0.5 < scored_rows[3].score <= 1
        and 0.5 < scored_rows[4].score == scored_rows[5].score <= 1
    )
    assert_conflicting_columns_preserved(scored_rows)


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    rows = [
        (word_count, f"blurg grumblewort snarfer {generate_clean_text(7, word_count)}")
        for word_count in (10, 1000)
    ]
    short_doc, long_doc = score_toxicity(
        create_documents_df(spark, rows), model
    ).collect()
    assert short_doc.passages[0].p_value < long_doc.passages[0].p_value < 0.05
    assert short_doc.score > long_doc.score


def test_handles_empty_tables(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0
    documents_df = create_documents_df(spark, [(1, "blurg")])
    untrained_model = train_toxicity_model(
        documents_df, create_corpus_df(spark, "labels", [])
    )
    [row] = score_toxicity(documents_df, untrained_model).collect()
    assert row.passages == [] and row.score < 0.3


def test_job_exceeds_f1_threshold_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.7
