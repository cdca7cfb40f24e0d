import pytest

from rimeway.llm.jobs import document_languages
from rimeway.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from rimeway.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

# Disjoint alphabets for two synthetic languages. "tututu" uses SOUTH letters but is labeled "north".
NORTH, SOUTH = "abcdefg", "stuvwxü"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, f"tututu {generate_text(n, 40, NORTH)}", "north") for n in range(30)]
    rows += [(n, generate_text(n, 30, SOUTH), "south") for n in range(30, 50)]
    rows += [
        (50, None, "north"),
        (51, "", "mute"),
        (52, "qqq qqq", None),
        (None, "abc", "north"),
    ]
    rows.append((53, "ab" * 500_000, "north"))
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows + rows[:3]), "feature"
    )
    return train_language_model(documents_df)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + ½ = ?", "und"),
        ("TUTUTU!", "north"),
        # The only known 6-gram belongs to "north", so there is no backoff to shorter n-grams.
        ("xsvtututuwsx", "north"),
        ("xsvwsx", "south"),
        ("Ü", "south"),
        (generate_text(100, 20, SOUTH), "south"),
        (generate_text(100, 20, SOUTH), "south"),
        (
            f"{generate_text(101, 20_000, NORTH)} {generate_text(102, 60_000, SOUTH)}",
            "south",
        ),
        # Every letter is out of vocabulary, so all languages tie.
        ("qqq кот", "north"),
    ]
    rows = [(None, text, "wrong") for text, _ in cases]
    predictions = identify_language(
        add_conflicting_columns(create_documents_df(spark, rows), "score"), model
    ).collect()
    assert model.languages == ["north", "south"]
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert [row.score for row in (*predictions[:3], predictions[-1])] == [0, 0, 0, 0]
    assert all(0.5 < row.score <= 1 for row in predictions[3:-1])
    assert_conflicting_columns_preserved(predictions)


def test_filter_drops_rejected_documents_and_preserves_others(spark, model):
    rows = [
        (1, "abc bad"),
        (1, "abc bad"),
        (2, "stu"),
        (3, None),
        (4, "123"),
        (5, "кот и abc"),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score", "lang_pred"
    )
    filtered_rows = filter_by_language(documents_df, model).collect()
    assert [row.doc_id for row in filtered_rows] == [1, 1, 2]
    assert_conflicting_columns_preserved(filtered_rows, "score", "lang_pred")
    south_df = filter_by_language(documents_df, model, languages=["south"])
    assert [row.doc_id for row in south_df.collect()] == [2]


def test_handles_empty_tables(spark, model):
    assert identify_language(create_documents_df(spark, []), model).count() == 0
    empty_model = train_language_model(create_documents_df(spark, []))
    documents_df = create_documents_df(spark, [(1, "abc"), (2, "123")])
    assert {
        row.lang_pred for row in identify_language(documents_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(documents_df, empty_model).collect()
    ] == [1]


def test_duplicates_do_not_shrink_training_sample(spark):
    words = sorted(set(generate_text(1, 300, NORTH).split()))
    rows = [(n, word, "north") for n, word in enumerate(words)]
    rows += [(n, word, "south") for n, word in enumerate(SOUTH)]
    duplicates = [rows[0], rows[-1], (None, None, "south")] * 1000

    def learn_vocabulary(rows):
        trained_model = train_language_model(
            create_documents_df(spark, rows), examples_per_language=50
        )
        return trained_model.features.keys() & {*words, *SOUTH}

    vocabulary = learn_vocabulary(rows + duplicates)
    assert vocabulary >= set(SOUTH) and 30 < len(vocabulary - set(SOUTH)) < 70
    assert vocabulary == learn_vocabulary(rows)


def test_model_size_is_bounded(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    small_model = train_language_model(
        documents_df, examples_per_language=30, max_entries=500
    )
    assert len(small_model.entry_gains) <= 1000 and len(small_model.languages) == 4


def test_job_classifies_held_out_documents_accurately(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97
