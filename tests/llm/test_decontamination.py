import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rimeway.llm import decontamination
from rimeway.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)
from rimeway.llm.jobs import benchmark_leaks
from rimeway.llm.tables import read_corpus_table
from rimeway.llm.words import tokenize_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    create_corpus_df,
    add_conflicting_columns,
)


def reference_closest_match(item, window):
    column = list(range(len(item) + 1))
    best = (column[-1], 0)
    for end, word in enumerate(window, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_full_matrix(item, window):
    assert find_closest_passage(item, window) == reference_closest_match(item, window)


@pytest.mark.parametrize("max_index_words", [10**6, 100])
def test_finds_exactly_the_passages_within_max_edit_distance(spark, max_index_words):
    rng = random.Random(4)
    vocabulary = generate_text(0, 12).split()
    items = [
        rng.choices(vocabulary, k=size) for size in (5, 6, 9, 10, 14, 20, 33, 70, 80)
    ]
    texts = []
    for _ in range(120):
        passage = list(rng.choice(items))
        for _ in range(rng.randint(0, len(passage) // 3 + 1)):
            position = rng.randrange(len(passage))
            passage[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        padding = [rng.choices(vocabulary, k=rng.choice([0, 30])) for _ in range(2)]
        texts.append(padding[0] + passage + padding[1])

    benchmark_df = create_corpus_df(
        spark, "benchmark", list(enumerate(map(" ".join, items)))
    )
    documents_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    rows = find_leaks(
        documents_df, benchmark_df, max_index_words=max_index_words
    ).collect()
    for row in rows:
        distances = [
            reference_closest_match(item, texts[row.doc_id])[0] for item in items
        ]
        expected = [
            (n, distance)
            for n, distance in enumerate(distances)
            if distance <= len(items[n]) // 5
        ]
        assert [(leak.item_id, leak.distance) for leak in row.leaks] == expected
        for leak in row.leaks:
            passage = row.text[leak.start : leak.end].split()
            assert (
                reference_closest_match(items[leak.item_id], passage)[0]
                == leak.distance
            )
    assert 0 < sum(not row.leaks for row in rows) < len(rows) / 2


def test_handles_edge_case_documents_and_items(spark):
    item = "What is the capital of the moon?"
    null_id_item = "Nobody knows who asked this one"
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "Yes."),
        (None, null_id_item),
    ]
    reformatted_text = "Yes. WHAT is\nthe *capital* of the MOON"
    long_text = f"{generate_text(1, 200_000)} {item}"
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes."),
        (4, reformatted_text),
        (4, reformatted_text),
        (None, null_id_item),
    ]
    rows += [(6, long_text), (7, f"{item} {item}")]
    documents_df = add_conflicting_columns(create_documents_df(spark, rows), "leaks")
    benchmark_df = create_corpus_df(spark, "benchmark", items)

    assert [
        list(map(tuple, row.leaks))
        for row in find_leaks(documents_df, benchmark_df).collect()
    ] == [
        [],
        [],
        [(4, 0, 0, 3)],
        [(1, 0, 5, len(reformatted_text))],
        [(1, 0, 5, len(reformatted_text))],
        [(None, 0, 0, len(null_id_item))],
        [(1, 0, len(long_text) - len(item), len(long_text) - 1)],
        [(1, 0, 0, len(item) - 1)],
    ]
    clean_rows = drop_contaminated(documents_df, benchmark_df).collect()
    assert [row.doc_id for row in clean_rows] == [1, 2]
    assert_conflicting_columns_preserved(clean_rows, "leaks")


@pytest.mark.parametrize("max_index_words", [10**6, 100])
def test_reports_item_once_as_full_or_best_partial_match(spark, max_index_words):
    first_line = generate_text(1, 8)
    middle_line = generate_text(2, 30)
    last_line = generate_text(3, 7)
    full_item = f"{first_line}\n{middle_line}\n{last_line}"
    short_lines = [
        generate_text(4, 5),
        generate_text(5, 6),
        generate_text(6, 6),
        "a b c d",
        generate_text(7, 6),
        generate_text(8, 5),
    ]
    items = [
        (1, full_item),
        (1, full_item.replace("\n", " ")),
        (None, "\r\n".join(short_lines)),
    ]

    def replace_words(text, *positions):
        return " ".join(
            "other" if n in positions else word for n, word in enumerate(text.split())
        )

    contaminated_cases = [
        (full_item, 1, 0),
        (replace_words(full_item, 2, 4), 1, 2),
        (first_line, 1, 0),
        (replace_words(first_line, 3), 1, 1),
        (middle_line, 1, 0),
        ("\n".join(short_lines[1:3]), None, 0),
        ("\n".join(short_lines[n] for n in (0, 3, 5)), None, 0),
        ("\n".join(short_lines[n] for n in (3, 5)), None, 0),
    ]
    clean_passages = [last_line, replace_words(first_line, 2, 4), short_lines[1]]
    texts = [
        f"so {passage} then"
        for passage in [case[0] for case in contaminated_cases] + clean_passages
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_corpus_df(spark, "benchmark", items)

    rows = find_leaks(
        documents_df, benchmark_df, max_index_words=max_index_words
    ).collect()
    expected = [
        [(item_id, distance, 3, 3 + len(text))]
        for text, item_id, distance in contaminated_cases
    ]
    assert [list(map(tuple, row.leaks)) for row in sorted(rows)] == expected + [
        []
    ] * len(clean_passages)


@pytest.mark.parametrize("options", [{}, {"max_error_rate": 0.5, "max_index_words": 2}])
def test_short_items_match_only_whole_lines(spark, options):
    items = [(1, "Name the longest river."), (2, "Why?"), (3, "?")]
    benchmark_df = create_corpus_df(spark, "benchmark", items)
    cases = [
        ("Name the longest river.", [(1, 0, 0, 22)]),
        ("NAME the\nlongest river", [(1, 0, 0, 22)]),
        (
            "why not\r\n\r\n* Why? \r\nname the longest river\nwhy",
            [(1, 0, 20, 42), (2, 0, 13, 16)],
        ),
        ("Now name the longest river\nWhy not?", []),
        ("Name the longest road", []),
        ("Name the longest", []),
        ("?", []),
        (None, []),
    ]
    documents_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    rows = sorted(find_leaks(documents_df, benchmark_df, **options).collect())
    assert [list(map(tuple, row.leaks)) for row in rows] == [
        leaks for _, leaks in cases
    ]


def test_memory_is_bounded_when_items_share_a_prefix():
    prefix = "which of the following is"
    items = [f"{prefix} {generate_text(n, 19)}" for n in range(300)]
    word_hashes = list(map(decontamination._hash_words_signed, items))
    index = decontamination._build_ngram_index(
        pa.table({"item_id": range(300), "words": word_hashes}), 0.2
    )
    repeated_text = f"{prefix} it? " * 1000

    tracemalloc.start()
    leaks = decontamination._find_text_leaks(index, repeated_text + items[7])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert leaks == [(7, 0, len(repeated_text), len(repeated_text + items[7]))]
    assert peak_bytes < 100 * len(repeated_text)


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 10))]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_corpus_df(spark, "benchmark", rows)
        ).count()
        == 0
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_corpus_df(spark, "benchmark", [])
    )
    assert clean_df.count() == 1


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    def read_normalized_texts(table_name):
        rows = read_corpus_table(spark, sample_dir, table_name).collect()
        return {row[0]: f" {' '.join(tokenize_words(row.text))} " for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        n
        for n, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    contaminated_rows = (
        benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in contaminated_rows} == expected_ids
