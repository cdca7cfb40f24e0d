import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rimeway.llm.tables import read_corpus_table
from rimeway.llm.token_counts import (
    PRE_TOKEN_PATTERN,
    _count_text_tokens,
    _apply_text_edits,
    _LeafTokenCounter,
    apply_edits,
    count_tokens,
    load_ranks,
)
from rimeway.sources.tables import literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

EDITS_SCHEMA = (
    "text string, edits array<struct<offset: int, deleted: int, inserted: string>>"
)


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def plain_count(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def counter(ranks):
    return _LeafTokenCounter(ranks, leaf_chars=2)


TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "re",
    "ll",
    "12",
    ".",
    "é",
    "漢",
    "\xa0",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(max_examples=500, deadline=None)
@given(
    TEXTS, st.lists(st.tuples(st.integers(0, 50), st.integers(0, 8), TEXTS), max_size=6)
)
def test_token_tree_stays_consistent_after_edits(counter, plain_count, text, edits):
    token_count, tree = _count_text_tokens(counter, text)
    assert token_count == plain_count(text)
    for offset, deleted, inserted in edits:
        edit = {"offset": offset, "deleted": deleted, "inserted": inserted}
        expected = text[:offset] + inserted + text[offset + deleted :]
        text, token_count, tree, _ = _apply_text_edits(counter, text, tree, [edit])
        assert (text, token_count) == (expected, plain_count(expected))
        nodes = np.frombuffer(tree, "<i4").reshape(-1, 2)
        assert (nodes[1 : len(nodes) // 2] == nodes[2::2] + nodes[3::2]).all()


def test_persisted_token_tree_avoids_full_reencoding(
    spark, ranks, plain_count, tmp_path
):
    text = generate_text(1, 150_000)
    edits = [(500_000, 3, " word's "), (len(text) + 5, 0, "!")]
    counts_df = count_tokens(literal_table(spark, [(text, edits)], EDITS_SCHEMA), ranks)
    counts_df.write.parquet(f"{tmp_path}/t")
    [row] = apply_edits(spark.read.parquet(f"{tmp_path}/t"), ranks).collect()
    assert row.text == f"{text[:500_000]} word's {text[500_003:]}!"
    assert row.n_tokens == plain_count(row.text)
    assert row.reencoded_chars < 1200


def test_handles_edge_case_rows_and_edits(spark, ranks, plain_count):
    cases = [
        (None, None, None),
        (None, [(0, 0, "new")], "new"),
        ("", [], ""),
        ("all gone", [(-3, 99, None)], ""),
        ("ab", [(1, 0, "1"), (1, 0, "2")], "a21b"),
        ("ab", [(1, 0, "1"), (1, 0, "2")], "a21b"),
        ("<|endoftext|>", [None, (None, None, None), (2, -1, "")], "<|endoftext|>"),
    ]
    input_df = add_conflicting_columns(
        literal_table(spark, [case[:2] for case in cases], EDITS_SCHEMA), "n_tokens"
    )
    counts_df = count_tokens(input_df, ranks)
    assert [row.n_tokens for row in counts_df.collect()] == [
        plain_count(case[0]) for case in cases
    ]

    expected = [(text, plain_count(text)) for _, _, text in cases]
    for tree_col in (F.col("token_tree"), F.lit(None).cast("binary"), F.lit(bytes(16))):
        edited_rows = apply_edits(
            counts_df.withColumn("token_tree", tree_col), ranks
        ).collect()
        assert [(row.text, row.n_tokens) for row in edited_rows] == expected
        assert_conflicting_columns_preserved(edited_rows)
    assert count_tokens(create_documents_df(spark, []), ranks).count() == 0


def test_counts_oversized_pre_token(spark, ranks, plain_count):
    rows = [(1, "a" * 2**20), (2, " " * 2**20)]
    result_rows = count_tokens(create_documents_df(spark, rows), ranks).collect()
    assert [row.n_tokens for row in result_rows] == [
        2**10 * plain_count(text[:1024]) for _, text in rows
    ]


def test_counts_match_tiktoken_on_sample_documents(
    spark, ranks, plain_count, sample_dir
):
    rows = count_tokens(
        read_corpus_table(spark, sample_dir, "documents"), ranks
    ).collect()
    assert all(row.n_tokens == plain_count(row.text) for row in rows)
