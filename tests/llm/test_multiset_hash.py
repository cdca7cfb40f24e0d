import pytest

from rimeway.llm.multiset_hash import (
    compare_versions,
    fingerprint_documents,
    update_fingerprints,
)
from rimeway.sources.tables import literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    add_conflicting_columns,
)


def lines(start, end):
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def compute_fingerprints(spark, texts):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "fingerprint"
    )
    rows = fingerprint_documents(documents_df).collect()
    assert_conflicting_columns_preserved(rows)
    return [bytes(row.fingerprint) for row in rows]


def test_fingerprints_match_exactly_when_multisets_are_equal(spark):
    groups = [
        [None, "", " \n\n"],
        ["a\nb", "a\nb", "b\na", " b\r\n\na\n"],
        ["a\nb\na", "a\na\nb"],
        ["a b"],
        ["A\nb"],
        [lines(0, 100_000), f"{lines(50_000, 100_000)}\n{lines(0, 50_000)}"],
        [lines(0, 100_001)],
    ]
    fingerprint_iter = iter(
        compute_fingerprints(spark, [text for group in groups for text in group])
    )
    fingerprints_by_group = [
        {next(fingerprint_iter) for _ in group} for group in groups
    ]
    assert [len(fingerprints) for fingerprints in fingerprints_by_group] == [1] * len(
        groups
    )
    assert len(set.union(*fingerprints_by_group)) == len(groups)
    assert fingerprints_by_group[0] == {bytes(512)}


def test_incremental_update_matches_full_rehash(spark):
    rows = [
        ("a\nb\nb", "b", "c\nd"),
        ("a", None, None),
        ("a", "a", None),
        (None, None, "x"),
    ]
    changes_df = literal_table(spark, rows, "text string, gone string, new string")
    updated_df = update_fingerprints(
        fingerprint_documents(changes_df).drop("text"), "gone", "new"
    )
    expected = compute_fingerprints(spark, ["d\nc\nb\na", "a", "", "x"])
    assert [bytes(row.fingerprint) for row in updated_df.collect()] == expected


def test_similarity_approximates_paragraph_overlap(spark):
    rows = [
        (lines(0, 400), lines(shift, 400 + shift)) for shift in (0, 1, 100, 200, 400)
    ]
    rows += [(None, ""), ("a", None)]
    comparison_df = compare_versions(
        literal_table(spark, rows, "text string, new string"), ["new"]
    )
    actual = comparison_df.collect()
    similarities = [row.new_likeness for row in actual]
    assert similarities == pytest.approx([1, 1, 0.75, 0.5, 0, 1, 0], abs=0.2)
    assert (
        similarities[0] == similarities[5] == 1 > similarities[1]
        and min(similarities) == 0
    )
    new_fingerprints = [bytes(row.new_fingerprint) for row in actual]
    assert new_fingerprints == compute_fingerprints(
        spark, [new_text for _, new_text in rows]
    )


def test_empty_input_produces_no_fingerprints(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
