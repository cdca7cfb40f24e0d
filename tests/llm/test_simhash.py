import random
import re
import string
from collections import Counter

import pytest
import xxhash

from rimeway.llm.jobs import near_duplicates
from rimeway.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from rimeway.llm.tables import read_corpus_table
from rimeway.sources.tables import literal_table
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join("01"[2 * bits[n::64].count("1") > len(shingles)] for n in range(64)), 2
    )


def reference_connected_components(fingerprints, max_distance):
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.append(frozenset(component))
    return components


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "variants_per_bucket"), [(2, 4000), (3, 3000), (4, 10**6)]
)
def test_hamming_distance_components_match_brute_force(
    spark, distance, variants_per_bucket
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        flip_positions = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << position for position in flip_positions)
        )
    dense_cluster = {fingerprints[5] ^ rng.getrandbits(10) for _ in range(150)}
    rows = [[to_signed_int64(bits)] for bits in {*fingerprints, *dense_cluster}]

    actual = {}
    fingerprints_df = literal_table(spark, rows, "fingerprint long")
    for row in find_fingerprint_components(
        fingerprints_df, distance, variants_per_bucket
    ).collect():
        actual.setdefault(row.component, set()).add(row.fingerprint % 2**64)
    expected = {
        group
        for group in reference_connected_components(
            {*fingerprints, *dense_cluster}, distance
        )
        if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_job_matches_all_pairs_reference(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in documents}
    expected = []
    for group in reference_connected_components(fingerprints.values(), 3):
        member_ids = [doc_id for doc_id, bits in fingerprints.items() if bits in group]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert sorted(near_duplicates(spark, sample_dir).collect()) == sorted(expected)
    assert len(expected) > len({component_id for _, _, component_id in expected})


LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_DOCUMENTS = [
    (9, None),
    (7, ""),
    (8, " \n"),
    (1, "One"),
    (2, "ONE\t"),
    (3, "É two"),
    (4, "é two"),
    # With two shingles, the majority vote ties on every bit where their hashes differ.
    (5, "a b c d"),
    (5, "a b c d"),
    (5, "a b c d", "de"),
    (None, "a b c d"),
    (None, "alone without an id"),
    (None, "also alone and nameless"),
    (11, LONG_TEXT + " end"),
    (10, LONG_TEXT),
]


def test_assigns_components_to_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), "fingerprint", "component_id"
    )
    component_ids = [7, 7, 7, 1, 1, 3, 4, 5, 5, 5, 5, None, None, 10, 10]
    expected = [
        (row[0], to_signed_int64(reference_simhash(row[1])), n)
        for row, n in zip(EDGE_CASE_DOCUMENTS, component_ids)
    ]
    assert Counter(
        map(tuple, find_near_duplicate_groups(documents_df).collect())
    ) == Counter(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    deduped_rows = drop_near_duplicates(
        add_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), "fingerprint"
        )
    ).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [7, 1, 3, 4, 5, None, None, 10]
    )
    assert [row.lang for row in deduped_rows if row.doc_id == 5] == ["de"]
    assert_conflicting_columns_preserved(deduped_rows, "fingerprint")


def test_partially_deduplicates_skewed_key_before_shuffle(spark, configure, capsys):
    for setting in LARGE_DATA_CONF.items():
        configure(*setting)
    rows = [(1, "again and again", f"{n:04}") for n in range(3000)] + [
        (2, generate_text(2, 30))
    ]
    deduped_df = drop_near_duplicates(create_documents_df(spark, rows).repartition(4))
    assert sorted((row.doc_id, row.lang) for row in deduped_df.collect()) == [
        (1, "0000"),
        (2, "en"),
    ]
    deduped_df.explain()
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", capsys.readouterr().out
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
