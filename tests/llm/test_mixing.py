import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rimeway.llm.jobs import source_mixture
from rimeway.llm.mixing import _pivotal_sample_node, apply_mixture, plan_mixture
from rimeway.sources.tables import publish
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    add_conflicting_columns,
)


def make_sized_document(doc_id, num_words, source):
    return (doc_id, " ".join(["w"] * num_words), "en", source)


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_targets(plan):
    for rows in group_by_source(plan).values():
        sampled_words = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_words - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        sampling_rate = rows[0].target / max(1, rows[0].source_size)
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows if row.size)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights in code point order: "B" (5), "a" (2), "é" (1), null (5). Budget: 1.5 * 300 = 450 words.
    # In the first case only B is capped. In the second, redistribution also caps null and then a.
    rows = [
        make_sized_document(1, 10, "B"),
        make_sized_document(2, 70, "a"),
        make_sized_document(3, 70, "é"),
        make_sized_document(4, 150, None),
    ]
    plan = plan_mixture(
        create_documents_df(spark, rows), (5, 2, 1), budget=1.5
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 20, "a": 430 * 2 / 8, "é": 430 / 8, None: 430 * 5 / 8}
    )
    rows[3], rows[2] = make_sized_document(4, 100, None), make_sized_document(
        3, 120, "é"
    )
    plan = plan_mixture(
        create_documents_df(spark, rows), (5, 2, 1), budget=1.5
    ).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"B": 20, "a": 140, "é": 90, None: 200}
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        make_sized_document(n, rng.randint(1, 60), "hot" if n % 3 else f"s{n % 4}")
        for n in range(300)
    ]
    weights = {"hot": 9, "s0": 1, "s1": 1.5, "s2": 0.5}

    def collect_plan(documents_df):
        return sorted(
            plan_mixture(documents_df, weights, budget=1.1, fan_in=6).collect()
        )

    plan = collect_plan(create_documents_df(spark, rows))
    assert_near_targets(plan)
    assert {row.copies for row in group_by_source(plan)["s3"]} == {0}
    assert plan == collect_plan(create_documents_df(spark, rows[::-1]).repartition(5))


def test_pivotal_sampling_preserves_inclusion_probabilities_and_total_mass():
    word_counts = [40, 25, 10, 3]
    probabilities = [0.3, 0.8, 0.5, 0.1]
    mass = [size * probability for size, probability in zip(word_counts, probabilities)]
    rng = random.Random(2)
    inclusion_rates = [0.0] * 4
    num_trials = 3000
    for _ in range(num_trials):
        node = {
            "unit": [0, 1, 2, 3],
            "words": word_counts,
            "mass": mass,
            "is_open": [True] * 4,
        }
        sampled_rows = _pivotal_sample_node(
            pa.table(node | {"draw": [rng.random() for _ in word_counts]})
        ).to_pylist()
        assert sum(row["mass"] for row in sampled_rows) == pytest.approx(sum(mass))
        assert [row["is_open"] for row in sampled_rows].count(True) == 1
        assert all(
            row["mass"] in (0, row["words"])
            for row in sampled_rows
            if not row["is_open"]
        )
        for row in sampled_rows:
            inclusion_rates[row["unit"]] += row["mass"] / row["words"] / num_trials
    assert inclusion_rates == pytest.approx(probabilities, abs=0.03)


def test_plans_and_replicates_edge_case_rows(spark):
    long_document = make_sized_document(5, 300_000, "web")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "a\x0bb\xa0c"),
        (4, "x y"),
        (4, "x y"),
        long_document,
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "copies", "target"
    )
    plan_df = plan_mixture(documents_df, [1], budget=2)
    assert {
        row.doc_id: (row.size, row.copies, row.rows) for row in plan_df.collect()
    } == {
        **dict.fromkeys([1, 2, 3], (0, 0, 1)),
        None: (2, 2, 1),
        4: (2, 2, 2),
        5: (300_000, 2, 1),
    }
    mixed_rows = apply_mixture(documents_df, plan_df).collect()
    expected = {
        (doc_id, n): count
        for doc_id, count in [(None, 1), (4, 2), (5, 1)]
        for n in (1, 2)
    }
    assert Counter((row.doc_id, row.copy_no) for row in mixed_rows) == expected
    assert_conflicting_columns_preserved(mixed_rows, "copies", "target")


def test_rounds_copy_counts_per_row_for_duplicates(spark):
    rows = [(None, "a b c", f"lang{n}") for n in range(10)] + [(1, "d e")] * 20
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "extra", "rows", "tie"
    )
    plan_df = plan_mixture(documents_df, [1], budget=1.5)
    mixed_rows = apply_mixture(documents_df, plan_df).collect()
    assert Counter((row.doc_id, row.copy_no) for row in mixed_rows) == {
        (None, 1): 10,
        (None, 2): 5,
        (1, 1): 20,
        (1, 2): 10,
    }
    assert (
        len({row.lang for row in mixed_rows if (row.doc_id, row.copy_no) == (None, 2)})
        == 5
    )
    assert Counter(
        apply_mixture(documents_df.repartition(3), plan_df).collect()
    ) == Counter(mixed_rows)
    assert_conflicting_columns_preserved(mixed_rows, "extra", "rows", "tie")


def test_source_of_identical_rows_meets_target(spark, tmp_path):
    publish(
        create_documents_df(spark, [(7, "a b c")] * 150_001),
        str(tmp_path),
        "documents.parquet",
    )
    row_counts = dict(
        source_mixture(spark, str(tmp_path)).groupBy("taken").count().collect()
    )
    assert row_counts == {3: 75_001, 6: 75_000}


def test_empty_input_produces_empty_mixture(spark):
    documents_df = create_documents_df(spark, [])
    mixed_df = apply_mixture(documents_df, plan_mixture(documents_df, [1]))
    assert (mixed_df.columns, mixed_df.count()) == (
        [*documents_df.columns, "copy_no"],
        0,
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mixture(create_documents_df(spark, []), {"web": -1})


def test_job_samples_150_percent_of_corpus_size(spark, sample_dir):
    plan = source_mixture(spark, sample_dir).collect()
    assert_near_targets(plan)
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan)
    total_target = sum(rows[0].target for rows in group_by_source(plan).values())
    assert total_target == pytest.approx(1.5 * sum(row.size for row in plan))
