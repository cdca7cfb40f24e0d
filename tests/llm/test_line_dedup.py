import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rimeway.llm.jobs import kept_lines
from rimeway.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    drop_seen_lines,
)
from rimeway.llm.line_runs import LineHashStore
from rimeway.sources.tables import literal_table
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    assert_conflicting_columns_preserved,
    assert_job_matches_sql,
    create_documents_df,
    add_conflicting_columns,
)

BOILERPLATE = "All rights are reserved."


def reference_line_dedup(rows, min_chars, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids)
        )

    return {
        n: [line for line in text.split("\n") if should_keep(n, line)]
        for n, text in rows
    }


@pytest.mark.parametrize(("min_documents", "batches"), [(2, 1), (3, 5)])
def test_batched_dedup_matches_single_pass(spark, min_documents, batches):
    rng = random.Random(batches)
    templates = [
        "line {}",
        "LINE {}\r",
        "\t line {}",
        "É ne {}",
        "é ne {}",
        "\xa0line {}",
        "{}",
        "",
    ]
    lines = [rng.choice(templates).format(rng.randrange(40)) for _ in range(500)]
    rows = [(7 * n - 100, "\n".join(lines[5 * n : 5 * n + 6])) for n in range(100)]
    expected = reference_line_dedup(rows, 7, min_documents)
    actual = deduplicate_lines(
        create_documents_df(spark, rows), 7, min_documents, batches
    ).collect()
    assert {
        row.doc_id: (row.kept_text, row.n_lines - row.n_dropped) for row in actual
    } == {
        doc_id: ("\n".join(expected_lines), len(expected_lines))
        for doc_id, expected_lines in expected.items()
    }


def test_handles_edge_case_rows(spark):
    rare_line = "A line that only two ids hold"
    rows = [
        (1, None),
        (2, ""),
        (None, BOILERPLATE),
        (3, f"{BOILERPLATE}\n" * 100_000 + "end"),
        (3, f"other\n{BOILERPLATE}"),
        (9, f"{BOILERPLATE}\n{BOILERPLATE}"),
        *[(4, rare_line)] * 3,
        (5, rare_line),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "dropped", "n_lines"
    )
    actual = deduplicate_lines(documents_df).collect()
    assert Counter(
        (row.doc_id, row.kept_text, row.n_lines, row.n_dropped) for row in actual
    ) == {
        (1, None, 1, 0): 1,
        (2, "", 1, 0): 1,
        (None, "", 1, 1): 1,
        (3, "end", 100_001, 100_000): 1,
        (3, "other", 2, 1): 1,
        (9, f"{BOILERPLATE}\n{BOILERPLATE}", 2, 0): 1,
        (4, rare_line, 1, 0): 3,
        (5, rare_line, 1, 0): 1,
    }
    assert_conflicting_columns_preserved(actual, "dropped")


def test_empty_input_produces_empty_output(spark):
    documents_df = create_documents_df(spark, [])
    deduped_df = drop_repeated_lines(documents_df)
    assert (deduped_df.columns, deduped_df.count()) == (documents_df.columns, 0)


def test_hash_store_compacts_resumes_and_joins_without_shuffle(spark, tmp_path, capsys):
    def open_store():
        return LineHashStore(spark, str(tmp_path / "it's here"), buckets=3, fan_in=2)

    def create_batch_df(batch_id):
        rows = [(bytes([n]), batch_id) for n in range(3 * batch_id + 3)]
        return literal_table(spark, rows, "hash binary, owner long")

    for batch_id in [0, 1, 2, 2, 3, 4, 1]:
        new_rows = open_store().add(batch_id, create_batch_df(batch_id)).collect()
        assert sorted(row.hash[0] for row in new_rows) == [
            3 * batch_id,
            3 * batch_id + 1,
            3 * batch_id + 2,
        ]
    live_runs = open_store().live_runs()
    assert [(run.first, run.last) for run in live_runs] == [(0, 3), (4, 4)]
    with pytest.raises(ValueError):
        open_store().add(6, create_batch_df(6))

    compacted_df = open_store().read(live_runs[0])
    file_hashes_df = compacted_df.groupBy(F.col("_metadata.file_name")).agg(
        F.collect_list("hash").alias("hashes")
    )
    assert [row.hashes == sorted(row.hashes) for row in file_hashes_df.collect()] == [
        True
    ] * 3
    assert sorted((row.hash[0], row.owner) for row in compacted_df.collect()) == [
        (n, n // 3) for n in range(12)
    ]
    open_store().read(live_runs[1]).join(
        compacted_df.hint("merge"), "hash", "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_rejects_replayed_batch_with_additional_lines(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=2)
    full_batch_df = literal_table(
        spark, [(b"a", 1), (b"b", 2)], "hash binary, owner long"
    )
    store.add(0, full_batch_df.filter("owner = 1"))
    with pytest.raises(ValueError, match="as batch 1"):
        store.add(0, full_batch_df)
    assert [row.owner for row in store.add(1, full_batch_df).collect()] == [2]


def test_incremental_dedup_keeps_each_line_in_its_earliest_batch(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=2)
    later_line = "A line that came a day later"
    batches = [
        [(1, f"one\n{BOILERPLATE}"), (2, BOILERPLATE), (2, BOILERPLATE), (3, None)],
        [],
        [
            (9, f"{BOILERPLATE.upper()}\n{later_line}"),
            (None, f"{later_line}\nshort"),
            (4, ""),
        ],
    ]
    expected = [
        [(1, "one"), (2, BOILERPLATE), (2, BOILERPLATE), (3, None)],
        [],
        [(9, later_line), (None, "short"), (4, "")],
    ]
    for batch_id in (0, 1, 2, 0):
        batch_df = add_conflicting_columns(
            create_documents_df(spark, batches[batch_id])
        )
        deduped_rows = drop_seen_lines(batch_df, store, batch_id).collect()
        assert Counter(row[:2] for row in deduped_rows) == Counter(expected[batch_id])
    assert_conflicting_columns_preserved(deduped_rows)


def test_distributes_skewed_key_across_partitions(spark, configure):
    for setting in LARGE_DATA_CONF.items():
        configure(*setting)
    rows = [(None, BOILERPLATE, str(n)) for n in range(6000)] + [
        (1, BOILERPLATE),
        (2, BOILERPLATE),
    ]
    deduped_df = deduplicate_lines(
        create_documents_df(spark, rows).repartition(6), batches=1
    )
    actual = deduped_df.select(
        "lang", "n_dropped", F.spark_partition_id().alias("task")
    ).collect()
    assert sum(row.n_dropped for row in actual) == 6001
    assert max(Counter(row.task for row in actual).values()) < 3000


def test_job_matches_sql(spark, sample_dir):
    assert_job_matches_sql(spark, kept_lines, sample_dir)
