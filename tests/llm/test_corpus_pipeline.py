import random
from collections import Counter

import pytest

import corpus_pipeline
from rimeway.sources.tables import publish
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    create_corpus_df,
    add_conflicting_columns,
)

VOCABULARY = generate_text(0, 2000).split()
BOILERPLATE = "This notice stands under many a page."
BENCHMARK_ITEM = "Which of these five rivers is the longest one of them all?"


def sample_text(seed, num_words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = sample_text(0, 50_000)
    rows = [
        (1, None),
        (2, "12 34"),
        *((n, f"{sample_text(n)}\n{BOILERPLATE}") for n in (3, 4, 5)),
        (6, long_text),
        (7, f"{long_text} more"),
        *[(8, sample_text(8), None, None)] * 2,
        (9, f"{sample_text(9)} {BENCHMARK_ITEM.replace('five', 'six')}"),
        (None, sample_text(10), "en", "books"),
    ]
    publish(
        create_corpus_df(spark, "benchmark", [(0, BENCHMARK_ITEM)]),
        str(tmp_path),
        "benchmark.parquet",
    )
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "score", "leaks", "copies", "kept_text"
    )
    input_dtypes = documents_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = documents_df.collect()
        assert_conflicting_columns_preserved(
            stage_outputs[name], "score", "leaks", "copies", "kept_text"
        )

    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }
    assert (
        id_counts["language_id"]
        == id_counts["line_dedup"]
        == Counter([3, 4, 5, 6, 7, 8, 8, 9, None])
    )
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if BOILERPLATE in row.text
    ] == [5]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert id_counts["near_dedup"] == Counter([3, 4, 5, 6, 8, 9, None])
    assert id_counts["decontamination"] == Counter([3, 4, 5, 6, 8, None])
    assert id_counts["source_mixing"].keys() == id_counts["decontamination"].keys()
    assert id_counts["source_mixing"][8] == id_counts["source_mixing"][None] == 2


def test_excludes_benchmark_items_partially_removed_by_line_dedup(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    items = [
        [sample_text(20, 10), sample_text(21, 30), sample_text(22, 10)],
        [sample_text(23, 6), sample_text(24, 30), sample_text(25, 5)],
    ]
    texts = ["\n".join(lines) for lines in items]
    rows = [
        (n, f"{sample_text(n)} {texts[n // 3]} {sample_text(10 + n)}") for n in range(6)
    ]
    publish(
        create_corpus_df(spark, "benchmark", list(enumerate(texts))),
        data_dir,
        "benchmark.parquet",
    )
    publish(
        create_documents_df(spark, [*rows, (6, sample_text(6))]),
        data_dir,
        "documents.parquet",
    )

    mixed_rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    deduped_rows = spark.read.parquet(f"{output_dir}/near_dedup").collect()
    assert len(deduped_rows) == 7
    assert {
        row.doc_id for row in deduped_rows for lines in items if lines[1] in row.text
    } == {2, 5}
    assert {row.doc_id for row in mixed_rows} == {6}


def test_resumes_after_completed_stage(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, data_dir, output_dir, after="near_dedup")

    publish(
        create_corpus_df(spark, "benchmark", [(0, BENCHMARK_ITEM)]),
        data_dir,
        "benchmark.parquet",
    )
    publish(
        create_documents_df(spark, [(1, "12 34"), (2, "12 34"), (3, BENCHMARK_ITEM)]),
        output_dir,
        "near_dedup",
    )
    mixed_rows = corpus_pipeline.run(
        spark, data_dir, output_dir, after="near_dedup"
    ).collect()
    assert len(mixed_rows) == 3 and {row.doc_id for row in mixed_rows} == {1, 2}


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    for name in ("documents", "benchmark"):
        publish(create_corpus_df(spark, name, []), str(tmp_path), f"{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert mixed_df.count() == 0
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "copy_no",
    ]
    written_stages = {path.name for path in (tmp_path / "out").iterdir()}
    assert written_stages == dict(corpus_pipeline.STAGES).keys()
