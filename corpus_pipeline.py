"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor recomputes at most part of one stage. Columns outside the ``documents`` schema
pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py --data hdfs:///corpus --output hdfs:///mix
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.llm import settings
from rimeway.llm.decontamination import drop_contaminated
from rimeway.llm.language_id import filter_by_language, train_language_model
from rimeway.llm.line_dedup import drop_repeated_lines
from rimeway.llm.mixing import apply_mixture, plan_mixture
from rimeway.llm.simhash import drop_near_duplicates
from rimeway.llm.tables import read_corpus_table
from rimeway.sources.paths import join_path
from rimeway.sources.tables import is_write_complete, publish
from rimeway.sources.workspace import unique_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, contain no letters, or have no text.

    The model is trained on the documents' own language labels. Unlabeled documents are scored like
    any other, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(
        docs, train_language_model(docs), settings.MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by at least three documents and recompute ``n_chars``.

    Only the document with the largest ID keeps a shared line. Rows are never dropped, even if all
    their lines are removed. Null text stays null.
    """
    deduped_df = drop_repeated_lines(docs, **settings.LINE_DEDUP_OPTIONS)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, **settings.NEAR_DEDUP_OPTIONS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept.

    Partial matches also count, because line deduplication may have removed the rest of the item.
    """
    return drop_contaminated(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        **settings.DECONTAMINATION_OPTIONS,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture plan, numbering each copy with ``copy_no``.

    Documents with no words are dropped.
    """
    return apply_mixture(docs, plan_mixture(docs, **settings.MIXTURE_OPTIONS))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Build the training mixture from the ``documents`` table in ``sf_dir``.

    Each stage writes a table named after it to ``output_dir``, which defaults to a shared scratch
    path. To resume an interrupted run or apply a new benchmark, set ``after`` to the completed
    stage to continue from.
    """
    output_dir = output_dir or unique_scratch_path(spark, "corpus")
    if after is None:
        docs = read_corpus_table(spark, sf_dir, "documents")
        stages = STAGES
    elif is_write_complete(spark, table_path := join_path(output_dir, after)):
        docs = spark.read.parquet(table_path)
        stages = STAGES[list(dict(STAGES)).index(after) + 1 :]
    else:
        raise FileNotFoundError(f"{table_path} is not the table of a finished stage")
    for name, stage in stages:
        docs = publish(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    parser.add_argument(
        "--after", choices=dict(STAGES), help="go on from this stage's table"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus").getOrCreate()
    run(spark, args.data, args.output, args.after)


if __name__ == "__main__":
    main()
