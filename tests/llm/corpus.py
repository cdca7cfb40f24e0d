"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from rimeway.llm.tables import CORPUS_SCHEMAS
from rimeway.operators.skew import ROWS_PER_TASK_SETTING
from rimeway.plain_sql import plain_sql
from rimeway.sources.tables import literal_table
from tests.comparison import assert_matches_sql

# Names that collide with the operators' intermediate columns or need escaping in SQL.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "unit",
    "hash",
    "count",
    "size",
    "lines",
    "place",
    "words",
    "a.b",
    "c`d",
]

# Settings that make Spark plan queries on small tables as if they were very large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    ROWS_PER_TASK_SETTING: 100,
}


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def make_document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return literal_table(
        spark, [make_document(*row) for row in rows], CORPUS_SCHEMAS["documents"]
    )


def create_corpus_df(spark, table_name, rows):
    return literal_table(spark, rows, CORPUS_SCHEMAS[table_name])


def add_conflicting_columns(df, *extra_columns):
    """Add a string column for each conflicting name, with the column name as its value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_conflicting_columns_preserved(rows, *extra_columns):
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )


def assert_job_matches_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), plain_sql(job), data_dir)
