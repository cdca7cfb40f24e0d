"""Schemas and a reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rimeway.sources.paths import join_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its predefined schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
