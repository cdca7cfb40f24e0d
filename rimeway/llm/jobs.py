"""Jobs that run the operators on full tables in a data directory, with one output row per input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.llm import settings
from rimeway.llm.decontamination import find_leaks
from rimeway.llm.html_extraction import extract_main_text
from rimeway.llm.language_id import identify_language, train_language_model
from rimeway.llm.line_dedup import deduplicate_lines
from rimeway.llm.mixing import plan_mixture, expand_plan_to_rows
from rimeway.llm.simhash import find_near_duplicate_groups
from rimeway.llm.tables import read_corpus_table
from rimeway.llm.toxicity import score_toxicity, train_toxicity_model
from rimeway.llm.url_filter import classify_urls
from rimeway.sources.tables import literal_table


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mixture, along with its source's target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    plan_df = expand_plan_to_rows(plan_mixture(documents, **settings.MIXTURE_OPTIONS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, **settings.NEAR_DEDUP_OPTIONS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and any rule or blocklist entry that blocks it."""
    entries = [[domain] for domain in settings.BLOCKED_DOMAINS]
    blocklist = literal_table(spark, entries, "entry string")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(pages, blocklist, settings.URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "listed_as"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items with their offsets."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    leaks_df = find_leaks(
        documents.select("doc_id", "text"),
        benchmark,
        **settings.DECONTAMINATION_OPTIONS
    )
    return leaks_df.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 25% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_toxicity(documents, train_toxicity_model(documents, labels))
    predicted = (
        (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of the retained text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = deduplicate_lines(documents, **settings.LINE_DEDUP_OPTIONS)
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by the CRC32 of ``doc_id`` so any tool can reproduce it. Null ids get -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))
