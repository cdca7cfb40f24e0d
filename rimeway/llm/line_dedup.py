"""Remove boilerplate lines shared by many documents, such as menus, notices and licences.

Documents are processed in batches, in descending id order. Each batch anti-joins its line hashes
against the sorted runs of all earlier batches. The remaining hashes are new and are stored as the
batch's run, each owned by the largest id in the batch that contains the line. Occurrences in other
documents are duplicates, and are removed if the line appears in enough documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.llm.line_runs import LineHashStore
from rimeway.llm.rows import document_key, pack_documents, unpack_rows
from rimeway.llm.words import ascii_lower
from rimeway.operators.skew import salted_join
from rimeway.sources.paths import join_path
from rimeway.sources.tables import publish
from rimeway.sources.workspace import checkpoint, unique_scratch_path

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def deduplicate_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Add the deduplicated ``kept_text``, the original line count ``n_lines``, and ``n_dropped``.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. A
    normalized line with at least ``min_chars`` code points that appears in at least
    ``min_documents`` documents is removed from all of them except the one with the largest id.
    The number of ``batches`` does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Rows that share an id,
    including duplicate rows, count as one document. All rows with a null id count as one document
    that ranks below every other id. Text length is unlimited, other columns are preserved unless
    they share a name with an output column, and empty input produces empty output.
    """
    cleaned = _remove_duplicate_lines(documents, min_chars, min_documents, batches)
    return unpack_rows(
        cleaned, **{name: F.col(name) for name in ("kept_text", "n_lines", "n_dropped")}
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Replace ``text`` with the output of ``deduplicate_lines``, keeping rows that become empty."""
    cleaned = _remove_duplicate_lines(documents, min_chars, min_documents, batches)
    return unpack_rows(cleaned, text=F.col("kept_text"))


def drop_seen_lines(
    documents: DataFrame, store: LineHashStore, batch_no: int, min_chars: int = 20
) -> DataFrame:
    """Deduplicate one incremental batch by removing lines owned by another document.

    Earlier batches are already published, so a line is kept in the first batch that contained it,
    in the document with the largest id. Text from earlier batches is never read. Replaying a batch
    is idempotent, so this is safe to use in a streaming ``foreachBatch``. Normalization, nulls,
    duplicate rows, long texts, other columns and empty batches are handled as in
    ``drop_repeated_lines``.
    """
    lines = checkpoint(hash_lines(documents, min_chars))
    cleaned = _remove_lines(
        documents, register_batch_and_find_duplicates(store, batch_no, lines)
    )
    return unpack_rows(cleaned, text=F.col("kept_text"))


def hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Hash each normalized line that has at least ``min_chars`` code points.

    Returns the document ``key``, the zero-based ``line_no`` and the 128-bit ``hash``.
    """
    if min_chars < 1:
        raise ValueError("a key needs a character")
    lines = documents.select(document_key(), F.split("text", "\n").alias("lines"))
    numbered = lines.select("key", F.posexplode_outer("lines").alias("line_no", "line"))
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    digest = F.unhex(F.md5(ascii_lower(stripped))).alias("hash")
    return numbered.filter(F.length(stripped) >= min_chars).select(
        "key", "line_no", digest
    )


def register_batch_and_find_duplicates(
    store: LineHashStore, batch_no: int, lines: DataFrame
) -> DataFrame:
    """Store a batch of ``hash_lines`` output and return the lines owned by another document."""
    candidate_owners = lines.groupBy("hash").agg(F.max("key.doc_id").alias("owner"))
    owners = store.add(batch_no, candidate_owners).withColumnRenamed(
        "hash", "owned_hash"
    )
    # Including the id in the join key avoids skew from very common lines.
    is_owner = (F.col("hash") == F.col("owned_hash")) & F.col("key.doc_id").eqNullSafe(
        F.col("owner")
    )
    return lines.join(owners, is_owner, "left_anti")


def _remove_duplicate_lines(
    documents: DataFrame, min_chars: int, min_documents: int, batches: int
) -> DataFrame:
    if batches < 1:
        raise ValueError("the documents need a batch")
    duplicates = _find_duplicate_lines(documents, min_chars, batches)
    doc_counts = (
        duplicates.select("hash", "key.doc_id").distinct().groupBy("hash").count()
    )
    # With both join inputs materialized, Spark can also split skewed keys too small to be salted.
    frequent_hashes = checkpoint(
        doc_counts.filter(F.col("count") + 1 >= min_documents).select("hash")
    )
    return _remove_lines(
        documents, salted_join(duplicates, frequent_hashes, ["hash"], "left_semi")
    )


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Return packed documents with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Text is shuffled only once, for the join with the line numbers to drop.
    """
    # Checkpoint so that Spark can split join partitions skewed by heavily duplicated rows.
    dropped = checkpoint(
        lines_to_drop.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
    )

    lines = F.col("lines")
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept_text = F.array_join(
        F.transform(kept_indices, lambda index: lines[index]), "\n"
    )
    return (
        pack_documents(documents)
        .join(dropped, "key", "left")
        .withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n"))
        .select(
            "row",
            F.when(F.col("dropped").isNull(), F.col("row.text"))
            .otherwise(kept_text)
            .alias("kept_text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, min_chars: int, batches: int
) -> DataFrame:
    spark = documents.sparkSession
    scratch_dir = unique_scratch_path(spark, "line-dedup")
    boundaries = _compute_batch_boundaries(documents, batches)
    batched = hash_lines(documents, min_chars).withColumn(
        "batch_no", _assign_batch_number(boundaries)
    )
    lines = publish(batched, scratch_dir, "lines", partition_by=["batch_no"])

    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = LineHashStore(spark, join_path(scratch_dir, "runs"), num_buckets)
    duplicates = [
        register_batch_and_find_duplicates(
            store,
            batch_no,
            lines.filter(F.col("batch_no") == batch_no).drop("batch_no"),
        )
        for batch_no in range(len(boundaries) + 1)
    ]
    return checkpoint(reduce(DataFrame.union, duplicates))


def _compute_batch_boundaries(documents: DataFrame, batches: int) -> set[int]:
    """Return the ids that split the documents into batches of roughly equal size."""
    if batches == 1:
        return set()
    quantiles = [i / batches for i in range(1, batches)]
    return set(
        documents.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or ()
    )


def _assign_batch_number(boundaries: set[int]) -> Column:
    doc_id = F.col("key.doc_id")
    return sum(
        (
            (doc_id.isNull() | (doc_id <= boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
