"""Read the conditions and accidents CSV feeds with explicit schemas, and export raw lines to files.

Each line is read whole, split into string fields and only then cast. Spark's typed CSV reader
validates only the columns a query selects, so the same line could be valid in one query and
malformed in another. It also discards the raw line, which is needed for quarantined records.

Every reader returns the columns of its schema plus:

- ``object_key``: the key of the source object;
- ``line_text``: the raw line;
- ``malformed``: whether a field is present but cannot be parsed as its type. That field is null.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rimeway.functions.parsing import (
    matches,
    parse_integer,
    parse_number,
    parse_reading_time,
)
from rimeway.operators.projection import with_column_no_pushdown
from rimeway.schemas import ACCIDENTS, CONDITIONS
from rimeway.sources.object_store import ObjectStore
from rimeway.sources.paths import full_uri
from rimeway.sources.tables import FILES_PER_BATCH, stream_options

LINES_PER_PART = 100_000

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
_DIALECT = {"escape": '"', "mode": "PERMISSIVE"}

# Lines never contain line breaks, so these options read each line as a single unquoted field.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": "\n", "escape": "\n"}

# The parser fails the job on lines with over 20,480 fields. Lines up to this size stay below that.
_SAFE_LINE_BYTES = 20_000
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_CONVERSIONS = {
    LongType(): parse_integer,
    DoubleType(): parse_number,
    TimestampNTZType(): parse_reading_time,
}

# An object is one file, or several with a header each, under "object=<encoded key>@<part>".
# If a key is too long for a directory name, its digest is used and the key is prepended to each line.
_OBJECT_FOLDER = "object"
_PART_SEPARATOR = "@"
_DIGEST_PREFIX = "~~"
_MAX_UNHASHED_KEY_LENGTH = 200


def scan_conditions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read road conditions from a CSV file, directory or glob."""
    return _scan(spark.read, path, CONDITIONS)


def scan_accidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read accidents from a CSV file, directory or glob, leaving timestamps as strings."""
    return _scan(spark.read, path, ACCIDENTS)


def scan_object_store(
    spark: SparkSession, store: ObjectStore, object_name: str, schema: StructType
) -> DataFrame:
    """Read one CSV object in a bucket, or all objects under a prefix."""
    reader = spark.read.options(**store.reader_options())
    return _scan(reader, store.uri(object_name), schema, _bucket_uri(spark, store))


def stream_object_store(
    spark: SparkSession,
    store: ObjectStore,
    prefix: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the CSV objects under a prefix, processing each file once."""
    reader = spark.readStream.options(
        **store.reader_options(), **stream_options(files_per_batch)
    )
    return _scan(reader, store.uri(prefix), schema, _bucket_uri(spark, store))


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a table of CSV lines."""
    return lines.filter((F.col("line_no") != 1) & ~_is_blank("line_text"))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a table of CSV lines the same way as the file readers, preserving its input columns."""
    return _parse_fields(filter_record_lines(lines), schema)


def export_objects(
    lines: DataFrame,
    output_dir: str,
    schema: StructType,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write a table of CSV lines to files in a new directory.

    Large objects are split into parts so that no single task has to process one in full. Parts
    without the original header get the column names as their first line. Keys may be any length;
    a key too long for a directory name is written as an extra first field, which the readers strip.
    """
    part = F.floor((F.col("line_no") - 1) / lines_per_part)
    is_first = (
        F.row_number().over(Window.partitionBy(_OBJECT_FOLDER).orderBy("line_no")) == 1
    )
    needs_header = is_first & ((F.col("line_no") != 1) | _is_blank("line_text"))
    generated_header = F.when(needs_header, ",".join(schema.names))
    key = _encode_key("object_key")
    is_long_key = F.length(key) > _MAX_UNHASHED_KEY_LENGTH
    key_or_digest = F.when(
        is_long_key, F.concat(F.lit(_DIGEST_PREFIX), F.sha2(key, 256))
    ).otherwise(key)
    keyed_line = F.concat_ws(
        ",", F.when(_is_digest(F.col(_OBJECT_FOLDER)), key), "line_text"
    )
    # File open overhead dominates the write, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.withColumn(
            _OBJECT_FOLDER, F.concat_ws(_PART_SEPARATOR, key_or_digest, part)
        )
        .repartition(num_partitions, _OBJECT_FOLDER)
        .withColumn("line_text", F.concat_ws("\n", generated_header, keyed_line))
        .sortWithinPartitions(_OBJECT_FOLDER, "line_no")
        .select(_OBJECT_FOLDER, "line_text")
        .write.partitionBy(_OBJECT_FOLDER)
        .text(output_dir)
    )


def _scan(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    uri_prefix: str = "",
) -> DataFrame:
    reader = reader.schema("line string").options(**_WHOLE_LINE_OPTIONS)
    raw_lines = reader.csv(str(path), header=True, recursiveFileLookup=True)
    lines = raw_lines.select(*_key_and_line(uri_prefix))
    return _parse_fields(lines.filter(~_is_blank("line_text")), schema)


def _bucket_uri(spark: SparkSession, store: ObjectStore) -> str:
    """Return the URI prefix before an object's key. Only directory-backed stores need resolving."""
    return store.uri("") if store.is_remote else full_uri(spark, store.uri("")) + "/"


def _parse_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    fields = F.from_csv(
        _truncate_excess_fields(len(schema)), string_schema.toDDL(), _DIALECT
    )
    parsed = with_column_no_pushdown(lines, "fields", fields).select("*", "fields.*")

    typed_columns = {
        f.name: _CONVERSIONS[f.dataType](f.name)
        for f in schema
        if f.dataType != StringType()
    }
    is_malformed = F.lit(False)
    for name in typed_columns:
        is_malformed |= F.col(name).isNull() & F.col("fields")[name].isNotNull()
    return (
        parsed.withColumns(typed_columns)
        .withColumn("malformed", is_malformed)
        .drop("fields")
    )


def _truncate_excess_fields(num_fields: int) -> Column:
    """Truncate an oversized line after ``num_fields`` fields, or after one with a stray quote."""
    line = F.col("line_text")
    truncated = F.regexp_extract(
        line,
        rf"\A(?:{_FIELD_PATTERN},){{0,{num_fields - 1}}}+{_FIELD_PATTERN}?[^,]*",
        0,
    )
    return F.when(F.octet_length(line) > _SAFE_LINE_BYTES, truncated).otherwise(line)


def _is_blank(column: str) -> Column:
    """Match the blank lines that Spark's CSV reader skips."""
    return matches(column, r"[\x00-\x20]*")


def _encode_key(column: str) -> Column:
    """URL-encode a key, replacing "%" with "~" so Spark and Hadoop don't double-encode it."""
    encoded = F.replace(F.url_encode(column), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%"), F.lit("~"))


def _is_digest(partition_value: Column) -> Column:
    return partition_value.startswith(_DIGEST_PREFIX)


def _key_and_line(uri_prefix: str) -> list[Column]:
    """Extract the object key (the exported key, else the URI after ``uri_prefix``) and raw line."""
    uri = F.col("_metadata.file_path")
    line = F.col("line")
    partition_prefix = f"/{_OBJECT_FOLDER}="
    part_path = F.substring_index(uri, partition_prefix, -1)
    is_part = uri.contains(partition_prefix) & part_path.contains(_PART_SEPARATOR)
    has_inline_key = is_part & _is_digest(part_path)

    first_field = F.substring_index(line, ",", 1)
    encoded_key = F.when(has_inline_key, first_field).otherwise(
        F.substring_index(part_path, _PART_SEPARATOR, 1)
    )
    key_from_uri = F.replace(
        F.substr(uri, F.lit(len(uri_prefix) + 1)), F.lit("+"), F.lit("%2B")
    )
    key = F.when(is_part, F.replace(encoded_key, F.lit("~"), F.lit("%"))).otherwise(
        key_from_uri
    )
    raw_line = F.when(
        has_inline_key, F.substr(line, F.length(first_field) + 2)
    ).otherwise(line)
    return [F.url_decode(key).alias("object_key"), raw_line.alias("line_text")]
