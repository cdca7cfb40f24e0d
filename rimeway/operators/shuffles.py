"""Dictionary encoding to reduce the size of full-table shuffles."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimeway.operators.lookup import max_broadcast_rows
from rimeway.sources.workspace import checkpoint

_MAX_ENCODED_BYTES = 200


def shuffle_dictionary_encoded(
    df: DataFrame,
    string_cols: Sequence[str],
    shuffle_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Dictionary-encode ``string_cols``, apply ``shuffle_fn``, and restore the original values.

    Repeated strings, such as a station's name and location, make up most of a shuffled row. The most
    frequent combinations are replaced by integer codes from a broadcast dictionary; the rest are
    shuffled unencoded. Building the dictionary takes an extra pass over ``df``. ``shuffle_fn``
    cannot reference ``string_cols``.
    """
    is_encodable = sum(map(F.octet_length, string_cols)) <= _MAX_ENCODED_BYTES
    dictionary = checkpoint(
        df.filter(is_encodable)
        .groupBy(*string_cols)
        .count()
        .orderBy(F.desc("count"))
        .limit(
            max_broadcast_rows(
                df.sparkSession, len(string_cols) + 1, _MAX_ENCODED_BYTES
            )
        )
        .select(*string_cols, F.monotonically_increasing_id().alias("_code"))
    )
    encoded = df.join(F.broadcast(dictionary), list(string_cols), "left")
    unencoded_values = F.when(F.isnull("_code"), F.struct(*string_cols))
    return (
        shuffle_fn(encoded.withColumn("_uncoded", unencoded_values).drop(*string_cols))
        .join(F.broadcast(dictionary), "_code", "left")
        .withColumns(
            {name: F.coalesce(name, F.col("_uncoded")[name]) for name in string_cols}
        )
        .select(*df.columns)
    )
