"""Hot key detection and salting for skewed joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
no downstream operator reuses their partitioning, and it measures skew in bytes rather than compute
cost. Salting the hot keys works anywhere in a query plan.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimeway.sources.tables import literal_table
from rimeway.sources.workspace import checkpoint

# A key with more rows than this is hot and is split across multiple tasks.
ROWS_PER_TASK_SETTING = "spark.rimeway.skew.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 50_000

# Sample size per task's worth of rows. This estimates key counts to within about 10%.
_SAMPLES_PER_TASK = 100

# Number of rows a task can sort in memory.
_ROWS_PER_SORT_PARTITION = 500_000

_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    split_rows: bool = True,
    split_partners: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``condition``, salting the hot keys of ``left``.

    Each hot key's rows are distributed across tasks and the matching ``right`` rows are replicated
    to each, so the result equals that of an unsalted join. Detecting hot keys takes an extra pass
    over ``left``, which should be cheap to recompute; pass ``split_rows=False`` to skip it when no
    key can be hot. For inner joins, ``split_partners`` salts the hot keys of ``right`` the same way.
    """
    if how != "inner" and (
        split_partners or how not in ("left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join would count the copies")
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            "keys of different types hash differently; cast them to one type first"
        )

    salt_cols = []
    if split_rows:
        left, right, added_cols = salt_hot_keys(left, right, keys, "_row_salt")
        salt_cols += added_cols
    if split_partners:
        right, left, added_cols = salt_hot_keys(
            right, left, [*keys, *salt_cols], "_partner_salt"
        )
        salt_cols += added_cols
    return _join(left, right, [*keys, *salt_cols], how, condition).drop(*salt_cols)


def salt_hot_keys(
    skewed: DataFrame, other: DataFrame, keys: Sequence[str], salt: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``skewed`` and replicate matching ``other`` rows for each ``salt`` value.

    Returns both DataFrames and the columns to append to the join keys (empty if no key is hot).
    """
    counts = _compute_salt_counts(skewed, keys)
    if counts is None:
        return skewed, other, []
    return (
        _add_salt(skewed, keys, counts, salt),
        _replicate_across_salts(other, keys, counts, salt),
        [salt],
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a whole group in one task."""
    checkpointed = checkpoint(df)
    return salted_join(
        checkpointed, checkpointed.groupBy(*keys).agg(*agg_exprs), keys, "left"
    )


def flag_hot_keys(df: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """Add ``is_hot``: whether the row's key has too many rows in ``source`` for one task."""
    salt_counts = _compute_salt_counts(source, keys)
    if salt_counts is None:
        return df.withColumn("is_hot", F.lit(False))
    return _with_salt_column(
        df, keys, salt_counts, (F.col("_ways") > 1).alias("is_hot")
    )


def get_sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle partitions needed to sort ``row_count`` rows without spilling."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // _ROWS_PER_SORT_PARTITION + 1,
    )


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and number of salt values for each hot key, or None if no key is hot.

    The result is capped at P rows for P shuffle partitions: a key outside the top P is no larger
    than an average partition. Sampling error affects only the distribution, never the join result.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = int(conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)

    num_salts = F.least(
        F.ceil(F.col("count") / (sample_fraction * rows_per_task)),
        F.lit(num_partitions),
    )
    hot_keys = (
        df.sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(num_salts > 1)
        .orderBy(F.desc("count"))
        .select("_key_hash", num_salts)
        .take(num_partitions)
    )
    return (
        literal_table(df.sparkSession, hot_keys, "_key_hash long, _ways long")
        if hot_keys
        else None
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], counts: DataFrame, salt: str
) -> DataFrame:
    hashable_cols = [
        name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype)
    ]
    # The partition ID distinguishes duplicate rows across partitions and is stable on task retry.
    row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
    return _with_salt_column(
        df, keys, counts, F.pmod(row_hash, F.col("_ways")).alias(salt)
    )


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], counts: DataFrame, salt: str
) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    return _with_salt_column(df, keys, counts, salt_values.alias(salt))


def _with_salt_column(
    df: DataFrame, keys: Sequence[str], counts: DataFrame, expr: Column
) -> DataFrame:
    """Add the column ``expr``, computed from ``_ways``, the number of salt values for the row's key."""
    joined = df.join(
        F.broadcast(counts), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    )
    return joined.fillna({"_ways": 1}).select(*df.columns, expr)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if how == "inner":
        # Based on size estimates, Spark might broadcast the left side and join in only a few tasks.
        right = right.hint("merge")
    key_aliases = {key: f"_other_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )
