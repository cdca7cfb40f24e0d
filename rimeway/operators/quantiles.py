"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimeway.sources.workspace import checkpoint


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Rank the distinct values of each group in ascending order.

    Each row has the value's frequency (``copies``), the count of smaller values (``below``) and
    the ``group_size``. Values are range-partitioned evenly, regardless of their distribution.
    Each partition is counted independently, then offset by the totals of the preceding partitions.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    range_partitioned = histogram.repartitionByRange(*keys, value_col)
    # Range bounds are nondeterministic, so both uses below must read the same checkpoint.
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    offsets = (
        checkpointed.groupBy(*keys, "_slice")
        .agg(F.sum("copies").alias("_size"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(value_col)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_below = (
        F.col("_offset") + F.sum("copies").over(running_window) - F.col("copies")
    )
    with_offsets = checkpointed.join(offsets, [*keys, "_slice"])
    return with_offsets.select(
        *keys, value_col, "copies", count_below.alias("below"), "group_size"
    )


def exact_quantiles(
    probabilities: Mapping[str, float], value_col: str = "value"
) -> list[Column]:
    """Build named quantile aggregates over the output of ``rank_distinct_values``.

    Each quantile is linearly interpolated at position ``probability * (n - 1)``.
    """

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
