"""Global row numbers and running totals, without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimeway.sources.workspace import checkpoint


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total of each named amount. ``order_by`` must be a total order.

    An amount of 1 gives row numbers. Each range partition is summed independently, then offset by
    the totals of the preceding partitions.
    """
    # Range bounds are nondeterministic, so both uses below must read the same checkpoint.
    range_partitioned = df.repartitionByRange(*order_by)
    checkpointed = checkpoint(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )

    partition_totals = checkpointed.groupBy("_slice").agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        )
    )
    # Safe to broadcast: one row per shuffle partition.
    offsets = F.broadcast(
        partition_totals.select("_slice", preceding_totals.alias("_before"))
    )

    partition_window = Window.partitionBy("_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(x).over(running_window)
        for name, x in amounts.items()
    }
    return (
        checkpointed.join(offsets, "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_before")
    )
