"""Block bootstrap standard error of a pooled mean, computed over all possible resamples.

A resample draws k of a group's k blocks with replacement. Its mean is S / N, where S and N are the
totals of the sampled block sums and sizes. Since 1/N is the integral of exp(-tN) over t > 0, and
1/N^2 is the integral of t exp(-tN), the expectations factorize over the independent draws:

    E[S/N]     = integral of k m1 m0^(k-1) dt
    E[S^2/N^2] = integral of t (k m2 m0^(k-1) + k (k-1) m1^2 m0^(k-2)) dt

where mj is the average of sum^j exp(-t size) over the blocks. About 100 quadrature nodes give six
digits of accuracy. This is cheaper than Monte Carlo sampling and cannot miss rare resamples.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Integrate over an evenly spaced grid in log t. Contributions outside these bounds are negligible;
# the lower bound is relative to the group size.
_LOG_STEP = 0.4
_LOG_MIN = -24.0
_LOG_MAX = 4.0


def bootstrap_means(
    blocks: DataFrame, keys: Sequence[str], total: str, size: str
) -> DataFrame:
    """Compute ``block_count``, the pooled ``mean`` and its ``standard_error`` per group.

    Each input row is a block; ``total`` and ``size`` name the columns holding the sum and count of
    its values. A group's blocks are processed in a single task, so use a low-cardinality unit such
    as days.
    """
    group_window = Window.partitionBy(*keys)
    min_step = F.floor((_LOG_MIN - F.log("group_size")) / _LOG_STEP)
    steps = F.sequence(min_step, F.lit(round(_LOG_MAX / _LOG_STEP)))
    quadrature_nodes = (
        blocks.withColumn("group_size", F.sum(size).over(group_window))
        .withColumn("mean", F.sum(total).over(group_window) / F.col("group_size"))
        .withColumn("step", F.explode(steps))
    )

    t = F.exp(F.col("step") * _LOG_STEP)
    centred_sum = F.col(total) - F.col("mean") * F.col(size)
    block_moments = quadrature_nodes.groupBy(*keys, "mean", "step").agg(
        F.count("*").alias("k"),
        *[
            F.avg(centred_sum**j * F.exp(-t * F.col(size))).alias(f"m{j}")
            for j in range(3)
        ],
    )

    k, m0, m1, m2 = map(F.col, ("k", "m0", "m1", "m2"))
    dt = t * _LOG_STEP
    cross_term = F.when(k > 1, k * (k - 1) * m1 * m1 * m0 ** (k - 2)).otherwise(0.0)
    first_moment = F.sum(k * m1 * m0 ** (k - 1) * dt)
    second_moment = F.sum(t * (k * m2 * m0 ** (k - 1) + cross_term) * dt)
    variance = F.greatest(second_moment - first_moment * first_moment, F.lit(0.0))
    return block_moments.groupBy(*keys, k.alias("block_count"), "mean").agg(
        F.round(F.sqrt(variance), 6).alias("standard_error")
    )
