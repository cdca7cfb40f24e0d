"""K-means with multiple initializations (starts) that share each pass over the data.

A single start can converge to a poor local optimum. MLlib would need separate passes for every
start, and it fails when there are fewer distinct points than clusters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimeway.sources.tables import literal_table
from rimeway.sources.workspace import checkpoint

_MAX_ITERATIONS = 1000

# Cluster centres, keyed by start index.
Centres = dict[int, list[list[float]]]


def k_means(
    points: DataFrame, key_col: str, vector_col: str, k: int, num_starts: int = 8
) -> DataFrame:
    """Add each point's nearest ``cluster`` and its ``squared_distance`` to that cluster's mean.

    Returns fewer than ``k`` clusters if there are too few distinct points. Sampling uses hashes
    of the unique ``key_col``, so results are reproducible across runs.
    """
    points = checkpoint(points)
    centres = _init_kmeans_plus_plus(points, key_col, vector_col, k, num_starts)
    if centres:
        centres = {0: _fit_best_centres(points, key_col, vector_col, centres)}
    return _assign_clusters(points, vector_col, centres).drop("start")


def _init_kmeans_plus_plus(
    points: DataFrame, key_col: str, vector_col: str, k: int, num_starts: int
) -> Centres:
    """Sample initial centres, weighted by squared distance to the nearest centre already chosen."""
    centres: Centres = {}
    candidates = _replicate_per_start(points, list(range(num_starts))).withColumn(
        "squared_distance", F.lit(1.0)
    )
    for centre_index in range(k):
        # Weighted sampling: an exponential draw is the minimum with probability proportional to its rate.
        uniform = (
            F.pmod(F.xxhash64(key_col, "start", F.lit(centre_index)), F.lit(2**52)) + 1
        ) / 2**52
        sampling_key = F.try_divide(-F.log(uniform), "squared_distance")
        for start, centre in (
            candidates.groupBy("start")
            .agg(F.min_by(vector_col, sampling_key))
            .collect()
        ):
            if centre is not None:
                centres.setdefault(start, []).append(centre)
        candidates = _assign_clusters(points, vector_col, centres)
    return centres


def _fit_best_centres(
    points: DataFrame, key_col: str, vector_col: str, active_centres: Centres
) -> list[list[float]]:
    """Run Lloyd's algorithm until every start converges and return the best start's centres."""
    mean = F.array(
        *[F.avg(F.col(vector_col)[index]) for index in range(len(active_centres[0][0]))]
    )
    cluster_aggs = [
        mean.alias("mean"),
        F.sum("squared_distance").alias("cost"),
        F.bit_xor(F.xxhash64(key_col)).alias("members"),
    ]
    previous_hashes, converged = {}, []
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(points, vector_col, active_centres)
        # Safe to collect: one row per start and cluster.
        clusters = assigned.groupBy("start", "cluster").agg(*cluster_aggs).collect()
        for start in list(active_centres):
            start_clusters = sorted(
                cluster for cluster in clusters if cluster.start == start
            )
            active_centres[start] = [cluster.mean for cluster in start_clusters]
            membership_hashes = [cluster.members for cluster in start_clusters]
            if membership_hashes == previous_hashes.get(start):
                cost = sum(cluster.cost for cluster in start_clusters)
                converged.append(
                    (-len(start_clusters), cost, active_centres.pop(start))
                )
            previous_hashes[start] = membership_hashes
        if not active_centres:
            return min(converged)[-1]
    raise ArithmeticError("k-means did not settle")


def _assign_clusters(points: DataFrame, vector_col: str, centres: Centres) -> DataFrame:
    def squared_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centre, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    schema = "start int, centres array<array<double>>"
    # Safe to broadcast: one row per start.
    centres_df = F.broadcast(
        literal_table(points.sparkSession, list(centres.items()), schema)
    )
    joined = _replicate_per_start(points, list(centres)).join(centres_df, "start")
    min_distance = F.array_min("distances")
    return joined.withColumn(
        "distances", F.transform("centres", squared_distance)
    ).select(
        *points.columns,
        "start",
        F.array_position("distances", min_distance).alias("cluster"),
        min_distance.alias("squared_distance"),
    )


def _replicate_per_start(points: DataFrame, start_ids: list[int]) -> DataFrame:
    return points.withColumn("start", F.explode(F.lit(start_ids).cast("array<int>")))
