"""Distributed connected components."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimeway.functions.arrays import label_components
from rimeway.operators.skew import salted_join
from rimeway.sources.workspace import checkpoint

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    ``edges`` has ``source`` and ``target`` columns. Each pass labels chunks of adjacent edges
    independently. Nodes that appear in several chunks link their partial components, and these
    links form a much smaller graph for the next pass. The distance covered at least doubles per
    pass, so a long chain needs O(log n) passes. Chunks are split by size, so neither a high-degree
    node nor a giant component ends up in a single task.
    """
    directions = [("source", "target"), ("target", "source")]
    edge_structs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in directions
    ]
    # Checkpoint because range partitioning reads its input twice.
    symmetric_edges = checkpoint(edges.select("source", "target")).select(
        F.inline(F.array(*edge_structs))
    )
    sorted_edges = symmetric_edges.repartitionByRange(
        "node", "root"
    ).sortWithinPartitions("node", "root")

    # A node has one root per chunk it appears in, regardless of its degree.
    min_root = F.min("root").over(Window.partitionBy("node"))
    roots = checkpoint(
        _contract_edge_chunks(sorted_edges, edges_per_chunk).withColumn(
            "component", min_root
        )
    )

    labels = roots.select("node", "component").distinct()
    cross_chunk_links = roots.where(F.col("root") != F.col("component"))
    if cross_chunk_links.isEmpty():
        return labels

    contracted_edges = cross_chunk_links.select(
        F.col("root").alias("source"), F.col("component").alias("target")
    )
    merged = connected_components(contracted_edges.distinct(), edges_per_chunk).toDF(
        "component", "_merged"
    )
    relabelled = salted_join(labels, merged, ["component"], "left")
    return relabelled.select(
        "node", F.coalesce("_merged", "component").alias("component")
    )


def _contract_edge_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each chunk to one edge per node, pointing to its local component's minimum node."""

    def contract_chunk(batches: list[pd.DataFrame]) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
        root_codes = label_components(codes[0::2], codes[1::2], len(nodes))
        return pd.DataFrame({"node": nodes, "root": nodes[root_codes]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInPandas(contract_partition, edges.schema)


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows with a unique ``node_col``. Isolated nodes get their own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
