"""Connected components of a graph with 64-bit node ids.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which never increase the edge count and shorten chains geometrically.
Between iterations, each task contracts its edges locally, and leaves are pruned and only reattached
at the end, so later iterations process just the small core of the graph.

An edge is a row ``high, low`` with ``high > low``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import (
    IterationCheckpoint,
    materialize,
    materialize_with_metric,
)

# Limits how many edges a task buffers in memory at a time.
EDGES_PER_BLOCK = 1_000_000


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Contract each block of edges into stars with the same connectivity and no more edges."""
    block_size = EDGES_PER_BLOCK

    # Nested functions are pickled by value, so executors do not need this package installed.
    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in block]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        high, low = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[high] != root[low]).any():
            left, right = root[high], root[low]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, edge_count = [], 0
        for batch in batches:
            block.append(batch)
            edge_count += batch.num_rows
            if edge_count >= block_size:
                yield contract_block(block)
                block, edge_count = [], 0
        if edge_count:
            yield contract_block(block)

    return edges.distinct().mapInArrow(contract_partition, "high long, low long")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = _min_neighbours(edges, "low")
    joined_df = salted_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    joined_df = salted_join(
        edges, _min_neighbours(edges, "high"), ["high"], spread_by="low"
    )
    leaf = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(leaf.alias("high"), F.col("lowest").alias("low"))


def _leaf_edges(edges: DataFrame) -> DataFrame:
    """Return the edges whose higher endpoint has degree 1."""
    endpoints = edges.select("low", F.explode(F.array("high", "low")).alias("high"))
    return (
        endpoints.groupBy("high")
        .agg(F.count("*").alias("degree"), F.min("low").alias("low"))
        .filter((F.col("degree") == 1) & (F.col("low") < F.col("high")))
        .drop("degree")
    )


def _reattach_leaves(leaves: DataFrame, stars: DataFrame) -> DataFrame:
    """Add pruned leaves back to the converged stars, linking each to its component's root."""
    joined_df = salted_join(
        leaves, stars.toDF("low", "centre"), ["low"], "left", spread_by="high"
    )
    return stars.union(joined_df.select("high", F.coalesce("centre", "low")))


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked ``node`` to the minimum id of its ``component``, omitting that id itself."""
    edges = pairs.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).cast("long").alias("high"),
        F.least(src_col, dst_col).cast("long").alias("low"),
    )
    checkpoint = IterationCheckpoint()
    pruned_leaves = []
    while True:
        edges, edge_count = checkpoint.replace_measured(
            _contract_edges_locally(edges), F.count("*")
        )
        leaves, leaf_count = materialize_with_metric(_leaf_edges(edges), F.count("*"))
        if leaf_count == edge_count:
            break
        pruned_leaves.append(leaves)
        core = checkpoint.replace(
            salted_join(edges, leaves, ["high"], "left_anti", spread_by="low")
        )
        edges = _small_star(checkpoint.replace(_large_star(core)))

    stars = leaves
    for leaves in reversed(pruned_leaves):
        stars = checkpoint.replace(_reattach_leaves(leaves, stars))
    return stars.toDF("node", "component")


def build_star_edges(df: DataFrame, node: str, keys: Sequence[str]) -> DataFrame:
    """Return ``node, first`` edges linking each node to the minimum node with the same ``keys``.

    A group of n nodes yields n - 1 edges instead of all pairs, with the same connectivity.
    """
    df = materialize(df.select(node, *keys))
    group_bounds = (
        df.groupBy(*keys)
        .agg(F.min(node).alias("first"), F.max(node).alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    joined_df = salted_join(df, group_bounds, keys, spread_by=node)
    return joined_df.filter(F.col(node) != F.col("first")).select(node, "first")


def with_cluster_ids(
    rows: DataFrame, pairs: DataFrame, key: str, output: str
) -> DataFrame:
    """Add the minimum ``key`` of each row's component, given the two-column edge list ``pairs``."""
    components = connected_components(pairs, *pairs.columns).toDF(key, output)
    return rows.join(components, key, "left").withColumn(
        output, F.coalesce(output, key)
    )
