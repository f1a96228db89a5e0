"""Chain traversal over a table of ``node -> next`` edges, with at most one outgoing edge per node.

Pointer jumping doubles the path length in each iteration, so a chain of n edges takes about log2(n)
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import IterationCheckpoint


def _double_paths(paths: DataFrame, how: str) -> DataFrame:
    """Extend each ``node, next, hops`` path with the path that starts at its ``next`` node."""
    next_paths = paths.select(
        F.col("node").alias("next"),
        F.col("next").alias("beyond"),
        F.col("hops").alias("more"),
    )
    return salted_join(paths, next_paths, ["next"], how, spread_by="node").select(
        "node",
        F.coalesce("beyond", "next").alias("next"),
        (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
    )


def _to_single_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.select("node", "next", F.lit(1).cast("long").alias("hops"))


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its shortest ``distance``."""
    reached_checkpoint = IterationCheckpoint()
    path_checkpoint = IterationCheckpoint()
    reached = start_nodes.select(
        "node", F.lit(0).cast("long").alias("distance")
    ).distinct()
    paths = path_checkpoint.replace(_to_single_hop_paths(edges))
    stride = 1
    while True:
        frontier = reached.join(paths, "node").select(
            "next", F.col("distance") + F.col("hops")
        )
        shortest = (
            reached.union(frontier)
            .groupBy("node")
            .agg(F.min("distance").alias("distance"))
        )
        reached, max_distance = reached_checkpoint.replace_measured(
            shortest, F.max("distance")
        )
        stride *= 2
        # Distances are contiguous: if no node is at the current search depth, none is beyond it.
        if max_distance is None or max_distance < stride - 1:
            return reached
        paths = path_checkpoint.replace(_double_paths(paths, "inner"))


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return the chain's ``end`` and ``hops`` per source ``node``, or nulls if it hits a cycle."""
    checkpoint = IterationCheckpoint()
    paths = checkpoint.replace(_to_single_hop_paths(edges))
    stride = 1
    newly_resolved = True
    # Every suffix of a chain is a shorter chain, so once an iteration resolves no chains, all the
    # remaining ones lead into cycles.
    while newly_resolved:
        ends_now = F.col("hops").between(stride, 2 * stride - 1)
        paths, newly_resolved = checkpoint.replace_measured(
            _double_paths(paths, "left"), F.count_if(ends_now)
        )
        stride *= 2
    is_resolved = F.col("hops") < stride
    return paths.select(
        "node",
        F.when(is_resolved, F.col("next")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
