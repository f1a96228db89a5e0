"""Compare blocks of items and aggregate the results into duplicate groups and link counts.

A task that compares two blocks emits a spanning forest instead of pairs: each row has a ``node``, a
``root`` that it is connected to, and its number of ``links`` in that comparison. A cluster of near
duplicates thus produces one row per member rather than one per pair. Each node represents one or
more exact duplicates, counted in ``copies``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.tasks import Batches, map_batches
from cellarsweep.operators.components import connected_components
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize

# Takes the members of two blocks and returns a Boolean adjacency matrix of the links between them.
Comparison = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def compare_blocks(
    blocks: DataFrame, pairs: DataFrame, inside: Column, comparison: Comparison
) -> DataFrame:
    """Return spanning forests for the (``light``, ``heavy``) block ``pairs`` and for single blocks.

    ``blocks`` has a ``block`` id and a bounded list of ``members``, each with a ``node`` and its
    ``copies``. Blocks that satisfy the ``inside`` predicate are compared with themselves.
    """

    def compare_batches(batches: Batches) -> Batches:
        for batch in batches:
            forests = [
                _build_spanning_forest(*pair, comparison)
                for pair in zip(batch["light"], batch["heavy"])
            ]
            yield pa.record_batch(
                list(np.hstack(forests)), names=["node", "root", "links"]
            )

    # Join the ``heavy`` block last, so its members are not shuffled once per pair.
    cross_pairs = pairs = materialize(pairs.select("light", "heavy"))
    for side, other_side in (("light", "heavy"), ("heavy", "light")):
        members = blocks.select("block", "members").toDF(side, f"{side}_members")
        cross_pairs = salted_join(
            cross_pairs, members, [side], spread_by=other_side, like=pairs
        )
    cross_pairs = cross_pairs.select("light_members", "heavy_members").toDF(
        "light", "heavy"
    )
    self_pairs = blocks.filter(inside & (F.size("members") > 1)).select(
        F.col("members").alias("light")
    )
    all_pairs = cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    return map_batches(all_pairs, compare_batches, "node long, root long, links long")


def _build_spanning_forest(
    left: pa.ListScalar, right: pa.ListScalar, comparison: Comparison
) -> np.ndarray:
    """Build the spanning forest of two blocks, or of ``left`` with itself if ``right`` is null."""
    sides = [left.values, right.values] if right.is_valid else [left.values]
    adjacency = comparison(sides[0], sides[-1])
    if not right.is_valid:
        np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return np.empty((3, 0), np.int64)
    nodes = np.concatenate([side.field("node").to_numpy() for side in sides])
    copies = [side.field("copies").to_numpy() for side in reversed(sides)]
    links = np.concatenate(
        [
            np.einsum("ij,j", *operands)
            for operands in zip((adjacency, adjacency.T), copies)
        ]
    )
    return np.stack([nodes, nodes[_find_roots(adjacency, len(nodes))], links])[
        :, links > 0
    ]


def _find_roots(adjacency: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find.

    Rows of ``adjacency`` correspond to the first nodes, and columns to the last. Each iteration
    merges along one link per row and column that still has a link to another tree, so the full edge
    list is never materialized.
    """
    root = np.arange(num_nodes, dtype=np.int32)
    column_offset = num_nodes - adjacency.shape[1]
    while len(rows := np.flatnonzero(adjacency.any(axis=1))):
        columns = np.flatnonzero(adjacency.any(axis=0))
        left = np.append(rows, adjacency.argmax(axis=0)[columns])
        right = column_offset + np.append(adjacency.argmax(axis=1)[rows], columns)
        while (root[left] != root[right]).any():
            endpoint_roots = root[left], root[right]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        adjacency = adjacency & np.not_equal.outer(
            root[: len(adjacency)], root[column_offset:]
        )
    return root


def group_nodes(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies``, ``leader`` and ``n_links`` for each node.

    ``leader`` is the minimum ``first`` in the node's connected component. ``n_links`` is the link
    count per copy, including the links to the node's other copies.
    """
    components = connected_components(forests, "node", "root")
    linked = materialize(
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(nodes.select("node", "first"), "node")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    with_leaders = salted_join(linked, leaders, ["component"], spread_by="node")
    return nodes.join(
        with_leaders.select("node", "links", "leader"), "node", "left"
    ).select(
        "digest",
        "copies",
        F.coalesce("leader", "first").alias("leader"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
