"""Block-based similarity join over sets whose prefixes have already been selected.

Sets with the same anchor are hash-partitioned into bounded parts, and the near duplicates within
a part form a block; most blocks have one or two sets. Keys are joined at block level, so a large
cluster of near duplicates does not blow up the join output, while unrelated sets that only share
a passage each join on their own keys. Block pairs with enough matching keys are verified in a task
(see :mod:`cellarsweep.llm.forests`).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.cliques import find_proven_cliques
from cellarsweep.llm.forests import compare_blocks
from cellarsweep.llm.prefix_filter import COMPOUND, Block
from cellarsweep.llm.tasks import Batches, map_batches, lengths_to_offsets
from cellarsweep.operators.components import connected_components
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize, materialize_with_metric

SETS_PER_BLOCK = 1_000
TOKENS_PER_BLOCK = 128_000


def meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part.cast("long") * threshold.denominator >= total * threshold.numerator


def counted_links(prefixed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return spanning forests that count every link once, skipping comparisons in proven cliques."""
    hub_links, non_hub_sets = _find_hub_links(prefixed, threshold)
    if non_hub_sets is None:
        return hub_links
    clustered_sets = materialize(
        non_hub_sets.filter(F.isnotnull("component")).drop("sought", "offered")
    )
    cliques = materialize(find_proven_cliques(clustered_sets, threshold))
    non_hub_sets = non_hub_sets.drop("component").join(
        cliques.drop("links"), "node", "left"
    )
    return hub_links.union(cliques).union(
        _find_cross_component_links(non_hub_sets, threshold)
    )


def connecting_links(prefixed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return forests with the same connectivity as :func:`counted_links`, but partial link counts."""
    hub_links, non_hub_sets = _find_hub_links(prefixed, threshold)
    return (
        hub_links
        if non_hub_sets is None
        else hub_links.union(_find_cross_component_links(non_hub_sets, threshold))
    )


def _find_hub_links(
    prefixed: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame | None]:
    """Return the forests of all links that involve a hub, and the non-hub sets (None if empty).

    A hub is part 0 of an anchor. Hubs connect most of a large cluster in linear time. Non-hub sets
    that end up in a large connected component are labelled with that ``component``.
    """
    partitioned = _assign_parts(prefixed)
    is_hub = F.col("part") == 0
    blocks, has_non_hub_sets = materialize_with_metric(
        _build_blocks(partitioned, threshold), F.max(~is_hub)
    )
    pairs = _candidate_pairs(_build_inverted_index(blocks, is_hub), threshold)
    hub_links = materialize(_forests(blocks, pairs, is_hub, threshold))
    if not has_non_hub_sets:
        return hub_links, None

    members = connected_components(hub_links, "node", "root")
    large_components = (
        members.groupBy("component").count().filter(F.col("count") >= SETS_PER_BLOCK)
    )
    component_labels = salted_join(
        members,
        large_components,
        ["component"],
        "left_semi",
        spread_by="node",
        counted_in="count",
    ).unionByName(
        large_components.select("component", F.col("component").alias("node"))
    )
    return hub_links, partitioned.filter(~is_hub).drop("part").join(
        component_labels, "node", "left"
    )


def _find_cross_component_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the forests of all links among ``sets``, except those within a known ``component``."""
    sets = materialize(sets.withColumn("anchor", F.xxhash64("anchor", "component")))
    blocks = materialize(
        _build_blocks(_assign_parts(sets), threshold, F.min("component"))
    )

    # Exclude one component per key from the probe side, so its blocks never join with each other.
    index = _build_inverted_index(blocks, F.lit(True))
    excluded_components = (
        index.groupBy("key").agg(F.min("own.component").alias("waiting")).dropna()
    )
    index = salted_join(index, excluded_components, ["key"], "left", spread_by="own")
    is_probe = F.coalesce(F.col("own.component") != F.col("waiting"), F.lit(True))
    index = materialize(index.withColumn("leads", is_probe).drop("waiting"))
    pairs = _candidate_pairs(index, threshold)
    return materialize(_forests(blocks, pairs, F.isnull("component"), threshold))


def _assign_parts(prefixed: DataFrame) -> DataFrame:
    """Add a zero-based ``part`` that splits each anchor's sets to fit the block size limits."""
    num_values = F.length("tokens") / 8 + F.size("sought") + F.size("offered")
    load = F.greatest(num_values / TOKENS_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK))
    hot_anchors = materialize(
        prefixed.groupBy("anchor")
        .agg(F.ceil(F.sum(load)).alias("parts"), F.count("*").alias("sets"))
        .filter(F.col("parts") > 1)
    )
    part = F.zeroifnull(F.pmod(F.xxhash64("node"), "parts")).alias("part")
    return salted_join(
        prefixed, hot_anchors, ["anchor"], "left", spread_by="node", counted_in="sets"
    ).select(*prefixed.columns, part)


def _build_blocks(
    partitioned: DataFrame, threshold: Fraction, component: Column | None = None
) -> DataFrame:
    """Return one row per block: its members, the union of their keys, and ``component`` if known."""

    def split_batches(batches: Batches) -> Batches:
        return (_split_by_pivot(batch, threshold) for batch in batches)

    member_columns = "node", "copies", "size", "matches", "length", "tokens", "weights"
    parts = partitioned.groupBy("anchor", "part").agg(
        F.lit(component).cast("long").alias("component"),
        F.collect_list(F.struct(*member_columns, "sought", "offered")).alias("members"),
    )
    sought_keys, offered_keys = (
        F.flatten(f"members.{field}") for field in ("sought", "offered")
    )
    return map_batches(parts, split_batches, parts.schema.toDDL()).select(
        "part",
        "component",
        F.array_min("members.node").alias("block"),
        F.aggregate(
            "members.size", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("bulk"),
        F.array_min("members.matches").alias("matches"),
        F.array_min("members.size").alias("smallest"),
        F.array_max("members.size").alias("largest"),
        F.array_distinct(sought_keys).alias("sought"),
        F.array_except(offered_keys, sought_keys).alias("offered"),
        F.transform("members", lambda x: x.dropFields("sought", "offered")).alias(
            "members"
        ),
    )


def _split_by_pivot(parts: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Split the ``members`` of each part into one row per group of near duplicates."""
    sizes = parts["members"].value_lengths().to_numpy()
    members = parts["members"].flatten()
    pivots = lengths_to_offsets(sizes)[:-1].repeat(sizes)
    for start, size in zip(lengths_to_offsets(sizes)[:-1][sizes > 1], sizes[sizes > 1]):
        pivots[start : start + size] += Block(members.slice(start, size)).pivots(
            threshold
        )
    unique_pivots, counts = np.unique(pivots, return_counts=True)
    sorted_members = members.take(np.argsort(pivots, kind="stable"))
    member_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), sorted_members, parts["members"].type
    )
    parent_indices = np.arange(len(parts)).repeat(sizes)[unique_pivots]
    return (
        parts.drop_columns("members")
        .take(parent_indices)
        .append_column("members", member_lists)
    )


def _build_inverted_index(blocks: DataFrame, is_probe: Column) -> DataFrame:
    """Return one row per block and ``key``.

    ``seeks`` marks the block's ``sought`` keys, and ``leads`` marks the probe side of the self-join.
    """
    block_info = F.struct(
        "bulk", "block", "matches", "smallest", "largest", "component"
    ).alias("own")
    keys = F.posexplode(F.concat("sought", "offered")).alias("place", "key")
    exploded = blocks.select(
        block_info, is_probe.alias("leads"), F.size("sought").alias("sought"), keys
    )
    return exploded.select(
        "key", (F.col("place") < F.col("sought")).alias("seeks"), "own", "leads"
    )


def _candidate_pairs(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate (``light``, ``heavy``) block pairs with at least one on the probe side."""
    left, right = F.col("own"), F.col("other")
    # The probe side's ``seeks`` flag is part of the join key, so two ``offered`` keys never match.
    matching_flags = F.when(F.col("seeks"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    right_index = index.select("key", F.explode(matching_flags), "own", "leads")
    right_index = right_index.toDF("key", "seeks", "other", "leads_too")
    smaller_block, larger_block = (
        func(left, right)["block"] for func in (F.least, F.greatest)
    )
    is_compound = F.col("key").bitwiseAND(COMPOUND) != 0
    required_matches = F.when(is_compound, 1).otherwise(
        F.least(left["matches"], right["matches"])
    )
    return (
        salted_join(
            index.filter("leads"), right_index, ["key", "seeks"], spread_by="own"
        )
        .filter((left < right) | ~F.col("leads_too"))
        .filter(F.coalesce(left["component"] != right["component"], F.lit(True)))
        .filter(meets_threshold(left["largest"], right["smallest"], threshold))
        .filter(meets_threshold(right["largest"], left["smallest"], threshold))
        .groupBy(smaller_block.alias("light"), larger_block.alias("heavy"))
        .agg((F.count("*") >= F.min(required_matches)).alias("enough"))
        .filter("enough")
    )


def _forests(
    blocks: DataFrame, pairs: DataFrame, inside: Column, threshold: Fraction
) -> DataFrame:
    def verify(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
        return Block(left).links_to(Block(right), threshold)

    return compare_blocks(blocks, pairs, inside, verify)
