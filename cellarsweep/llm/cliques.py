"""Detect cliques of near duplicates within a large cluster without pairwise comparison.

The centroid of a cluster is the c shingles that occur in a majority of its sets. A set that is
missing m of them and has e extra shingles is at distance m + t * e, where t is the threshold. Two
sets have an intersection of at least c - m1 - m2 shingles and a union of at most c + e1 + e2, so
they link if their distances sum to at most (1 - t) * c. The sets within half of that bound
therefore form a clique, and their link counts can be computed with a sum.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.llm.tasks import Batches, to_byte_buffer, map_batches
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize

_SET_COLUMNS = ["node", "component", "size", "copies"]


def find_proven_cliques(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node, component, links`` for the ``members`` close to their component's centroid.

    ``links`` is the total copies of the other sets in the clique, all of which are similar to it.
    """
    postings = _build_postings(members)
    centroids = materialize(_compute_centroids(members, postings))
    centroid_postings = salted_join(
        postings,
        centroids,
        ["component", "token"],
        spread_by="node",
        counted_in="holders",
    )
    missing = F.col("centre") - F.col("count")
    extra = F.col("size") - F.col("count")
    distance = missing * threshold.denominator + extra * threshold.numerator
    max_pair_distance = F.col("centre") * (threshold.denominator - threshold.numerator)
    overlaps = centroid_postings.groupBy(*_SET_COLUMNS, "centre").agg(
        F.sum("weight").alias("count")
    )
    clique_members = materialize(overlaps.filter(2 * distance <= max_pair_distance))

    aggregations = F.sum("copies").alias("all_copies"), F.count("*").alias("sets")
    totals = clique_members.groupBy("component").agg(*aggregations)
    return salted_join(
        clique_members, totals, ["component"], spread_by="node", counted_in="sets"
    ).select(
        "node", "component", (F.col("all_copies") - F.col("copies")).alias("links")
    )


def _build_postings(members: DataFrame) -> DataFrame:
    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            unpacked = batch.select(_SET_COLUMNS)
            for name in ("token", "weight"):
                data, offsets = to_byte_buffer(batch[f"{name}s"])
                lists = pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))
                unpacked = unpacked.append_column(name, lists)
            yield unpacked

    schema = (
        "".join(f"{name} long, " for name in _SET_COLUMNS)
        + "token array<long>, weight array<long>"
    )
    unpacked = map_batches(
        members.select(*_SET_COLUMNS, "tokens", "weights"), unpack, schema
    )
    return unpacked.select(*_SET_COLUMNS, F.inline(F.arrays_zip("token", "weight")))


def _compute_centroids(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per token in each component's centroid.

    ``holders`` is the number of sets containing the token, and ``centre`` is the centroid's total
    weight. A centroid has fewer than twice as many tokens as the component's average set.
    """
    component_sizes = materialize(
        members.groupBy("component").agg(F.count("*").alias("sets"))
    )
    token_counts = postings.groupBy("component", "token", "weight").agg(
        F.count("*").alias("holders")
    )
    return (
        salted_join(
            materialize(token_counts), component_sizes, ["component"], spread_by="token"
        )
        .filter(2 * F.col("holders") > F.col("sets"))
        .withColumn("centre", F.sum("weight").over(Window.partitionBy("component")))
        .drop("sets", "weight")
    )
