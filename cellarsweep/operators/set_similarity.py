"""Exact Jaccard similarity join. Candidate pairs come from equi-joins, never from a cross join."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import ColumnOrName, typed_literal, jaccard
from cellarsweep.operators.joins import join_pair_values, salted_join
from cellarsweep.operators.reshape import repartition_for_fan_out
from cellarsweep.workspace import materialize, materialize_with_metric

# A set that needs more subset signatures than this is treated as large.
SUBSETS_PER_SET = 128
# A large set whose prefix elements occur in more sets than this on average is matched by its parts.
HOLDERS_PER_RARE_ELEMENT = 8

_HASH_BITS = 63


def jaccard_self_join(
    sets: DataFrame, key: str, elements: ColumnOrName, threshold: float
) -> DataFrame:
    """Return all pairs ``left_id < right_id`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``elements`` must be a sorted, deduplicated array, and ``key`` must be unique. There are no
    false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and not above 1, but is {threshold}"
        )
    sets = materialize(
        repartition_for_fan_out(sets, key).select(key, elements).toDF("id", "elements")
    )
    pairs = materialize(generate_candidate_pairs(sets, threshold).distinct())
    return (
        join_pair_values(pairs, sets, "elements")
        .select("left_id", "right_id", jaccard("left", "right").alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``left_id < right_id`` that cover all similar ``id, elements`` rows.

    The result may contain duplicates. Small sets are joined on a signature of their common subset.
    A large set is joined on its rarest elements (prefix filtering) or, if those are too frequent,
    split into parts that are joined on subset signatures.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    max_small_size = _max_small_set_size(ratio)
    hashes = F.transform(
        "elements", lambda x: F.shiftrightunsigned(F.xxhash64(x), 64 - _HASH_BITS)
    )
    sets = sets.withColumns({"size": F.size("elements"), "hashes": hashes})
    signatures = _subset_join_keys(
        sets.filter(F.col("size").between(1, max_small_size)), ratio, max_small_size
    )
    deletions = F.col("own")
    other_deletions = F.col("partner")
    candidates = _join_candidates(
        signatures.filter(deletions >= other_deletions),
        signatures.filter(deletions <= other_deletions),
    )

    eligible_sets = sets.filter(
        F.col("size") >= math.ceil(ratio * (max_small_size + 1))
    )
    prefixes = _prefixes(eligible_sets, ratio, max_small_size)
    prefixes, has_frequent_prefix = materialize_with_metric(prefixes, F.max("crowded"))
    candidates = candidates.union(
        _prefix_filter_candidates(prefixes, ratio, max_small_size)
    )
    if has_frequent_prefix:
        parts = materialize(
            repartition_for_fan_out(_parts(eligible_sets, ratio, max_small_size), "id")
        )
        probe_parts = parts.join(prefixes.filter("crowded"), "id", "left_semi")
        sides = (
            _subset_join_keys(side, ratio, max_small_size)
            for side in (probe_parts, parts)
        )
        candidates = candidates.union(_join_candidates(*sides))
    return (
        candidates.filter(F.col("id") != F.col("other"))
        .select(F.least("id", "other"), F.greatest("id", "other"))
        .toDF("left_id", "right_id")
    )


def _max_unshared_elements(size: int, ratio: Fraction) -> int:
    """Return how many elements of a set of ``size`` can be missing from a similar set."""
    return size - math.ceil(ratio * size)


def _max_small_set_size(ratio: Fraction) -> int:
    for size in count(1):
        num_subsets = sum(
            math.comb(size, n) for n in range(_max_unshared_elements(size, ratio) + 1)
        )
        if max(size, num_subsets) > SUBSETS_PER_SET:
            return size - 1


def _deletion_variants(size: int, ratio: Fraction) -> Iterator[dict]:
    """Yield each choice of positions to delete, with each deletion count allowed for the other set."""
    for deletions in range(_max_unshared_elements(size, ratio) + 1):
        for other_deletions in range(math.floor((size - deletions) / ratio) - size + 1):
            for positions in combinations(range(size), deletions):
                yield {
                    "places": positions,
                    "own": deletions,
                    "partner": other_deletions,
                }


def _subset_join_keys(
    sets: DataFrame, ratio: Fraction, max_small_size: int
) -> DataFrame:
    """Generate the join keys for sets with at most ``max_small_size`` ``hashes``.

    A key is a subset signature plus the number of elements deleted from each side. Only counts that
    meet the threshold are generated, so two sets share a key if and only if they are similar.
    """
    variants_by_size = typed_literal(
        [list(_deletion_variants(size, ratio)) for size in range(max_small_size + 1)],
        "array<array<struct<places: array<int>, own: int, partner: int>>>",
    )
    set_hash = F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    subset_hash = F.aggregate(
        "places", "whole", lambda acc, i: acc.bitwiseXOR(F.get("hashes", i))
    )
    return (
        sets.withColumn("whole", set_hash)
        .select(
            "id", "hashes", "whole", F.inline(F.get(variants_by_size, F.size("hashes")))
        )
        .select("id", subset_hash.alias("subset"), "own", "partner")
    )


def _join_candidates(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
    index_keys = index_keys.toDF("other", "subset", "partner", "own")
    matches = salted_join(
        probe_keys, index_keys, ["subset", "own", "partner"], spread_by="id"
    )
    return matches.select("id", "other")


def _parts(sets: DataFrame, ratio: Fraction, max_small_size: int) -> DataFrame:
    """Split each set into small parts, such that similar sets have at least one similar part.

    If two similar sets are both split on one bit of their element hashes, at least one pair of
    halves is also similar. Halves are split recursively on further bits for as long as they, or a
    similar set, could be large.
    """
    min_size = math.ceil(ratio * (max_small_size + 1))
    # Hashes that share a bit prefix are adjacent once sorted, so check sliding windows of min_size.
    num_windows = F.col("size") - min_size + 1
    window_bounds = (
        F.slice(F.sort_array("hashes"), start, num_windows) for start in (1, min_size)
    )
    min_xor = F.array_min(
        F.zip_with(*window_bounds, lambda low, high: low.bitwiseXOR(high))
    )

    def shift_hash(num_bits: Column) -> Column:
        return F.call_function("shiftright", F.col("hash"), num_bits)

    is_upper = shift_hash(F.col("bit") - 1) % 2 == 1
    halves = (
        F.collect_list(F.when(in_half, F.col("hash")))
        for in_half in (is_upper, ~is_upper)
    )
    return (
        sets.withColumn(
            "bit", F.explode(F.sequence(F.length(F.bin(min_xor)), F.lit(_HASH_BITS)))
        )
        .select("id", "bit", F.explode("hashes").alias("hash"))
        .groupBy("id", "bit", shift_hash(F.col("bit")))
        .agg(F.count("*").alias("size"), F.array(*halves).alias("halves"))
        .filter(F.col("size") >= min_size)
        .select("id", F.explode("halves").alias("hashes"))
        .filter(F.size("hashes").between(1, max_small_size))
    )


def _meets_threshold(part: Column, share: Fraction, total: Column) -> Column:
    return part.cast("long") * share.denominator >= total.cast("long") * share.numerator


def _prefixes(sets: DataFrame, ratio: Fraction, max_small_size: int) -> DataFrame:
    """Return each set's rarest elements, flagging large sets as ``crowded`` if even those are frequent.

    With elements sorted by ascending frequency, similar sets share one among their first few (the
    prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    postings = sets.select("id", "size", F.explode("elements").alias("element"))
    frequencies = postings.groupBy("element").count()
    size = F.col("size")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "element")))
    num_postings = F.aggregate(
        "prefix.count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    max_postings = HOLDERS_PER_RARE_ELEMENT * F.size("prefix")
    return (
        salted_join(
            postings, frequencies, ["element"], spread_by="id", counted_in="count"
        )
        .groupBy("id", "size")
        .agg(
            F.filter(
                by_frequency, lambda _, i: _meets_threshold(size - i, ratio, size)
            ).alias("prefix")
        )
        .withColumn("crowded", (size > max_small_size) & (num_postings > max_postings))
        .select("id", "size", "crowded", F.posexplode("prefix").alias("place", "entry"))
        .filter(F.col("entry.count") > 1)
        .select(
            "entry.element",
            "id",
            "size",
            (size - F.col("place")).alias("rest"),
            "crowded",
        )
    )


def _prefix_filter_candidates(
    prefixes: DataFrame, ratio: Fraction, max_small_size: int
) -> DataFrame:
    """Return candidates ``id, other`` where ``id`` is large, not ``crowded``, and the larger set."""
    larger = prefixes.filter((F.col("size") > max_small_size) & ~F.col("crowded"))
    smaller = prefixes.filter(
        _meets_threshold(F.col("rest"), 2 * ratio / (1 + ratio), F.col("size"))
    )
    smaller = smaller.drop("crowded").toDF(
        "element", "other", "other_size", "other_rest"
    )
    max_overlap = F.least("rest", "other_rest")
    return (
        salted_join(larger, smaller, ["element"], spread_by="id")
        .filter(F.col("other_size") <= F.col("size"))
        .filter(
            _meets_threshold(
                max_overlap, ratio, F.col("size") + F.col("other_size") - max_overlap
            )
        )
        .select("id", "other")
    )
