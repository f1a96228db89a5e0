"""Token ID pair counts, stored in dense vectors indexed by minimal perfect hashes.

Distinct pairs are sharded by their first ID, and each shard's hash is built in one task. Partial
counts are scattered into dense vectors and summed by tree aggregation, which bounds the number of
vectors per task regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.perfect_hash import PerfectHash
from cellarsweep.llm.tasks import Batches, map_batches, prepare_workers
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    materialize_with_metric,
    temporary_tables,
    write_and_read,
)

# A pair is packed into one integer: (first_id << ID_BITS) + second_id.
ID_BITS = 32
PAIRS_PER_SHARD = 1 << 17
PARTIAL_COUNTS_PER_LEAF = 1 << 19
FAN_IN = 16

_HASH = ["starts", "words", "keys"]
_VECTORS = "shard long, branch long, counts binary"


class Shard:
    """One shard's pair ``counts`` and ``is_best`` flags, indexed by ``hash`` slot."""

    def __init__(self, stored: dict):
        self.hash = PerfectHash.from_bytes([stored[field] for field in _HASH])
        self.counts = np.frombuffer(stored["counts"], np.int64)
        first_ids, group_indices = np.unique(
            self.hash.keys >> ID_BITS, return_inverse=True
        )
        max_counts = np.zeros(len(first_ids), np.int64)
        np.maximum.at(max_counts, group_indices, self.counts)
        self.is_best = self.counts == max_counts[group_indices]


@dataclass(frozen=True)
class PairLookup:
    """In-memory lookup table of all :class:`PairCounts` shards, keyed by shard ID."""

    shards: dict[int, Shard]
    shard_count: int

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count (0 if unknown) and whether it is the max for its first ID."""
        counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        shard_ids = (pairs >> ID_BITS) % self.shard_count
        for shard_id, shard in self.shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            slots = shard.hash.slots(pairs[indices])
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            counts[indices], is_best[indices] = (
                shard.counts[slots],
                shard.is_best[slots],
            )
        return counts, is_best


@dataclass(frozen=True)
class PairCounts:
    """Counts of ``pair_count`` distinct pairs, with one ``stored`` row per non-empty shard."""

    stored: DataFrame
    shard_count: int
    pair_count: int

    def in_memory(self) -> PairLookup:
        """Collect the shards to the driver, using 18 bytes per pair."""
        shards = {row.shard: Shard(row.asDict()) for row in self.stored.collect()}
        return PairLookup(shards, self.shard_count)

    def rows(self) -> DataFrame:
        """Return one row per pair, with columns ``a_id``, ``b_id``, ``count`` and ``is_best``.

        ``is_best`` is true if no pair with the same ``a_id`` has a higher count.
        """

        def unpack_shards(batches: Batches) -> Batches:
            for batch in batches:
                for shard in map(Shard, batch.to_pylist()):
                    columns = (
                        *np.divmod(shard.hash.keys, 1 << ID_BITS),
                        shard.counts,
                        shard.is_best,
                    )
                    yield pa.record_batch(
                        list(columns), ["a_id", "b_id", "count", "is_best"]
                    )

        return map_batches(
            self.stored,
            unpack_shards,
            "a_id long, b_id long, count long, is_best boolean",
        )


def _build_shard_hash(key: tuple[pa.Scalar, ...], pairs: pa.Table) -> pa.Table:
    buffers = PerfectHash.of(pairs["pair"].to_numpy()).to_bytes()
    return pa.Table.from_pylist(
        [{"shard": key[0].as_py(), **dict(zip(_HASH, buffers))}]
    )


def _vector_row(key: tuple[pa.Scalar, ...], counts: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": [key[0]], "branch": [key[1]], "counts": [counts.tobytes()]}
    )


def _to_dense_counts(
    key: tuple[pa.Scalar, ...], partials: pa.Table, shard: pa.Table
) -> pa.Table:
    shard_hash = PerfectHash.from_bytes([shard[field][0].as_py() for field in _HASH])
    slots = shard_hash.slots(partials["pair"].to_numpy())
    if (slots < 0).any():
        raise LookupError(
            "a counted pair is missing from the hash that was built of them all"
        )
    counts = np.zeros(len(shard_hash.keys), np.int64)
    np.add.at(counts, slots, partials["count"].to_numpy())
    return _vector_row(key, counts)


def _sum_vectors(key: tuple[pa.Scalar, ...], vectors: pa.Table) -> pa.Table:
    return _vector_row(
        key, sum(np.frombuffer(x.as_buffer(), np.int64) for x in vectors["counts"])
    )


def _tree_sum(partials: DataFrame, hashes: DataFrame, num_leaves: int) -> DataFrame:
    """Tree-aggregate partial counts into one ``counts`` vector per ``shard``."""
    leaf_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_leaves))
    all_leaf_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_leaves - 1)))
    vectors = (
        partials.withColumn("branch", leaf_id)
        .groupBy("shard", "branch")
        .cogroup(hashes.withColumn("branch", all_leaf_ids).groupBy("shard", "branch"))
        .applyInArrow(_to_dense_counts, _VECTORS)
    )
    num_branches = num_leaves
    while True:
        parents = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN))
        vectors = parents.groupBy("shard", "branch").applyInArrow(
            _sum_vectors, _VECTORS
        )
        if (num_branches := -(-num_branches // FAN_IN)) == 1:
            return vectors.drop("branch")


def sum_pair_counts(partials: DataFrame) -> PairCounts:
    """Sum the ``count`` column of ``partials`` by ``pair``."""
    prepare_workers(partials.sparkSession)
    scratch_dir = ScratchFolder(partials.sparkSession, "pair-counts")
    with temporary_tables():
        partials, partial_count = materialize_with_metric(partials, F.count("*"))
        pairs, pair_count = materialize_with_metric(
            partials.select("pair").distinct(), F.count("*")
        )
        num_shards = max(1, -(-pair_count // PAIRS_PER_SHARD))
        shard_id = F.shiftright("pair", ID_BITS) % num_shards
        hashes = materialize(
            pairs.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(
                _build_shard_hash,
                "shard long, starts binary, words binary, keys binary",
            )
        )
        num_leaves = max(1, -(-partial_count // (num_shards * PARTIAL_COUNTS_PER_LEAF)))
        vectors = _tree_sum(partials.withColumn("shard", shard_id), hashes, num_leaves)
        return PairCounts(
            write_and_read(hashes.join(vectors, "shard"), scratch_dir),
            num_shards,
            pair_count,
        )
