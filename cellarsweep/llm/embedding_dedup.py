"""Near-duplicate detection for embeddings, using learned binary codes and exact reranking.

1. Identical vectors are deduplicated into one node with a count of copies.
2. The codes are fitted on a bounded sample (see :mod:`cellarsweep.llm.binary_codes`), and every
   node is indexed in each Hamming table. Indexing shuffles only the codes, not the vectors.
3. Nodes with nearly the same code in a hot bucket are hash-partitioned into bounded blocks, so that
   a large cluster does not blow up the join output. Every other node is a singleton block.
4. Blocks that share a bucket and are within the Hamming radius are compared on their original
   vectors (see :mod:`cellarsweep.llm.forests`).
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.binary_codes import CodeBook, fit_code_book, normalize_rows
from cellarsweep.llm.forests import compare_blocks, group_nodes
from cellarsweep.llm.tasks import lengths_to_offsets, prepare_workers
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    short_lived_shuffles,
    temporary_tables,
    write_and_read,
)

log = logging.getLogger(__name__)

# A bucket with more nodes than this is considered hot and checked for a near-duplicate cluster.
CROWDED_BUCKET = 16
NODES_PER_BLOCK = 1_024
COMPONENTS_PER_BLOCK = 1 << 20
MIN_SUBSTRING_BITS = 12


@dataclass(frozen=True)
class EmbeddingSimilarity:
    """Similarity settings. Vectors link if their cosine similarity is ``at_least`` or higher.

    The index is sized to achieve ``recall`` for pairs at the threshold; recall is higher for more
    similar pairs. It is fitted on at most ``sample_rows`` vectors, or fewer if their total number
    of components would exceed ``sample_components``.
    """

    at_least: float = 0.98
    recall: float = 0.99
    sample_rows: int = 10_000
    sample_components: int = 4_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.at_least <= 1 and 0 < self.recall <= 1 and self.sample_rows > 0
        ):
            raise ValueError(
                "cosine and recall must be above 0 and up to 1, with a row to sample"
            )


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all components as a flat array of doubles, along with each vector's offsets.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(pc.list_value_length(vectors).to_numpy())
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -exponents.repeat(np.diff(offsets))), offsets


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return unit vectors of dimension ``dim``. Shorter ones are padded; longer ones wrap around."""
    values, offsets = _flatten_vectors(vectors)
    rows = np.arange(len(vectors)).repeat(np.diff(offsets))
    flat_indices = rows * dim + (np.arange(len(values)) - offsets[rows]) % dim
    return normalize_rows(
        np.bincount(flat_indices, values, len(vectors) * dim).reshape(-1, dim)
    )


def _fit_index_codes(
    nodes: DataFrame, similarity: EmbeddingSimilarity
) -> CodeBook | None:
    """Fit a code book on a sample, with about one bucket per node of the largest ``space``."""
    space_counts = nodes.groupBy("space").count()
    most_common_dim = (
        space_counts.groupBy("space.width")
        .agg(F.sum("count").alias("nodes"), F.max("count"))
        .orderBy(F.desc("nodes"), "width")
        .first()
    )
    if most_common_dim is None:
        return None
    dim, num_nodes, max_space_size = most_common_dim
    sample_size = min(
        similarity.sample_rows, max(1, similarity.sample_components // dim)
    )
    is_sampled = F.pmod("digest.low", F.lit(num_nodes)) < 2 * sample_size + 16
    sample = (
        nodes.filter((F.col("space.width") == dim) & is_sampled)
        .orderBy("digest")
        .limit(sample_size)
    )
    unit_vectors = _to_unit_vectors(
        sample.select("vector").toArrow()["vector"].combine_chunks(), dim
    )
    bits = max(MIN_SUBSTRING_BITS, max_space_size.bit_length())
    return fit_code_book(
        unit_vectors, similarity.at_least, similarity.recall, bits, similarity.seed
    )


def _assign_buckets(nodes: DataFrame, code_book: CodeBook) -> DataFrame:
    """Return a ``bucket, node, sketch`` row for each node in each Hamming table."""

    def encode(vectors: pa.Array) -> pa.Array:
        sketches, substrings = code_book_bc.value.encode(
            _to_unit_vectors(vectors, len(code_book_bc.value.mean))
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * substrings.shape[1]
        substring_lists = pa.ListArray.from_arrays(offsets, substrings.ravel())
        return pa.StructArray.from_arrays(
            [sketches, substring_lists], ["sketch", "substrings"]
        )

    prepare_workers(nodes.sparkSession)
    code_book_bc = nodes.sparkSession.sparkContext.broadcast(code_book)
    code = F.arrow_udf(encode, "sketch long, substrings array<long>")("vector").alias(
        "code"
    )
    encoded = materialize(nodes.select("node", "space", code))
    return encoded.select(
        "node", "space", "code.sketch", F.posexplode("code.substrings")
    ).select(F.xxhash64("space", "pos", "col").alias("bucket"), "node", "sketch")


def _build_hot_bucket_blocks(
    bucketed: DataFrame, nodes: DataFrame, radius: int
) -> DataFrame:
    """Assign a ``block`` to each ``node`` that is within ``radius`` of a hot bucket's pivot."""
    hot_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(
            F.count("*").alias("nodes"),
            F.min_by("sketch", F.xxhash64("*")).alias("pivot"),
        )
        .filter(F.col("nodes") > CROWDED_BUCKET)
    )
    load = F.greatest(
        F.col("space.width") / COMPONENTS_PER_BLOCK, F.lit(1 / NODES_PER_BLOCK)
    )
    members = materialize(
        salted_join(
            bucketed, hot_buckets, ["bucket"], spread_by="node", counted_in="nodes"
        )
        .filter(F.bit_count(F.col("sketch").bitwiseXOR(F.col("pivot"))) <= radius)
        .groupBy("node")
        .agg(F.max_by("bucket", F.struct("nodes", "bucket")).alias("home"))
        .join(nodes.select("node", load.alias("load")), "node")
    )
    bucket_stats = members.groupBy("home").agg(
        F.ceil(F.sum("load")).alias("parts"), F.count("*").alias("nodes")
    )
    # Set the sign bit so the id cannot collide with that of a singleton block.
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).bitwiseOR(-(2**63))
    members_with_stats = salted_join(
        members, bucket_stats, ["home"], spread_by="node", counted_in="nodes"
    )
    return materialize(members_with_stats.select("node", block.alias("block")))


def _candidate_pairs(
    bucketed: DataFrame, block_assignments: DataFrame, radius: int
) -> DataFrame:
    """Return the block pairs that share a bucket and may have sketches within ``radius``.

    For each block in a bucket, the index stores the bitwise AND (``all``) and OR (``any``) of its
    members' sketches, which give a lower bound on the Hamming distance.
    """

    def bits_only_in(left: str, right: str) -> Column:
        return F.col(f"{left}.all").bitwiseAND(F.bitwise_not(f"{right}.any"))

    singletons = bucketed.join(block_assignments, "node", "left_anti").select(
        "bucket", "node", "sketch", "sketch"
    )
    index = (
        bucketed.join(block_assignments, "node")
        .groupBy("bucket", "block")
        .agg(F.bit_and("sketch").alias("all"), F.bit_or("sketch").alias("any"))
        .union(singletons)
        .select("bucket", F.struct("block", "all", "any").alias("own"))
    )
    min_distance = F.bit_count(
        bits_only_in("own", "other").bitwiseOR(bits_only_in("other", "own"))
    )
    return (
        salted_join(index, index.toDF("bucket", "other"), ["bucket"], spread_by="own")
        .filter((F.col("own.block") > F.col("other.block")) & (min_distance <= radius))
        .select(F.col("own.block").alias("light"), F.col("other.block").alias("heavy"))
        .distinct()
    )


def _verify_cosine_matches(
    left: pa.StructArray, right: pa.StructArray, at_least: float
) -> np.ndarray:
    """Return a Boolean matrix of member pairs with cosine >= ``at_least``, in double precision."""
    left_matrix, right_matrix = (
        _flatten_vectors(x.field("vector"))[0].reshape(len(x), -1)
        for x in (left, right)
    )
    norm_products = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    return left_matrix @ right_matrix.T / norm_products >= at_least


def _forests(nodes: DataFrame, similarity: EmbeddingSimilarity) -> DataFrame:
    code_book = _fit_index_codes(nodes, similarity)
    if code_book is None:
        return nodes.select("node", "node", "copies").toDF("node", "root", "links")
    log.info(
        "%d tables of %d bits, recall %.3f",
        code_book.tables,
        code_book.substring_bits,
        code_book.recall,
    )
    bucketed = _assign_buckets(nodes, code_book)
    block_assignments = _build_hot_bucket_blocks(bucketed, nodes, code_book.radius)
    member = F.struct("node", "copies", "vector")
    hot_blocks = (
        nodes.join(block_assignments, "node")
        .groupBy("block")
        .agg(F.collect_list(member))
    )
    blocks = materialize(hot_blocks.toDF("block", "members")).union(
        nodes.select("node", F.array(member))
    )
    pairs = _candidate_pairs(bucketed, block_assignments, code_book.radius)
    rerank = partial(_verify_cosine_matches, at_least=similarity.at_least)
    return materialize(compare_blocks(blocks, pairs, F.col("block") < 0, rerank))


def _with_digests(
    rows: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    """Return ``key``, ``vector``, ``space`` and a 128-bit ``digest``, null if the row cannot link."""
    is_float32 = rows.select(vector).dtypes[0][1] == "array<float>"
    values = F.col(vector) if is_float32 else F.col(vector).cast("array<double>")
    label = F.col(within) if within else F.lit(0)
    can_link = (
        label.isNotNull()
        & F.forall(values, lambda x: F.abs(x) < float("inf"))
        & F.exists(values, lambda x: x != 0)
    )
    digest_halves = (
        F.xxhash64(F.lit(half), label, values).alias(half) for half in ("high", "low")
    )
    return rows.select(
        F.col(key).cast("long"),
        values,
        F.struct(label.alias("label"), F.size(values).alias("width")),
        F.when(can_link, F.struct(*digest_halves)),
    ).toDF("key", "vector", "space", "digest")


def find_similar_embeddings(
    rows: DataFrame,
    similarity: EmbeddingSimilarity = EmbeddingSimilarity(),
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    ``n_links`` is the number of other rows found to be similar, and ``component_id`` is the
    smallest key in the row's connected component; the row with that key is kept. Every link is
    verified on the original vectors, and the threshold is inclusive. Bucket sizes are not capped,
    so counting the links in a large cluster takes one matrix product per pair of its blocks.

    Vectors link only if they have the same dimension and, if ``within`` is given, the same non-null
    value in that column. A vector that is null, empty or zero, or has a null or non-finite
    component, never links. Duplicate rows link with each other and get the same result. Null keys
    sort last and are never kept. Other columns are ignored, and empty input produces empty output.
    """
    spark = rows.sparkSession
    hashed = _with_digests(rows, key, vector, within)
    output_dir = ScratchFolder(spark, "groups")
    with temporary_tables(), short_lived_shuffles(spark):
        nodes = materialize(
            hashed.filter(F.isnotnull("digest"))
            .groupBy("digest", "space")
            .agg(F.first("vector"), F.min("key"), F.count("*"))
            .toDF("digest", "space", "vector", "first", "copies")
            .withColumn("node", F.monotonically_increasing_id())
        )
        groups = materialize(group_nodes(nodes, _forests(nodes, similarity)))

        partition_id = F.spark_partition_id().alias("origin")
        row_digests = materialize(hashed.select("key", "digest", partition_id))
        valid_rows, invalid_rows = (
            row_digests.filter(predicate("digest"))
            for predicate in (F.isnotnull, F.isnull)
        )
        linked = salted_join(
            valid_rows, groups, ["digest"], spread_by="origin", counted_in="copies"
        )
        component = F.coalesce("leader", "key")
        results = linked.unionByName(invalid_rows, allowMissingColumns=True).select(
            "key",
            F.zeroifnull("n_links"),
            component,
            (F.col("key") == component).eqNullSafe(True),
        )
        return write_and_read(
            results.toDF(key, "n_links", "component_id", "kept"), output_dir
        )
