"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Deduplicate identical shingle sets, keeping a count of their copies.
2. Prune sets with too many unique shingles to match any other set. This needs only a fraction of
   the shingles and eliminates most sets in a typical corpus.
3. Compute exact shingle frequencies over the remaining sets, merge shingles that occur in the same
   sets, and choose each set's prefix and join keys by frequency (see
   :mod:`cellarsweep.llm.prefix_filter`).
4. Join on prefixes and verify candidate pairs with enough matches (see
   :mod:`cellarsweep.llm.block_join`). The connected components of the links form the clusters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cellarsweep.llm.block_join import connecting_links, counted_links, meets_threshold
from cellarsweep.llm.columns import (
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)
from cellarsweep.llm.forests import group_nodes
from cellarsweep.llm.prefix_filter import Prefix, choose_prefix, min_required_overlap
from cellarsweep.llm.shingles import shingle_sets
from cellarsweep.llm.tasks import Batches, map_batches, split_text_blocks
from cellarsweep.operators.joins import bloom_prefilter, salted_join
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    short_lived_shuffles,
    temporary_tables,
    write_and_read,
)

# The prefilter extends each prefix by one required match per this many shingles.
_SHINGLES_PER_PREFILTER_MATCH = 8
# Non-null composite key that identifies a row. Sorts by document key, nulls last.
_IDENTITY_COLUMNS = ["keyless", "key", "text_hash"]


@dataclass(frozen=True)
class Similarity:
    """Shingle length in ``words``, and the minimum Jaccard index (``at_least``) to link texts."""

    words: int = 5
    at_least: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and up to 1"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.at_least).limit_denominator(10**6)


def _identity_columns(key: str, text: str) -> dict[str, Column]:
    key_col = F.col(key).cast("long")
    columns = (
        key_col.isNull(),
        F.coalesce(key_col, F.lit(0)),
        F.xxhash64(text_or_empty(text)),
    )
    return dict(zip(_IDENTITY_COLUMNS, columns))


def _select_by_identity(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of ``df`` per entry in ``identities``, deduplicating before the shuffle."""
    return df.dropDuplicates(_IDENTITY_COLUMNS).join(identities, _IDENTITY_COLUMNS)


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Summarize each row's shingle set as a ``digest``, a ``size`` and a long hash-ordered prefix.

    A set can match another only if at most ``spare`` of its prefix shingles are in no other prefix.
    """

    def summarize_set(shingles: np.ndarray) -> tuple[bytes, int, int, np.ndarray]:
        size = len(shingles)
        overlap = min_required_overlap(len(shingles), threshold)
        own_matches, partner_matches = (
            -(-n // _SHINGLES_PER_PREFILTER_MATCH) for n in (size, overlap)
        )
        prefix = shingles[: size - overlap + own_matches]
        return xxh3_128_digest(shingles), size, len(prefix) - partner_matches, prefix

    def summarize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in map(batch.__getitem__, split_text_blocks(batch["text"])):
                columns = zip(
                    *map(summarize_set, shingle_sets(rows["text"], similarity.words))
                )
                yield pa.record_batch(
                    [*rows.select(_IDENTITY_COLUMNS).columns, *map(pa.array, columns)],
                    names=[*_IDENTITY_COLUMNS, "digest", "size", "spare", "prefix"],
                )

    threshold = similarity.threshold
    schema = "keyless boolean, key long, text_hash long, digest binary, size long, spare long"
    return map_batches(texts, summarize_batches, f"{schema}, prefix array<long>")


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct set's ``node``, ``size``, ``copies``, ``first`` row and ``may_link``."""
    summaries = summaries.filter(F.col("size") > 0).withColumn(
        "owner", F.xxhash64("digest")
    )
    unique_shingle_counts = (
        summaries.select("owner", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    sets = (
        summaries.withColumn("row_number", F.monotonically_increasing_id())
        .groupBy("owner", "digest", "size", "spare")
        .agg(
            F.min("row_number").alias("node"),
            F.count("*").alias("copies"),
            F.min(F.struct(*_IDENTITY_COLUMNS)).alias("first"),
        )
    )
    # If two digests collide on their 64-bit hash, the count is unreliable, so prune neither set.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    may_link = has_collision | (F.coalesce("private", F.lit(0)) <= F.col("spare"))
    return sets.join(unique_shingle_counts, "owner", "left").select(
        "digest", "node", "size", "copies", "first", may_link.alias("may_link")
    )


def _find_shared_tokens(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``sets`` that share enough shingles to match, with their ``shared`` tokens.

    Shingles that occur in the same sets, as determined by a checksum, are merged into one token
    represented by the smallest of them. Each token has a ``weight`` (its number of shingles) and
    ``holders`` (the number of sets containing it).
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            for rows in map(batch.__getitem__, split_text_blocks(batch["text"])):
                shingles = pa.array(
                    shingle_sets(rows["text"], similarity.words), pa.list_(pa.int64())
                )
                yield pa.record_batch({"node": rows["node"], "shingles": shingles})

    identities = sets.select("node", "first.*")
    node_texts = _select_by_identity(
        bloom_prefilter(texts, identities, _IDENTITY_COLUMNS), identities
    ).select("node", "text")
    node_shingles = materialize(
        map_batches(node_texts, shingle_batches, "node long, shingles array<long>")
    )
    postings = node_shingles.select("node", F.explode("shingles").alias("shingle"))
    tokens = materialize(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor(F.xxhash64("node")).alias("checksum"),
        )
        .filter(F.col("holders") > 1)
        .groupBy("holders", "checksum")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
        .drop("checksum")
    )
    postings = bloom_prefilter(postings, tokens, ["shingle"])
    return (
        salted_join(
            postings, tokens, ["shingle"], spread_by="node", counted_in="holders"
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("shingle", "weight", "holders")).alias("shared"),
            F.sum("weight").alias("weight"),
        )
        .join(sets.select("node", "size", "copies"), "node")
        .filter(meets_threshold(F.col("weight"), F.col("size"), similarity.threshold))
    )


def _with_prefixes(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    def build_prefix(shared_tokens: pa.ListScalar, size: int) -> Prefix:
        columns = (column.to_numpy() for column in shared_tokens.values.flatten())
        prefix = choose_prefix(*columns, size, threshold)
        return prefix._replace(
            tokens=prefix.tokens.tobytes(), weights=prefix.weights.tobytes()
        )

    def build_prefix_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = zip(
                *map(build_prefix, batch["shared"], batch["size"].to_pylist())
            )
            yield pa.record_batch(
                [
                    batch["node"],
                    batch["copies"],
                    batch["size"],
                    *map(pa.array, columns),
                ],
                names=["node", "copies", "size", *Prefix._fields],
            )

    threshold = similarity.threshold
    schema = (
        "node long, copies long, size long, tokens binary, weights binary, length long, "
        "matches long, anchor long, sought array<long>, offered array<long>"
    )
    return map_batches(candidates, build_prefix_batches, schema)


def _cluster_rows(
    docs: DataFrame,
    similarity: Similarity,
    key: str,
    text: str,
    find_links: Callable[[DataFrame, Fraction], DataFrame],
) -> DataFrame:
    """Materialize each row's identity, ``size``, cluster ``leader`` and ``n_links`` found."""
    spark = docs.sparkSession
    texts = nest_input_columns(
        docs, **_identity_columns(key, text), text=text_or_empty(text)
    ).drop("row")
    output_folder = ScratchFolder(spark, "groups")
    with temporary_tables(), short_lived_shuffles(spark):
        summaries = materialize(_summarize_shingle_sets(texts, similarity))
        sets = materialize(_deduplicate_sets(summaries))
        candidates = _find_shared_tokens(texts, sets.filter("may_link"), similarity)
        prefixes = materialize(_with_prefixes(candidates, similarity))
        clusters = materialize(
            group_nodes(sets, find_links(prefixes, similarity.threshold))
        )

        rows = summaries.select(*_IDENTITY_COLUMNS, "size", "digest")
        non_empty_rows = rows.filter(F.col("size") > 0).withColumn(
            "origin", F.spark_partition_id()
        )
        clustered_rows = salted_join(
            non_empty_rows,
            clusters,
            ["digest"],
            spread_by="origin",
            counted_in="copies",
        ).drop("origin", "copies")
        empty_rows = rows.filter(F.col("size") == 0).withColumns(
            {"leader": F.struct(*_IDENTITY_COLUMNS), "n_links": F.lit(0)}
        )
        return write_and_read(
            clustered_rows.unionByName(empty_rows).drop("digest"), output_folder
        )


def find_similar_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``n_links`` is the number of other rows similar to the row, and ``component_id`` is the smallest
    key in its connected component, including its own. The threshold is inclusive. Shingles are
    compared by 64-bit hash; nothing else is approximated, and no results are capped.

    Within a large cluster, links between very close copies are counted without pairwise comparison,
    but each less similar member is compared with the whole cluster. If ``count_links`` is false,
    ``n_links`` is omitted and pairs that are already connected are not compared.

    Texts that are null or have no words never link. Otherwise duplicate rows link to each other,
    while rows that share only a key are unrelated. Null keys sort last, so ``component_id`` is null
    only if every key in the component is null. Other columns are ignored, and empty input returns
    an empty result.
    """
    find_links = counted_links if count_links else connecting_links
    return _cluster_rows(docs, similarity, key, text, find_links).select(
        F.when(~F.col("keyless"), F.col("key")).alias(key),
        F.col("size").alias("n_shingles"),
        F.when(~F.col("leader.keyless"), F.col("leader.key")).alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`find_similar_documents` cluster, unchanged.

    Links are not counted, so even a very large cluster of near duplicates takes roughly linear
    time. Rows with the same key and text are deduplicated even if they have no words.
    """
    clustered_rows = _cluster_rows(docs, similarity, key, text, connecting_links)
    representatives = clustered_rows.select("leader.*").distinct()
    return restore_input_columns(
        _select_by_identity(
            nest_input_columns(docs, **_identity_columns(key, text)), representatives
        )
    )
