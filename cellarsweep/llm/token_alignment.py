"""Align the tokens of two tokenizers, A and B, by their byte spans.

Both encode the text with a leading space. Token boundaries shared by both tokenizers split the
tokens into *groups*, and an A token and a B token with overlapping bytes form a *link*. The number
of documents that link two ids indicates which B token best replaces an A token, for example when
moving a model to another vocabulary or distilling from a teacher with a different vocabulary.

The first pass counts the linked ids (see :mod:`cellarsweep.llm.pair_counts`). The second realigns
the texts and looks up the counts, so neither texts nor tokens are ever stored or shuffled.
"""

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.pair_counts import ID_BITS, PairCounts, PairLookup, sum_pair_counts
from cellarsweep.llm.spelled_tokens import AlignableTokenizer, TokenizerFile
from cellarsweep.llm.tasks import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    sorted_distinct,
    split_text_blocks,
)
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize

# Broadcast counts for up to this many pairs (72 MB). Above that, a join gives the same result.
MAX_BROADCAST_PAIRS = 4_000_000
# A task flushes its partial counts once it holds this many pairs.
MAX_PARTIAL_PAIRS = 1_000_000

_SUMMARY = (
    "key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


class AlignmentSide(NamedTuple):
    """One tokenizer's token ``ids``, per-text ``offsets`` into them, and an end-of-group mask."""

    ids: np.ndarray
    offsets: np.ndarray
    ends_group: np.ndarray


class Alignment(NamedTuple):
    """An aligned block of texts: both sides, the linked id ``pairs`` and per-text group offsets."""

    a: AlignmentSide
    b: AlignmentSide
    pairs: np.ndarray
    group_offsets: np.ndarray

    @property
    def link_offsets(self) -> np.ndarray:
        """Per-text offsets into ``pairs``. A group of n tokens has n - 1 links."""
        return self.a.offsets + self.b.offsets - self.group_offsets

    def pairs_by_text(self) -> list[np.ndarray]:
        return np.split(self.pairs, self.link_offsets[1:-1])


class Aligner:
    """Aligns blocks of texts. Each text must already have the leading space."""

    def __init__(self, a: AlignableTokenizer, b: AlignableTokenizer):
        self._tokenizers = a, b
        labels = (
            f"{token_id}{delimiter}"
            for tokenizer, delimiters in ((a, ",|"), (b, ",;"))
            for token_id in range(len(tokenizer.spellings))
            for delimiter in delimiters
        )
        self._labels = pa.array(labels, pa.large_string())

    def align(self, texts: pa.Array) -> Alignment:
        """Align the two tokenizations of each text.

        A text gets no tokens if it is only the leading space or fails to round-trip on either side.
        """
        (a_ids, a_offsets, a_sizes), (b_ids, b_offsets, b_sizes) = (
            self._faithful_tokens(texts)
        )
        boundary_flags = np.zeros(a_sizes.sum() + 1, np.uint8)
        boundary_flags[np.cumsum(a_sizes)] = 1
        boundary_flags[np.cumsum(b_sizes)] += 2
        # Each token boundary, on either side, ends exactly one link.
        boundary_flags = boundary_flags.compress(boundary_flags > 0)
        ends_a = boundary_flags != 2
        ends_b = boundary_flags != 1
        ends_both = boundary_flags == 3
        pairs = a_ids[np.cumsum(ends_a) - ends_a].astype(np.int64) << ID_BITS
        pairs |= b_ids[np.cumsum(ends_b) - ends_b]
        a = AlignmentSide(a_ids, a_offsets, ends_both.compress(ends_a))
        b = AlignmentSide(b_ids, b_offsets, ends_both.compress(ends_b))
        return Alignment(a, b, pairs, lengths_to_offsets(a.ends_group)[a_offsets])

    def written_groups(self, alignment: Alignment) -> Iterator[memoryview]:
        """Yield each text's groups serialized as ``a1,a2|b1;a3|b2,b3``."""
        a, b = alignment.a, alignment.b
        group_sizes = [
            np.diff(np.flatnonzero(side.ends_group), prepend=-1) for side in (a, b)
        ]
        is_b = np.tile([False, True], len(group_sizes[0])).repeat(
            np.column_stack(group_sizes).ravel()
        )
        label_indices = np.empty(len(is_b), np.uint32)
        label_indices[np.flatnonzero(~is_b)] = 2 * a.ids + a.ends_group
        a_vocab_size = len(self._tokenizers[0].spellings)
        label_indices[np.flatnonzero(is_b)] = 2 * (a_vocab_size + b.ids) + b.ends_group
        data, offsets = to_byte_buffer(self._labels.take(label_indices))
        for start, stop in pairwise(offsets[a.offsets + b.offsets].tolist()):
            yield data.data[start:stop][:-1]

    def _faithful_tokens(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each side's ids, per-text offsets and token byte lengths.

        Tokens are kept only for non-empty texts that round-trip through both tokenizers.
        """
        is_valid = pc.binary_length(texts).to_numpy() > 1
        sides = []
        for tokenizer in self._tokenizers:
            ids, offsets = tokenizer.encode(texts)
            data, token_offsets = to_byte_buffer(tokenizer.spellings.take(ids))
            decoded = to_binary_array(data, token_offsets[offsets])
            is_equal = pc.equal(decoded, texts.cast(decoded.type))
            is_valid &= is_equal.to_numpy(zero_copy_only=False)
            sides.append(
                (ids, np.diff(offsets), np.diff(token_offsets).astype(np.int32))
            )
        for ids, counts, sizes in sides:
            token_mask = is_valid.repeat(counts)
            yield ids[token_mask], lengths_to_offsets(counts * is_valid), sizes[
                token_mask
            ]


@lru_cache(maxsize=1)
def _get_worker_aligner(a: TokenizerFile, b: TokenizerFile) -> Aligner:
    """Return one aligner per Python worker, so that its chunk cache is reused across tasks."""
    return Aligner(a.load(), b.load())


def _broadcast_tokenizers(docs: DataFrame, *paths: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(
        [TokenizerFile.read(path) for path in paths]
    )


def _with_leading_space(docs: DataFrame, key: str | None, text: str) -> DataFrame:
    key_col = F.col(key) if key else F.lit(None)
    prefixed_text = F.concat(F.lit(" "), text_or_empty(text))
    return docs.select(key_col.cast("long"), prefixed_text).toDF("key", "text")


def _iter_text_blocks(batches: Batches) -> Batches:
    for batch in batches:
        yield from map(batch.__getitem__, split_text_blocks(batch["text"]))


def count_linked_ids(
    docs: DataFrame, a_path: str, b_path: str, text: str = "text"
) -> PairCounts:
    """Count the documents in which each pair of an A id and a B id is linked.

    Each path points to a byte-level ``.json`` vocabulary or a SentencePiece ``.model``. Every row
    is a document, including duplicates. Texts are not truncated, and those without tokens (see
    :func:`align_documents`) do not contribute.
    """

    def count_pairs(batches: Batches) -> Batches:
        partial_counts = empty_table = pa.schema(
            {"pair": pa.int64(), "count": pa.int64()}
        ).empty_table()
        for block in _iter_text_blocks(batches):
            alignment = _get_worker_aligner(*tokenizers_bc.value).align(block["text"])
            doc_pairs = np.concatenate(
                list(map(sorted_distinct, alignment.pairs_by_text()))
            )
            block_counts = pa.table(
                pc.value_counts(doc_pairs).flatten(), schema=empty_table.schema
            )
            grouped = pa.concat_tables([partial_counts, block_counts]).group_by(
                "pair", use_threads=False
            )
            partial_counts = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            if len(partial_counts) >= flush_threshold:
                yield from partial_counts.to_batches()
                partial_counts = empty_table
        yield from partial_counts.to_batches()

    tokenizers_bc = _broadcast_tokenizers(docs, a_path, b_path)
    flush_threshold = MAX_PARTIAL_PAIRS
    return sum_pair_counts(
        map_batches(
            _with_leading_space(docs, None, text), count_pairs, "pair long, count long"
        )
    )


def _summary(
    keys: pa.Array, aligner: Aligner, alignment: Alignment, with_groups: bool
) -> dict:
    serialized = list(aligner.written_groups(alignment))
    return {
        "key": keys,
        "n_a": np.diff(alignment.a.offsets),
        "n_b": np.diff(alignment.b.offsets),
        "n_groups": np.diff(alignment.group_offsets),
        "n_links": np.diff(alignment.link_offsets),
        "groups_sha256": [
            sha256(groups).hexdigest() if groups else "" for groups in serialized
        ],
        **(
            {"groups": [str(groups, "ascii") for groups in serialized]}
            if with_groups
            else {}
        ),
    }


def _lookup_link_counts(alignment: Alignment, lookup: PairLookup) -> dict:
    encoded_pairs = pc.dictionary_encode(alignment.pairs)
    counts, is_best = lookup.look_up(encoded_pairs.dictionary.to_numpy())
    indices = encoded_pairs.indices.to_numpy()
    offsets = alignment.link_offsets
    metrics = {"n_best": is_best, "count_sum": counts}
    return {
        name: np.diff(lengths_to_offsets(x.take(indices))[offsets])
        for name, x in metrics.items()
    }


def _listed(alignment: Alignment) -> dict:
    pairs_and_counts = zip(
        *(np.unique(pairs, return_counts=True) for pairs in alignment.pairs_by_text())
    )
    return {
        name: pa.array(x, pa.list_(pa.int64()))
        for name, x in zip(("pair", "links"), pairs_and_counts)
    }


def _join_pair_counts(pair_lists_df: DataFrame, counts: PairCounts) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with parallel ``pair`` and ``links`` arrays."""
    indexed_df = materialize(
        pair_lists_df.withColumn("row", F.monotonically_increasing_id())
    )
    counts_df = counts.rows().withColumn(
        "pair", F.shiftleft("a_id", ID_BITS) + F.col("b_id")
    )
    exploded_df = indexed_df.select("row", F.inline(F.arrays_zip("pair", "links")))
    totals_df = (
        salted_join(exploded_df, materialize(counts_df), ["pair"], spread_by="row")
        .groupBy("row")
        .agg(
            F.sum(F.col("links") * F.col("is_best").cast("long")).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"),
        )
    )
    return indexed_df.join(totals_df, "row", "left").fillna(0, ["n_best", "count_sum"])


def align_documents(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    counts: PairCounts | None = None,
    key: str = "doc_id",
    text: str = "text",
    with_groups: bool = False,
) -> DataFrame:
    """Compute alignment statistics for the two tokenizations of each row's full text.

    Returns ``key``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair has the highest count for its A id, including ties), ``count_sum`` over the
    links, and ``groups_sha256``, the digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``.
    ``with_groups`` adds that string as ``groups``. ``counts`` is computed from ``docs`` by default;
    a pair missing from it has a count of 0 and is never the best.

    A text that is null, empty, or fails to round-trip through either tokenizer has no tokens: all
    its counts are 0 and its digest is empty. Every row is a document, even with a null or duplicate
    key. Other columns are ignored, and empty input gives empty output.
    """

    def summarize(batches: Batches) -> Batches:
        for block in _iter_text_blocks(batches):
            aligner = _get_worker_aligner(*tokenizers_bc.value)
            alignment = aligner.align(block["text"])
            link_columns = (
                _lookup_link_counts(alignment, lookup_bc.value)
                if lookup_bc
                else _listed(alignment)
            )
            yield pa.record_batch(
                _summary(block["key"], aligner, alignment, with_groups) | link_columns
            )

    counts = counts or count_linked_ids(docs, a_path, b_path, text)
    tokenizers_bc, texts_df, lookup_bc = (
        _broadcast_tokenizers(docs, a_path, b_path),
        _with_leading_space(docs, key, text),
        None,
    )
    schema = _SUMMARY + ", groups string" * with_groups
    if counts.pair_count <= MAX_BROADCAST_PAIRS:
        lookup_bc = docs.sparkSession.sparkContext.broadcast(counts.in_memory())
        summary_df = map_batches(
            texts_df, summarize, f"{schema}, n_best long, count_sum long"
        )
    else:
        pair_lists_df = map_batches(
            texts_df, summarize, f"{schema}, pair array<long>, links array<long>"
        )
        summary_df = _join_pair_counts(pair_lists_df, counts)
    return summary_df.select(
        F.col("key").alias(key),
        *("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"),
        *["groups"] * with_groups,
    )
