"""Pack examples into training sequences subject to three capacity limits.

Each sequence has a limit on tokens, segments and loss tokens, which makes this a vector bin packing
problem. It is solved with the dot product heuristic of Panigrahy et al., "Heuristics for Vector Bin
Packing" (2011): fill one sequence at a time, always choosing the piece whose demand has the largest
weighted dot product with the remaining capacity. A sequence with little loss capacity left
therefore favors long prompts, and vice versa.

Each task packs its own partition, one bounded pool at a time, so no shuffle is needed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.tasks import Batches, map_batches, split_text_blocks
from cellarsweep.llm.tokenizing import (
    Encoder,
    read_tokenizer_definition,
    worker_encoder,
)

MAX_POOL_EXAMPLES = 2_048
MAX_POOL_TOKENS = 4 << 20

# Maximum number of tasks that generate the copies of a single row.
_COPY_SHUFFLE_PARTITIONS = 1_024
_NUMERIC_COLUMNS = (
    "key",
    "number",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class SequenceLimits(NamedTuple):
    """The capacity of a single sequence."""

    tokens: int
    segments: int
    loss_tokens: int


class Piece(NamedTuple):
    """A slice of an ``example``: ``length`` tokens from ``start``, with ``loss`` loss tokens."""

    example: int
    start: int
    length: int
    loss: int

    def cut(
        self, max_tokens: int, max_loss_tokens: int, mask: np.ndarray
    ) -> tuple["Piece", "Piece"]:
        """Split into the longest head within the limits and the remainder. Either may be empty.

        ``mask`` is the loss mask of the whole example.
        """
        length = min(self.length, max_tokens)
        loss = self.loss
        if length < self.length or loss > max_loss_tokens:
            loss_positions = np.flatnonzero(mask[self.start : self.start + length])
            loss = min(len(loss_positions), max_loss_tokens)
            length = int(loss_positions[loss]) if loss < len(loss_positions) else length
        rest = Piece(
            self.example, self.start + length, self.length - length, self.loss - loss
        )
        return Piece(self.example, self.start, length, loss), rest


class Example(NamedTuple):
    """Token ``ids`` and their loss ``mask``. ``number`` distinguishes examples sharing a key."""

    key: int | None
    number: int | None
    ids: np.ndarray
    mask: np.ndarray


def _pack_by_dot_product(
    pieces: list[Piece],
    masks: Sequence[np.ndarray],
    limits: SequenceLimits,
    max_padding: int | None,
    group_ids: Sequence[int] | None,
) -> Iterator[list[Piece]]:
    """Pack ``pieces`` into sequences. Each piece must fit in an empty sequence."""
    capacity = np.array(limits, float)
    demand = np.array(
        [(piece.length, 1, piece.loss) for piece in pieces], float
    ).T.copy()
    piece_groups = np.array(
        [group_ids[piece.example] for piece in pieces] if group_ids else []
    )
    # Normalize demand and remaining space by capacity, and weight scarcer dimensions higher.
    weights = demand.mean(axis=1) / capacity**3
    num_pending = len(pieces)
    while num_pending:
        sequence = []
        remaining = capacity.copy()
        is_new_group = np.ones(len(pieces), bool)
        while num_pending and remaining[0] and remaining[1]:
            scores = (weights * remaining) @ demand
            if group_ids and (new_group_scores := scores * is_new_group).any():
                scores = new_group_scores
            feasible_scores = scores * (
                (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            )
            best = feasible_scores.argmax()
            if not feasible_scores[best]:
                if max_padding is None or remaining[0] <= max_padding:
                    break
                best = scores.argmax()
            head, rest = pieces[best].cut(
                int(remaining[0]), int(remaining[2]), masks[pieces[best].example]
            )
            if not head.length:
                break
            sequence.append(head)
            remaining -= (head.length, 1, head.loss)
            pieces[best], demand[:, best] = rest, (
                rest.length,
                rest.length > 0,
                rest.loss,
            )
            num_pending -= not rest.length
            if group_ids:
                is_new_group &= piece_groups != piece_groups[best]
        yield sequence


def suffix_loss_mask(length: int, num_loss_tokens: int) -> np.ndarray:
    """Return a loss mask in which only the last ``num_loss_tokens`` tokens are set."""
    return np.repeat([False, True], [length - num_loss_tokens, num_loss_tokens])


def plan_sequences(
    masks: Sequence[np.ndarray],
    limits: SequenceLimits,
    max_padding: int | None = None,
    group_ids: Sequence[int] | None = None,
) -> Iterator[list[Piece]]:
    """Yield packed sequences for one pool of examples, each represented by its loss mask.

    Examples with the same value in ``group_ids`` share a sequence only when no others remain.
    """
    pool = []
    for example_index, mask in enumerate(masks):
        rest = Piece(example_index, 0, len(mask), int(np.count_nonzero(mask)))
        while rest.length:
            head, rest = rest.cut(limits.tokens, limits.loss_tokens, mask)
            if head.length == limits.tokens:
                yield [head]
            else:
                pool.append(head)
    if pool:
        yield from _pack_by_dot_product(pool, masks, limits, max_padding, group_ids)


def _encode(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> Iterator[Example]:
    for block in split_text_blocks(batch["prompt"], batch["text"]):
        example_keys = zip(
            batch["key"][block].to_pylist(), batch["number"][block].to_pylist()
        )
        prompts_and_texts = pa.concat_arrays(
            [batch["prompt"][block], batch["text"][block]]
        )
        interleaved_order = np.arange(len(prompts_and_texts)).reshape(2, -1).T.ravel()
        ids, offsets = encoder.encode(prompts_and_texts.take(interleaved_order))
        for example_key, start, text_start, stop in zip(
            example_keys, offsets[::2], offsets[1::2], offsets[2::2]
        ):
            token_ids = np.append(ids[start:stop], ids.dtype.type(end_id))
            yield Example(
                *example_key,
                token_ids,
                suffix_loss_mask(len(token_ids), stop - text_start + 1),
            )


def _iter_pools(examples: Iterable[Example]) -> Iterator[list[Example]]:
    pool, num_tokens = [], 0
    for example in examples:
        pool.append(example)
        num_tokens += len(example.ids)
        if len(pool) == MAX_POOL_EXAMPLES or num_tokens >= MAX_POOL_TOKENS:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _to_record_batch(
    pool: list[Example],
    sequences: list[list[Piece]],
    first_id: int,
    binary_columns: Sequence[str],
) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for example_index, start, length, loss in sequence:
            key, number, *arrays = pool[example_index]
            binary_values = (
                values[start : start + length].tobytes()
                for values in arrays[: len(binary_columns)]
            )
            numeric_values = (
                key,
                number,
                start,
                length,
                loss,
                len(arrays[0]),
                sequence_id,
                offset,
            )
            rows.append((*numeric_values, *binary_values))
            offset += length
    types = [pa.int64()] * len(_NUMERIC_COLUMNS) + [pa.binary()] * len(binary_columns)
    return pa.record_batch(
        list(map(pa.array, zip(*rows), types)),
        names=[*_NUMERIC_COLUMNS, *binary_columns],
    )


def pack_encoded(
    inputs: DataFrame,
    encode: Callable[[pa.RecordBatch, Encoder], Iterable[Example]],
    tokenizer_path: str,
    limits: SequenceLimits,
    max_padding: int | None = None,
    separate_duplicate_keys: bool = False,
    with_masks: bool = False,
) -> DataFrame:
    """Apply ``encode`` to each batch of ``inputs``, pack the examples and return their pieces."""
    if min(limits) < 1:
        raise ValueError("every limit of a sequence must be at least 1")
    tokenizer_broadcast = inputs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    binary_columns = ["ids", "loss_mask"] if with_masks else ["ids"]

    def pack_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = worker_encoder(tokenizer_broadcast.value)
        next_id = first_batch["partition"][0].as_py() << 32
        encoded = (encode(batch, encoder) for batch in chain([first_batch], batches))
        for pool in _iter_pools(chain.from_iterable(encoded)):
            group_id_by_key = {example.key: index for index, example in enumerate(pool)}
            group_ids = (
                [group_id_by_key[example.key] for example in pool]
                if separate_duplicate_keys
                else None
            )
            masks = [example.mask for example in pool]
            sequences = list(plan_sequences(masks, limits, max_padding, group_ids))
            yield _to_record_batch(pool, sequences, next_id, binary_columns)
            next_id += len(sequences)

    fields = [
        *(f"{name} long" for name in _NUMERIC_COLUMNS),
        *(f"{name} binary" for name in binary_columns),
    ]
    with_partition_id = inputs.withColumn("partition", F.spark_partition_id())
    return map_batches(with_partition_id, pack_partition, ", ".join(fields))


def shuffle_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """Return ``key``, ``text`` and a zero-based ``copy`` index per duplicate, shuffled by ``seed``.

    Mixing emits a document's copies consecutively, so they would otherwise be packed together.
    Nulls compare equal, other columns are dropped, and empty input returns an empty result.
    """
    num_copies = F.col("count")
    shuffle_key = F.xxhash64(F.lit(seed), "key", "first")
    start_indices = F.sequence(
        F.lit(0), F.least(num_copies, F.lit(_COPY_SHUFFLE_PARTITIONS)) - 1
    )
    return (
        docs.select(key, text)
        .toDF("key", "text")
        .groupBy("key", "text")
        .count()
        .withColumn("first", F.explode(start_indices))
        .repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key, F.xxhash64("text"))
        .select(
            "key",
            "text",
            F.explode(
                F.sequence("first", num_copies - 1, F.lit(_COPY_SHUFFLE_PARTITIONS))
            ),
        )
        .toDF(key, text, "copy")
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    max_padding: int | None = None,
    copy: str | None = None,
) -> DataFrame:
    """Tokenize and pack examples, assigning every token to exactly one piece of one sequence.

    An example consists of its ``prompt`` tokens, which are excluded from the loss, followed by its
    ``text`` tokens and ``end_id``, which are included. It is split only if it exceeds ``limits`` on
    its own. For plain documents, set ``max_padding`` to also fill any larger gap by splitting a
    piece when none fits whole. If ``copy`` names the column added by :func:`shuffle_copies`, it is
    included in the output, and examples with the same key share a sequence only when the task has
    no others left.

    Returns one row per piece: ``key``, ``start`` within the example, ``length``, ``loss_tokens``
    (the number of trailing tokens included in the loss), ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers. Sequence
    ids are unique but not consecutive.

    Null texts and prompts are treated as empty, so an example with neither is just ``end_id``.
    Every row is a separate example, even if its key is null or duplicated. Ties between pieces are
    broken by read order. Other columns are ignored, and empty input returns an empty result.
    """
    inputs = examples.select(
        F.col(key).cast("long"),
        (F.col(copy) if copy else F.lit(None)).cast("long"),
        text_or_empty(prompt) if prompt else F.lit(""),
        text_or_empty(text),
    ).toDF("key", "number", "prompt", "text")
    encode = partial(_encode, end_id=end_id)
    pieces = pack_encoded(
        inputs, encode, tokenizer_path, limits, max_padding, copy is not None
    )
    result = pieces.withColumnRenamed("number", copy) if copy else pieces.drop("number")
    return result.withColumnRenamed("key", key)
