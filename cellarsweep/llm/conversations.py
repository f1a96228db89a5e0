"""Pack conversations for instruction tuning, with loss computed only on the assistant's turns."""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import null_safe_key, text_or_empty
from cellarsweep.llm.packing import Example, SequenceLimits, pack_encoded
from cellarsweep.llm.tasks import lengths_to_offsets
from cellarsweep.llm.tokenizing import Encoder
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize

# Longer conversations are split into several examples, so no task collects an unbounded list.
TURNS_PER_EXAMPLE = 256


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each ``key``'s sorted ``turns`` into bounded chunks, numbered by their first turn."""
    chunk_index = F.zeroifnull(F.call_function("div", "turn", F.lit(TURNS_PER_EXAMPLE)))
    turns = turns.withColumns(
        {"name": null_safe_key(F.col("key")), "stretch": chunk_index}
    )
    oversized_chunks = (
        turns.groupBy("name", "stretch")
        .count()
        .filter(F.col("count") > TURNS_PER_EXAMPLE)
    )
    turns_with_counts = salted_join(
        turns.withColumn("origin", F.spark_partition_id()),
        materialize(oversized_chunks),
        ["name", "stretch"],
        "left",
        spread_by="origin",
        counted_in="count",
    )
    turn = F.struct("turn", "role", "text", "bears_loss")
    part = F.pmod(F.xxhash64(turn), F.ceil(F.col("count") / TURNS_PER_EXAMPLE)).alias(
        "part"
    )
    return (
        turns_with_counts.groupBy("key", "stretch", part)
        .agg(
            F.min("turn").alias("number"),
            F.sort_array(F.collect_set(turn)).alias("turns"),
        )
        .select("key", "number", "turns")
    )


def _encode(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> Iterator[Example]:
    turns = batch["turns"].flatten()
    segments = pa.concat_arrays([turns.field("role"), turns.field("text")])
    ids, offsets = encoder.encode(
        segments.take(np.arange(len(segments)).reshape(2, -1).T.ravel())
    )
    ids = np.insert(ids, offsets[2::2], end_id)
    sizes = np.diff(offsets) + np.tile([0, 1], len(turns))
    loss_mask = np.outer(
        turns.field("bears_loss").to_numpy(zero_copy_only=False), [False, True]
    )
    split_points = lengths_to_offsets(sizes)[
        2 * lengths_to_offsets(batch["turns"].value_lengths().to_numpy())[1:-1]
    ]
    ids_and_masks = np.split(ids, split_points), np.split(
        loss_mask.ravel().repeat(sizes), split_points
    )
    return map(
        Example, batch["key"].to_pylist(), batch["number"].to_pylist(), *ids_and_masks
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits,
    end_id: int,
    trained_roles: Collection[str] = ("assistant",),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack conversations, placing every token id in exactly one piece of one sequence.

    Each turn is encoded as its role and a newline, followed by its text and ``end_id``. The role
    and newline are always masked out of the loss; the text and ``end_id`` contribute to it if the
    role is in ``trained_roles``. A conversation is split only if it exceeds ``limits`` by itself or
    has more than ``TURNS_PER_EXAMPLE`` turns.

    Returns the columns of :func:`cellarsweep.llm.packing.pack_examples`, the example's
    ``first_turn``, and a ``loss_mask`` with one byte (0 or 1) per token id.

    A null role or text is treated as empty. All turns with a null key form one conversation. Null
    turn numbers sort first, ties are broken by role and text, and duplicate rows are removed. Other
    columns are ignored, and empty input produces empty output.
    """
    normalized_turns = turns.select(
        F.col(key).cast("long"),
        F.col(turn).cast("long"),
        F.concat(text_or_empty(role), F.lit("\n")),
        text_or_empty(text),
        text_or_empty(role).isin(*trained_roles),
    ).toDF("key", "turn", "role", "text", "bears_loss")
    encode = partial(_encode, end_id=end_id)
    pieces = pack_encoded(
        _collect_turns(normalized_turns),
        encode,
        tokenizer_path,
        limits,
        with_masks=True,
    )
    return pieces.withColumnsRenamed({"key": key, "number": "first_turn"})
