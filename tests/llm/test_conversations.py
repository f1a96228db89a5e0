"""Tests for conversation packing. The chat turns built here are synthetic."""

import random

import pytest

from cellarsweep.llm import conversations, queries
from cellarsweep.llm.conversations import pack_conversations
from cellarsweep.llm.packing import SequenceLimits
from tests.brute_force import group_by
from tests.llm.corpora import generate_text, unpack, with_conflicting_columns
from tests.llm.test_packing import assert_within_limits
from tests.support import to_multiset, read_stored_rows, table

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def encode_turn_with_loss_mask(encode, role, text) -> list[tuple]:
    """Encode a turn as ``(token ID, loss mask)`` pairs."""
    content = [(token, role == "assistant") for token in [*encode(text), 1]]
    return [(token, False) for token in encode(f"{role or ''}\n")] + content


def unpack_ids_with_loss_mask(segments) -> list[tuple]:
    assert all(sum(segment.loss_mask) == segment.loss_tokens for segment in segments)
    return [
        x
        for segment in segments
        for x in zip(unpack(segment.ids), segment.loss_mask, strict=True)
    ]


def assert_conversations_preserved(segments, rows, encode) -> None:
    by_conversation = group_by(sorted(segments), lambda segment: segment.conv_id)
    for conv_id, turns in group_by(sorted(rows), lambda row: row[0]).items():
        expected = [
            pair
            for turn in turns
            for pair in encode_turn_with_loss_mask(encode, *turn[2:])
        ]
        assert unpack_ids_with_loss_mask(by_conversation.pop(conv_id)) == expected
    assert not by_conversation


def test_packs_all_sample_turns_with_assistant_only_loss(spark, larger_tables, encode):
    segments = queries.packed_conversations(spark, larger_tables).collect()
    assert_within_limits(segments, queries.INSTRUCTION_SEQUENCE)
    rows = [
        tuple(row.values()) for row in read_stored_rows(larger_tables, "conversations")
    ]
    assert_conversations_preserved(segments, rows, encode)


@pytest.mark.parametrize(
    "limits, binding",
    [(SequenceLimits(512, 3, 512), 1), (SequenceLimits(512, 64, 40), 2)],
)
def test_packs_up_to_segment_and_loss_token_limits(
    spark, tokenizer_path, encode, limits, binding
):
    rng = random.Random(8)
    roles = ["system", *["user", "assistant"] * 3]
    rows = [
        (conv_id, turn, role, generate_text(rng, rng.randrange(9)))
        for conv_id in range(300)
        for turn, role in enumerate(roles[: rng.choice([3, 5, 7])])
    ]
    turns = table(spark, TURNS, rng.sample(rows, len(rows))).repartition(3)
    segments = pack_conversations(turns, tokenizer_path, limits, end_id=1).collect()

    assert_within_limits(segments, limits)
    assert_conversations_preserved(segments, rows, encode)
    totals = (
        sum(x.length for x in segments),
        len(segments),
        sum(x.loss_tokens for x in segments),
    )
    utilization = [
        x / limit / len({x.sequence_id for x in segments})
        for x, limit in zip(totals, limits)
    ]
    assert utilization[binding] > 0.95 and utilization[0] < 0.6


def test_preserves_turns_of_edge_case_and_oversized_conversations(
    spark, tokenizer_path, encode, monkeypatch
):
    monkeypatch.setattr(conversations, "TURNS_PER_EXAMPLE", 8)
    rows = [
        *[
            (None, None, None, None),
            (None, 0, "assistant", ""),
            (1, -(2**63), "user", "hello"),
        ]
        * 2,
        *((2, turn, "assistant", f"reply {turn}") for turn in range(50)),
        *((3, None, "user", f"question {n}") for n in range(50)),
        (4, 2**63 - 1, "assistant", generate_text(random.Random(9), 20_000)),
    ]
    turns = with_conflicting_columns(table(spark, TURNS, rows))
    limits = SequenceLimits(256, 4, 100)
    segments = pack_conversations(turns, tokenizer_path, limits, end_id=1).collect()

    assert_within_limits(segments, limits)
    expected = [
        pair
        for row in set(rows)
        for pair in encode_turn_with_loss_mask(encode, *row[2:])
    ]
    assert to_multiset(unpack_ids_with_loss_mask(segments)) == to_multiset(expected)
    assert {x.first_turn for x in segments if x.conv_id == 2} == set(range(0, 50, 8))
    assert (
        pack_conversations(turns.limit(0), tokenizer_path, limits, end_id=1).collect()
        == []
    )
