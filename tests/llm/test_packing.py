import random
from itertools import accumulate

import pytest

from cellarsweep.llm import packing
from cellarsweep.llm.packing import (
    SequenceLimits,
    suffix_loss_mask,
    pack_examples,
    shuffle_copies,
)
from tests.brute_force import group_by
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, unpack
from tests.support import to_multiset, table


def plan_sequences(sizes, *args, **kwargs):
    """Plan sequences for examples given as (token count, trailing loss token count) pairs."""
    return packing.plan_sequences(
        [suffix_loss_mask(*size) for size in sizes], *args, **kwargs
    )


def brute_force_pack(sizes, limits) -> list[list[int]]:
    demands = {
        n: (tokens, 1, loss_tokens) for n, (tokens, loss_tokens) in enumerate(sizes)
    }
    totals = map(sum, zip(*demands.values()))
    weights = [total / len(sizes) / limit for total, limit in zip(totals, limits)]

    def score(n: int) -> float:
        return sum(
            w * d * r / c**2
            for w, d, r, c in zip(weights, demands[n], remaining, limits)
        )

    sequences = []
    while demands:
        sequences.append([])
        remaining = limits
        while candidates := [
            n for n in demands if all(map(int.__le__, demands[n], remaining))
        ]:
            sequences[-1].append(max(candidates, key=score))
            remaining = [
                free - used
                for free, used in zip(remaining, demands.pop(sequences[-1][-1]))
            ]
    return sequences


def assert_within_limits(segments, limits):
    for sequence in group_by(segments, lambda segment: segment.sequence_id).values():
        sequence.sort(key=lambda segment: segment.offset)
        *offsets, total_tokens = accumulate(
            (segment.length for segment in sequence), initial=0
        )
        assert [segment.offset for segment in sequence] == offsets
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens


def test_remaining_capacity_determines_next_example():
    # Packing by length alone would pair examples 0 and 2; 1 and 3 together exceed the loss limit.
    sizes = [(70, 30), (29, 28), (30, 1), (35, 35)]
    sequences = plan_sequences(
        sizes, SequenceLimits(tokens=100, segments=4, loss_tokens=60)
    )
    assert [[segment.example for segment in sequence] for sequence in sequences] == [
        [0, 1],
        [3, 2],
    ]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512, 64, 512),
        SequenceLimits(512, 3, 512),
        SequenceLimits(512, 64, 150),
    ],
)
@pytest.mark.parametrize("max_padding", [None, 4])
def test_packing_is_near_optimal_for_each_binding_limit(limits, max_padding):
    rng = random.Random(4)
    sizes = [
        (n, rng.randint(1, min(n, 150))) for n in rng.choices(range(1, 200), k=1_000)
    ]
    sequences = list(plan_sequences(sizes, limits, max_padding))

    for sequence in sequences:
        _, _, lengths, loss_counts = zip(*sequence)
        assert all(
            map(int.__le__, (sum(lengths), len(sequence), sum(loss_counts)), limits)
        )
    segments = sorted(sum(sequences, []))
    for example, example_segments in group_by(
        segments, lambda segment: segment.example
    ).items():
        _, starts, lengths, loss_counts = zip(*example_segments)
        assert (*starts, sizes[example][0]) == tuple(accumulate(lengths, initial=0))
        assert sum(loss_counts) == sizes[example][1]
    assert max_padding or len(segments) == len(sizes)
    tokens, loss_tokens = map(sum, zip(*sizes))
    lower_bound = max(
        total / limit
        for total, limit in zip((tokens, len(segments), loss_tokens), limits)
    )
    assert len(sequences) <= 1.1 * lower_bound


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(512, 64, 512),
        SequenceLimits(512, 4, 300),
        SequenceLimits(400, 9, 160),
    ],
)
def test_plan_matches_brute_force_greedy_packing(limits):
    rng = random.Random(6)
    sizes = [
        (n, rng.randint(1, min(n, 150))) for n in rng.choices(range(1, 300), k=300)
    ]
    planned = [
        [segment.example for segment in sequence]
        for sequence in plan_sequences(sizes, limits)
    ]
    assert planned == brute_force_pack(sizes, limits)


def test_copies_are_numbered_and_packed_into_separate_sequences(spark, tokenizer_path):
    rng = random.Random(7)
    limits = SequenceLimits(256, 16, 256)
    rows = [(n, generate_text(rng, rng.randrange(60))) for n in range(400)]
    copies_df = shuffle_copies(
        documents(spark, [row for row in rows for _ in range(row[0] % 4)])
    )
    segments = pack_examples(
        copies_df, tokenizer_path, limits, 1, max_padding=4, copy="copy"
    ).collect()

    assert_within_limits(segments, limits)
    expected = [(n, copy) for n, _ in rows for copy in range(n % 4)]
    assert to_multiset(
        (segment.doc_id, segment.copy) for segment in segments if not segment.start
    ) == to_multiset(expected)
    sequences = group_by(segments, lambda segment: segment.sequence_id).values()
    assert (
        sum(len({segment.doc_id for segment in seq}) < len(seq) for seq in sequences)
        <= 1
    )


def test_shuffle_copies_preserves_edge_case_and_heavily_duplicated_rows(
    spark, odd_docs, no_docs
):
    assert to_multiset(shuffle_copies(odd_docs).drop("copy")) == to_multiset(
        row[:2] for row in make_edge_case_rows()
    )
    assert shuffle_copies(no_docs).collect() == []
    copies_df = shuffle_copies(documents(spark, [(None, None)] * 2_500))
    assert to_multiset(copies_df) == to_multiset(
        (None, None, copy) for copy in range(2_500)
    )


def test_poorly_fitting_documents_are_split_only_when_max_padding_is_set():
    sizes = [(60, 60)] * 50
    limits = SequenceLimits(100, 8, 100)
    assert len(list(plan_sequences(sizes, limits))) == 50
    assert len(list(plan_sequences(sizes, limits, max_padding=0))) == 30


def test_loss_mask_covers_only_answers(spark, tokenizer_path, encode):
    # The instructions and answers are synthetic test data.
    rng = random.Random(5)
    limits = SequenceLimits(64, 4, 24)
    rows = [
        (n, *(generate_text(rng, rng.randrange(25)) or None for _ in "qa"))
        for n in range(2_500)
    ]
    examples_df = table(
        spark, "id BIGINT, question STRING, answer STRING", rows
    ).coalesce(1)
    segments = pack_examples(
        examples_df, tokenizer_path, limits, 1, "id", "answer", "question"
    ).collect()

    assert_within_limits(segments, limits)
    by_example = group_by(sorted(segments), lambda segment: segment.id)
    for n, question, answer in rows:
        token_ids = [unpack(segment.ids) for segment in by_example[n]]
        loss_token_ids = [
            ids[len(ids) - segment.loss_tokens :]
            for ids, segment in zip(token_ids, by_example[n])
        ]
        assert sum(token_ids, []) == [*encode(question), *encode(answer), 1]
        assert sum(loss_token_ids, []) == [*encode(answer), 1]


def test_packs_all_edge_case_rows(odd_docs, no_docs, tokenizer_path, encode):
    limits = SequenceLimits(2048, 8, 2048)
    segments = (
        pack_examples(odd_docs, tokenizer_path, limits, 1, max_padding=0)
        .coalesce(1)
        .collect()
    )
    assert_within_limits(segments, limits)
    packed_tokens = [
        (segment.doc_id, token) for segment in segments for token in unpack(segment.ids)
    ]
    assert to_multiset(packed_tokens) == to_multiset(
        (key, token)
        for key, text, *_ in make_edge_case_rows()
        for token in [*encode(text), 1]
    )
    assert pack_examples(no_docs, tokenizer_path, limits, 1).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        pack_examples(no_docs, tokenizer_path, SequenceLimits(8, 8, 0), 1)
