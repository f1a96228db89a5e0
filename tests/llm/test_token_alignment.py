import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellarsweep.llm import pair_counts, token_alignment
from cellarsweep.llm.perfect_hash import PerfectHash
from cellarsweep.llm.queries import PIECE_TOKENIZER, TOKENIZER, tokenizer_alignments
from cellarsweep.llm.spelled_tokens import SentencePieceTokenizer, TokenizerFile
from cellarsweep.llm.token_alignment import align_documents, count_linked_ids
from cellarsweep.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    documents,
    generate_fuzz_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, read_stored_rows


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return resolve_tokenizer_path(TOKENIZER), resolve_tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def byte_by_byte(paths):
    """Return a reference aligner that tokenizes whole texts and maps each byte to its token."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text) -> tuple[list, list]:
        if (
            not text
            or b"".join(map(piece_to_bytes, tokenizer_b.encode(text)))
            != f" {text}".encode()
        ):
            return [], []
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        sizes = [len(tokenizer_a.id_to_token(x)) for x in ids[0]], [
            len(piece_to_bytes(x)) for x in ids[1]
        ]
        byte_to_token = (
            [n for n, size in enumerate(side) for _ in range(size)] for side in sizes
        )
        boundaries = [
            {end: n for n, end in enumerate(accumulate(side, initial=0))}
            for side in sizes
        ]
        groups = [
            [
                side[token_index[start] : token_index[stop]]
                for side, token_index in zip(ids, boundaries)
            ]
            for start, stop in pairwise(
                sorted(boundaries[0].keys() & boundaries[1].keys())
            )
        ]
        return groups, [(ids[0][n], ids[1][m]) for n, m in set(zip(*byte_to_token))]

    def compute_expected_rows(rows) -> list[tuple]:
        alignments = [align_text(row[1]) for row in rows]
        results = []
        max_counts = Counter()
        counts = Counter(pair for _, links in alignments for pair in set(links))
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        for row, (groups, links) in zip(rows, alignments):
            serialized = ";".join(
                "|".join(",".join(map(str, x)) for x in group) for group in groups
            )
            token_counts = [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            n_best = sum(counts[link] == max_counts[link[0]] for link in links)
            digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
            totals = len(groups), len(links), n_best, sum(map(counts.get, links))
            results.append((row[0], *token_counts, *totals, digest))
        return results

    return compute_expected_rows


@pytest.fixture(scope="module")
def mixed_rows() -> list[tuple]:
    rng = random.Random(3)
    special_texts = [
        "a▁b",
        "▁",
        "<s>x</s> <unk> <0x41>",
        "x <|endoftext|>. y",
        " ",
        "a;\r\n\n  b.,",
    ]
    return list(
        enumerate(
            [
                *generate_fuzz_texts(3_000),
                *special_texts,
                *(generate_text(rng, n) for n in range(90)),
            ]
        )
    )


@pytest.mark.parametrize("size", [0, 1, 2, 1_000, 100_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    samples = np.random.default_rng(size).integers(-(2**63), 2**63, size + 500)
    keys = samples[:size]
    unknown_keys = samples[size:]
    perfect_hash = PerfectHash.from_bytes(PerfectHash.of(np.tile(keys, 2)).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert (perfect_hash.slots(unknown_keys) == -1).all()
    assert 64 * len(perfect_hash.words) <= 3.5 * size + 400


def test_chunked_and_unchunked_encoding_match_sentencepiece(
    paths, mixed_rows, monkeypatch
):
    texts = [text for _, text in mixed_rows if text]
    expected = SentencePieceProcessor(model_file=paths[1]).encode(texts)
    chunked_tokenizer = TokenizerFile.read(paths[1]).load()
    assert chunked_tokenizer._respects_chunks()
    monkeypatch.setattr(SentencePieceTokenizer, "_respects_chunks", lambda self: False)
    for tokenizer in (chunked_tokenizer, TokenizerFile.read(paths[1]).load()):
        ids, offsets = tokenizer.encode(pa.array([f" {text}" for text in texts]))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_sample_alignments_match_bytewise_reference(spark, sample_tables, byte_by_byte):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_tables, "documents")
    ]
    assert to_multiset(tokenizer_alignments(spark, sample_tables)) == to_multiset(
        byte_by_byte(rows)
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0], ids=["broadcast", "joined"])
def test_result_is_unchanged_with_many_shards_and_deep_tree_aggregation(
    spark, paths, mixed_rows, byte_by_byte, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(token_alignment, "MAX_PARTIAL_PAIRS", 100)
    for name, value in dict(
        PAIRS_PER_SHARD=700, PARTIAL_COUNTS_PER_LEAF=200, FAN_IN=2
    ).items():
        monkeypatch.setattr(pair_counts, name, value)
    result = align_documents(documents(spark, mixed_rows), *paths)
    assert to_multiset(result) == to_multiset(byte_by_byte(mixed_rows))


def test_pair_counts_are_document_frequencies_and_reusable_on_other_texts(spark, paths):
    counts = count_linked_ids(
        documents(spark, [(1, "the the the"), (2, "the")]), *paths
    )
    ((a_id, b_id, *pair_stats),) = counts.rows().collect()
    assert pair_stats == [2, True]
    other_docs_df = documents(spark, [(3, "the zebra")])
    row = align_documents(other_docs_df, *paths, counts, with_groups=True).first()
    assert row.groups.startswith(f"{a_id}|{b_id};") and (row.n_best, row.count_sum) == (
        1,
        2,
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, paths, byte_by_byte):
    assert to_multiset(align_documents(odd_docs, *paths)) == to_multiset(
        byte_by_byte(make_edge_case_rows())
    )
    assert align_documents(no_docs, *paths).collect() == []
    null_text_df = odd_docs.filter("text IS NULL AND doc_id = 7")
    assert to_multiset(align_documents(null_text_df, *paths)) == to_multiset(
        [(7, 0, 0, 0, 0, 0, 0, "")]
    )
