import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cellarsweep.llm import block_join
from cellarsweep.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_similar_documents,
)
from cellarsweep.llm.prefix_filter import COMPOUND, choose_prefix
from cellarsweep.operators import joins
from cellarsweep.workspace import get_checkpoint_folder
from tests.brute_force import connected_components
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words_of
from tests.support import simulate_cluster, to_multiset, collect_by_key


def brute_force_jaccard_matches(rows, similarity):
    def shingles(text):
        words = [word.encode().lower() for word in words_of(text)]
        width = similarity.words
        starts = range(max(len(words) - width + 1, bool(words)))
        return {b" ".join(words[start : start + width]) for start in starts}

    def is_link(left, right):
        overlap = len(left & right)
        return (
            overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
        )

    threshold = Fraction(str(similarity.at_least))
    shingle_sets = [shingles(row[1]) for row in rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_link(shingle_sets[a], shingle_sets[b])
    ]
    components = connected_components(range(len(rows)), links)
    degrees = to_multiset((n,) for link in links for n in link)
    component_keys = [
        {rows[member][0] for member in components[n]} - {None} for n in range(len(rows))
    ]
    return [
        (
            row[0],
            len(shingle_sets[n]),
            min(component_keys[n], default=None),
            degrees[n,],
        )
        for n, row in enumerate(rows)
    ]


def generate_near_duplicate_clusters():
    """Generate chains and clusters of near-duplicates of varying length, many sharing boilerplate."""
    rng = random.Random(14)
    boilerplate = generate_text(rng, 60).split()
    texts = []
    for length, num_variants in [
        (1, 4),
        (3, 6),
        (9, 9),
        (25, 15),
        (60, 120),
        (150, 30),
        (900, 12),
    ] * 2:
        cluster = [
            generate_text(rng, length).split() + boilerplate * (len(texts) > 195)
        ]
        for _ in range(num_variants):
            words = list(rng.choice(cluster[: rng.choice([1, num_variants])]))
            start = rng.randrange(len(words))
            num_removed = rng.randrange(2 + length // 12)
            words[start : start + num_removed] = generate_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(words or cluster[0])
        texts += map(" ".join, cluster)
    texts += [f"{generate_text(rng, n)} {' '.join(boilerplate)}" for n in range(1, 40)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 0.85), Similarity(), Similarity(1, 0.5)]
)
def test_components_and_link_counts_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(block_join, "SETS_PER_BLOCK", 12)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    with simulate_cluster(spark):
        result_df = find_similar_documents(
            documents(spark, generate_near_duplicate_clusters()), similarity
        )
    assert to_multiset(result_df) == to_multiset(
        brute_force_jaccard_matches(generate_near_duplicate_clusters(), similarity)
    )


def test_skipping_connected_blocks_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(block_join, "SETS_PER_BLOCK", 4)
    result_df = find_similar_documents(
        documents(spark, generate_near_duplicate_clusters()), count_links=False
    )
    assert to_multiset(result_df) == to_multiset(
        row[:3]
        for row in brute_force_jaccard_matches(
            generate_near_duplicate_clusters(), Similarity()
        )
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of block pairs compared in each pass, using 20 sets per block."""

    def forests_spy(blocks, pairs, *args):
        pair_counts.append(pairs.count())
        return original_forests(blocks, pairs, *args)

    pair_counts = []
    original_forests = block_join._forests
    monkeypatch.setattr(block_join, "SETS_PER_BLOCK", 20)
    monkeypatch.setattr(block_join, "_forests", forests_spy)
    return pair_counts


@pytest.fixture
def crowd(spark):
    passage = generate_text(random.Random(17), 100)
    return documents(spark, [(n, f"{passage} {n}") for n in range(2_000)])


def test_deduplicates_dense_cluster_without_comparing_all_block_pairs(crowd, compared):
    assert [row.doc_id for row in drop_near_duplicates(crowd).collect()] == [0]
    assert sum(compared) <= 2_000 / 20


def test_counts_dense_cluster_links_without_comparing_all_block_pairs(crowd, compared):
    assert to_multiset(
        find_similar_documents(crowd).select("component_id", "n_links")
    ) == {(0, 1_999): 2_000}
    assert sum(compared) <= 2_000 / 20


def test_link_counts_are_exact_on_both_sides_of_clique_boundary(spark, compared):
    def perturb(words: list[str], n: int) -> str:
        sampled_words = rng.sample(words, len(words) - rng.randrange(7))
        return " ".join(
            [
                *sampled_words,
                *(f"{n % 50}.{extra}" for extra in range(rng.randrange(8))),
            ]
        )

    rng = random.Random(19)
    similarity = Similarity(1, 0.8)
    originals = [[f"w{n}" for n in range(start, start + 40)] for start in (0, 9, 100)]
    texts = [perturb(originals[n % 3], n) for n in range(600)]
    rows = list(enumerate(texts + texts[::7]))
    result_df = find_similar_documents(documents(spark, rows), similarity)
    assert (
        to_multiset(result_df)
        == to_multiset(brute_force_jaccard_matches(rows, similarity))
        and len(compared) == 2
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{n}" for n in range(20)]
    other_words = [f"x{n}" for n in range(19)]
    texts = [
        *map(" ".join, [words, words[:17], other_words, other_words[:16]]),
        "É b",
        "é B",
        "É\tB\n",
    ]
    result_df = find_similar_documents(
        documents(spark, enumerate(texts)), Similarity(1, 0.85)
    )
    assert collect_by_key(result_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 4,
    }


def test_prefix_grows_while_posting_lists_are_short():
    def required_matches(num_rare_tokens: int) -> int:
        doc_freqs = np.where(np.arange(100) < num_rare_tokens, 2, 50_000)
        prefix = choose_prefix(
            np.arange(100), np.ones(100, int), doc_freqs, 100, Fraction(4, 5)
        )
        assert prefix.length == 20 + prefix.matches
        return prefix.matches

    assert [required_matches(num_rare_tokens) for num_rare_tokens in (21, 24, 28)] == [
        1,
        4,
        8,
    ]


def generate_shared_paragraph_docs(
    num_docs: int, num_paragraphs: int, typo_rate: float = 0
) -> list[tuple]:
    """Generate ten-paragraph documents from a shared pool. Every 40th reorders the previous one."""
    rng, texts = random.Random(20), []
    paragraph_pool = [generate_text(rng, 30) for _ in range(num_paragraphs)]
    for n in range(num_docs):
        texts.append(
            texts[-1][3:] + texts[-1][:3]
            if n % 40 == 39
            else rng.sample(paragraph_pool, 10)
        )
    words = (
        [word + "x" * (rng.random() < typo_rate) for word in " ".join(t).split()]
        for t in texts
    )
    return list(enumerate(map(" ".join, words)))


@pytest.mark.parametrize("typo_rate", [0, 0.002], ids=["verbatim", "with_typos"])
def test_shared_paragraphs_produce_few_candidate_pairs(spark, monkeypatch, typo_rate):
    def forests_spy(blocks, pairs, *args):
        block_sizes = collect_by_key(
            blocks.selectExpr("block", "size(members) AS sets"), "block", "sets"
        )
        candidate_counts.extend(
            block_sizes[pair.light] * block_sizes[pair.heavy]
            for pair in pairs.collect()
        )
        candidate_counts.extend(math.comb(size, 2) for size in block_sizes.values())
        return original_forests(blocks, pairs, *args)

    candidate_counts = []
    original_forests = block_join._forests
    rows = generate_shared_paragraph_docs(4_000, 400, typo_rate)
    monkeypatch.setattr(block_join, "_forests", forests_spy)
    result_df = find_similar_documents(documents(spark, rows), Similarity(4, 0.85))
    expected = brute_force_jaccard_matches(
        [row for row in rows if row[0] % 40 >= 38], Similarity(4, 0.85)
    )
    assert to_multiset(result_df.filter("n_links > 0")) == to_multiset(
        row for row in expected if row[3]
    )
    assert 90 < sum(candidate_counts) < 0.005 * math.comb(len(rows), 2)


def test_compound_keys_find_all_links_with_small_paragraph_pool(spark):
    rows = generate_shared_paragraph_docs(500, 16, typo_rate=0.001)
    similarity = Similarity(4, 0.7)
    expected = brute_force_jaccard_matches(rows, similarity)
    assert sum(n_links for *_, n_links in expected) > 200
    assert to_multiset(
        find_similar_documents(documents(spark, rows), similarity)
    ) == to_multiset(expected)


def test_similar_sets_become_candidates_regardless_of_key_type():
    def is_candidate_pair(left, right) -> bool:
        shared_keys = {*left.sought, *left.offered} & {*right.sought, *right.offered}
        shared_keys &= {*left.sought, *right.sought}
        return any(key & COMPOUND for key in shared_keys) or len(shared_keys) >= min(
            left.matches, right.matches
        )

    rng = np.random.default_rng(21)
    threshold = Fraction(3, 4)
    compound_counts = set()
    for _ in range(1_500):
        num_tokens = rng.integers(1, 60)
        tokens, weights = rng.integers(-(2**63), 2**63, num_tokens), rng.choice(
            [1, 3, 27], num_tokens
        )
        doc_freqs = rng.choice([2, 9, 300, 90_000][: rng.integers(1, 5)], num_tokens)
        token_masks = rng.random((2, num_tokens)) < 0.93
        sizes = token_masks @ weights + rng.integers(1, 2 + weights.sum() // 8, 2)
        overlap = weights[token_masks.all(axis=0)].sum()
        if Fraction(int(overlap), int(sizes.sum() - overlap)) >= threshold:
            prefixes = [
                choose_prefix(
                    tokens[mask], weights[mask], doc_freqs[mask], int(size), threshold
                )
                for mask, size in zip(token_masks, sizes)
            ]
            assert is_candidate_pair(*prefixes)
            compound_counts.add(sum(prefix.sought[0] & COMPOUND for prefix in prefixes))
    assert compound_counts == {0, 1, 2}


def test_handles_edge_case_rows(spark, odd_docs):
    find_similar_documents(documents(spark, [(1, None)]))
    checkpoints_before = len(get_checkpoint_folder(spark).names())
    assert to_multiset(find_similar_documents(odd_docs)) == to_multiset(
        brute_force_jaccard_matches(make_edge_case_rows(), Similarity())
    )
    assert len(get_checkpoint_folder(spark).names()) == checkpoints_before + 1


def test_deduplication_keeps_one_unchanged_row_per_component(odd_docs, no_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and to_multiset(
        deduped_df
    ) <= to_multiset(odd_docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip([5, 5, None, -(2**63), 2**63 - 1, 7, 8, 9])
    )
    assert drop_near_duplicates(no_docs).collect() == []
