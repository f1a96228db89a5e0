import math

import numpy as np
import pytest

from cellarsweep.llm import top_k
from cellarsweep.llm.sorted_lists import Page, SortedLists, find_top_k
from cellarsweep.llm.top_k import quantize, search_top_k
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, read_stored_rows

VECTORS = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    def drop_null_rows(rows):
        return [row for row in rows if None not in row and None not in row[1]]

    hits = []
    for query_id, query in drop_null_rows(queries):
        others = (row for row in drop_null_rows(candidates) if row[0] != query_id)
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in others
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return hits


@pytest.mark.parametrize("largest, k", [(1, 20), (40, 7), (2**28, 3)])
def test_blockwise_search_matches_brute_force_with_ties(spark, monkeypatch, largest, k):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", 150)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 40)
    vectors = np.random.default_rng(15).integers(-largest, largest + 1, (400, 6))
    rows = list(enumerate(vectors.tolist()))
    queries_df, candidates_df = (
        spark.createDataFrame(side, VECTORS) for side in (rows[::5], rows)
    )
    assert to_multiset(search_top_k(queries_df, candidates_df, k)) == to_multiset(
        brute_force_top_k(rows[::5], rows, k)
    )


def compute_scan_fractions(queries, vectors, k) -> np.ndarray:
    """Verify the top-k results and return the fraction of list entries scanned per query."""
    sorted_lists = SortedLists.from_bytes(
        SortedLists.of(np.arange(len(vectors)), vectors).to_bytes()
    )
    exclusion_mask = np.zeros((len(queries), len(vectors)), bool)
    result = find_top_k(
        sorted_lists.pages(float), queries.astype(float), exclusion_mask, k
    )
    expected = np.sort(np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k])
    assert result.candidate.tolist() == expected.ravel().tolist()
    assert (result.score == (queries @ vectors.T)[result.query, result.candidate]).all()
    return result.depths / np.count_nonzero(vectors)


@pytest.fixture
def embeddings(data_root) -> np.ndarray:
    rows = read_stored_rows(data_root / "sf0.1", "embeddings")
    return np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)


def test_scan_terminates_early_on_heavy_tailed_vectors():
    rng = np.random.default_rng(16)
    vectors = np.round(10 * rng.standard_t(1.5, (4_000, 8))).astype(int)
    assert (
        np.median(compute_scan_fractions(rng.integers(-9, 10, (30, 8)), vectors, 5))
        <= 1 / 4
    )


def test_some_queries_terminate_early_on_dense_embeddings(embeddings):
    assert compute_scan_fractions(embeddings[::20], embeddings, 20).min() < 1


def test_entries_update_query_bounds_at_most_once_and_skip_pruned_candidates(
    embeddings, monkeypatch
):
    def record_updates(page, query, candidate):
        entry_counts = np.zeros(embeddings.shape, int)
        np.add.at(
            entry_counts,
            (
                np.arange(len(entry_counts)).repeat(np.diff(page.offsets)),
                page.dimensions,
            ),
            1,
        )
        np.add.at(update_counts, (query, candidate), entry_counts[candidate])

    def spy_add_to_all(page, sums, weights):
        record_updates(page, *np.indices(sums.shape[1:]))
        add_to_all(page, sums, weights)

    def spy_add_to_pairs(page, sums, weights, *pairs):
        record_updates(page, *pairs)
        add_to_pairs(page, sums, weights, *pairs)

    update_counts = np.zeros((10, *embeddings.shape), int)
    add_to_all = Page.add_to_all
    add_to_pairs = Page.add_to_pairs
    monkeypatch.setattr(Page, "add_to_all", spy_add_to_all)
    monkeypatch.setattr(Page, "add_to_pairs", spy_add_to_pairs)
    compute_scan_fractions(embeddings[:10], embeddings, 20)
    assert (
        update_counts.max() == 1
        and update_counts.sum() < 0.9 * 10 * np.count_nonzero(embeddings)
    )


def test_handles_edge_case_vectors(spark):
    rows = [
        *[(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (2, [-5]), (3, []), (4, [0, 0, 7])],
        *[(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62, -(2**63)])],
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS))
    assert to_multiset(search_top_k(vectors_df, vectors_df, 20)) == to_multiset(
        brute_force_top_k(rows, rows, 20)
    )
    empty_df = vectors_df.limit(0)
    single_row_df = vectors_df.filter("vec_id = 3")
    for inputs in [
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(*inputs, 3).collect() == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    components = [0.5, -0.01, 1e30, None, math.nan, -math.inf]
    df = spark.createDataFrame([(components,)], "embedding ARRAY<FLOAT>")
    (quantized,) = df.select(quantize("embedding", 64)).first()
    assert quantized == [32, -1, 2**63 - 1, None, None, None]
