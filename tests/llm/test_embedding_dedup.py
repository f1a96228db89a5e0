import math

import numpy as np
import pytest

from cellarsweep.llm import embedding_dedup
from cellarsweep.llm.binary_codes import fit_code_book, learn_rotation, normalize_rows
from cellarsweep.llm.embedding_dedup import EmbeddingSimilarity, find_similar_embeddings
from cellarsweep.llm.queries import embedding_duplicates
from tests.brute_force import connected_components
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    simulate_cluster,
    to_multiset,
    collect_by_key,
    read_stored_rows,
)

EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def brute_force_cosine_matches(rows, at_least=0.98) -> list[tuple]:
    """Compute the expected result, assuming distinct keys and valid vectors of equal dimension."""
    keys, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_rows(vectors)
    is_link = (unit_vectors @ unit_vectors.T >= at_least) & np.equal.outer(
        labels, labels
    )
    components = connected_components(
        keys.tolist(), keys[np.argwhere(np.triu(is_link, 1))].tolist()
    )
    link_counts = (is_link.sum(axis=1) - 1).tolist()
    return [
        (k, n, min(components[k]), k == min(components[k]))
        for k, n in zip(keys.tolist(), link_counts)
    ]


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embedding_rows(vectors, labels: int = 1) -> list[tuple]:
    return [(n, vector, n % labels) for n, vector in enumerate(vectors.tolist())]


def found(spark, rows, similarity=EmbeddingSimilarity()):
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS))
    return find_similar_embeddings(embeddings_df, similarity, within="label")


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of block pairs reranked by each search."""

    def compare_blocks_spy(blocks, pairs, *args):
        pair_counts.append(pairs.count())
        return compare_blocks(blocks, pairs, *args)

    pair_counts = []
    compare_blocks = embedding_dedup.compare_blocks
    monkeypatch.setattr(embedding_dedup, "compare_blocks", compare_blocks_spy)
    return pair_counts


def test_rotation_reduces_quantization_error_and_balances_bits():
    def quantization_error(rotated):
        return np.square(np.sign(rotated) - rotated).sum()

    rng = np.random.default_rng(1)
    points = rng.normal(size=(2_000, 16)) * np.geomspace(3, 0.05, 16)
    rotation = learn_rotation(points, rng)
    random_rotations = [np.linalg.qr(rng.normal(size=(16, 16)))[0] for _ in range(20)]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert quantization_error(points @ rotation) < min(
        quantization_error(points @ other) for other in random_rotations
    )
    assert np.ptp((points @ rotation).std(axis=0)) < 0.1
    assert np.allclose((points @ rotation > 0).mean(axis=0), 0.5, atol=0.05)


def test_codes_with_hamming_distance_below_table_count_share_a_substring():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(2_000, 32)))
    code_book = fit_code_book(unit_vectors, 0.98, 0.99, substring_bits=16)
    diff_bits = (
        code_book.encode(unit_vectors)[1]
        ^ code_book.encode(make_vectors_at_cosine(rng, unit_vectors, 0.98))[1]
    )
    is_close = np.bitwise_count(diff_bits).sum(axis=1) < code_book.tables
    collides = (diff_bits == 0).any(1)
    assert is_close.any() and collides[is_close].all() and collides.mean() > 0.98


@pytest.mark.parametrize(
    "width, offset", [(64, 0), (200, 1.5)], ids=["even", "in_a_narrow_cone"]
)
def test_finds_pairs_just_above_threshold_and_none_below(
    spark, compared, width, offset
):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_rows(rng.normal(offset, size=(3_000, width)))
    above = make_vectors_at_cosine(rng, unit_vectors[:1_000], 0.9801)
    below = make_vectors_at_cosine(rng, unit_vectors[-900:], 0.9799)
    rows = make_embedding_rows(
        np.vstack([unit_vectors, above, below]) * rng.uniform(0.1, 9, (4_900, 1))
    )
    link_counts = collect_by_key(found(spark, rows), "vec_id", "n_links")
    assert all(
        link_counts[key] <= expected
        for key, expected, *_ in brute_force_cosine_matches(rows)
    )
    assert sum(link_counts.values()) >= 0.97 * 2_000
    assert sum(compared) < 0.01 * math.comb(len(rows), 2)


def test_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, eager_splitting, monkeypatch
):
    rng = np.random.default_rng(4)
    centroids = normalize_rows(rng.normal(size=(300, 24)))
    chain = [centroids[:1]]
    for _ in range(60):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.996))
    clusters = make_vectors_at_cosine(
        rng, centroids[1:5].repeat([400, 40, 9, 3], axis=0), 0.998
    )
    rows = make_embedding_rows(
        np.vstack([centroids, *chain, clusters, clusters[::5], centroids[[7] * 30]]),
        labels=2,
    )
    monkeypatch.setattr(embedding_dedup, "NODES_PER_BLOCK", 25)
    with simulate_cluster(spark):
        assert to_multiset(
            found(spark, rows, EmbeddingSimilarity(recall=1))
        ) == to_multiset(brute_force_cosine_matches(rows))


def test_dense_cluster_is_compared_blockwise(spark, compared):
    rng = np.random.default_rng(5)
    unit_vectors = normalize_rows(rng.normal(size=(6_000, 48)))
    rows = make_embedding_rows(
        np.vstack(
            [
                make_vectors_at_cosine(rng, unit_vectors[[0] * 3_000], 0.996),
                unit_vectors[1:],
            ]
        )
    )
    result_df = found(spark, rows)
    assert to_multiset(result_df.select("n_links", "kept")) == {(0, True): 5_999} | {
        (2_999, True): 1,
        (2_999, False): 2_999,
    }
    assert sum(compared) < 1_000


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *[(1, [3.0, 4.0], 1)] * 2,
        (None, [3e300, 4e300], 1),
        (2, [3e-320, 4e-320], 1),
        (3, [-3.0, -4.0], 1),
        (3, [3.0, 4.0], 2),
        *((key, [3.0, 4.0], None) for key in (4, 5)),
        (6, [3.0, 4.0, 0.0], 1),
        *((key, [1.0] * 20_000 + [float(key)], 1) for key in (7, 8)),
        (None, None, None),
    ]
    singletons = [(key, 0, key, True) for key in (3, 3, 4, 5, 6, *range(20, 32))]
    linked = [*[(1, 3, 1, True)] * 2, (None, 3, 1, False), (2, 3, 1, False)]
    high_dim = [(7, 1, 7, True), (8, 1, 7, False)]
    assert to_multiset(found(spark, rows)) == to_multiset(
        [*singletons, *linked, *high_dim, (None, 0, None, False)]
    )
    assert found(spark, []).collect() == []


def test_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [3.0, -4.0], 0)]
    result_df = found(spark, rows, EmbeddingSimilarity(at_least=0.8, recall=1))
    assert collect_by_key(result_df, "vec_id", "component_id") == {1: 1, 2: 1, 3: 3}


def test_query_finds_duplicates_injected_into_sample_vectors(
    spark, larger_tables, folder
):
    rng = np.random.default_rng(9)
    sample = read_stored_rows(larger_tables, "embeddings")
    unit_vectors = normalize_rows(np.array([row["embedding"] for row in sample]))
    injected = [
        make_vectors_at_cosine(rng, unit_vectors, cosine)
        for cosine in (0.999, 0.982, 0.975)
    ]
    vectors = (
        np.vstack([unit_vectors, 3 * unit_vectors, *injected])
        .astype(np.float32)
        .tolist()
    )
    rows = [(n, vector, n % len(unit_vectors) % 3) for n, vector in enumerate(vectors)]
    first_vector, tail = vectors[0], vectors[0][1:]
    invalid_vectors = [
        None,
        [0.0] * len(first_vector),
        *([value, *tail] for value in (None, math.nan, math.inf)),
    ]
    singletons = [
        (-1, first_vector, None),
        (-2, first_vector, None),
        (-3, first_vector, 7),
    ]
    singletons += [(-4 - n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    embeddings_df = spark.createDataFrame(
        rows + singletons, EMBEDDINGS.replace("double", "float")
    )
    embeddings_df.write.parquet((folder / "embeddings.parquet").uri)

    result = {
        row.vec_id: tuple(row)
        for row in embedding_duplicates(spark, folder.uri).collect()
    }
    assert all(result.pop(key) == (key, 0, key, True) for key, _, _ in singletons)
    actual = np.array(sorted(result.values()))
    expected = np.array(brute_force_cosine_matches(rows))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected[:, 1].sum() > 0
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
