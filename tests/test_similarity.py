"""Check that signature-based joins return the same pairs as a brute-force all-pairs comparison."""

import random
from itertools import combinations, product

import pytest

from cellarsweep.operators import containment, set_similarity
from cellarsweep.operators.set_similarity import jaccard_self_join
from tests.support import to_multiset, table

WORD_SETS = "id BIGINT, words ARRAY<STRING>"


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("holders", [0, 8])
def test_jaccard_self_join_matches_brute_force_across_set_sizes(
    spark, monkeypatch, threshold, holders
):
    monkeypatch.setattr(set_similarity, "HOLDERS_PER_RARE_ELEMENT", holders)
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(400)]
    word_sets = [set()]
    for size in [*range(1, 24), 60, 200] * 2:
        base_words = rng.sample(vocabulary[: 2 * size], size)
        for _ in range(8):
            sampled_words = rng.sample(base_words, size - rng.randrange(size // 4 + 1))
            word_sets.append(
                {*sampled_words, *rng.sample(vocabulary, rng.randrange(size // 8 + 2))}
            )
    df = table(
        spark,
        WORD_SETS,
        [(set_id, sorted(words)) for set_id, words in enumerate(word_sets)],
    )
    scored_pairs = (
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(word_sets), 2
        )
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert to_multiset(jaccard_self_join(df, "id", "words", threshold)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("words", [16, 40])
def test_large_sets_without_rare_words_generate_few_candidate_pairs(spark, words):
    rng = random.Random(10)
    vocabulary = [f"w{n}" for n in range(200)]
    word_sets = [
        (set_id, sorted(rng.sample(vocabulary, words))) for set_id in range(4_000)
    ]
    df = table(spark, WORD_SETS, word_sets).toDF("id", "elements")
    assert set_similarity.generate_candidate_pairs(df, 0.8).count() < len(word_sets)


@pytest.mark.parametrize("queries_per_word", [0, 8, 1000])
def test_containment_join_matches_brute_force_regardless_of_query_indexing(
    spark, monkeypatch, queries_per_word
):
    monkeypatch.setattr(containment, "QUERIES_PER_WORD", queries_per_word)
    rng = random.Random(9)
    documents = [
        (doc_id, rng.sample("abcdefghij", rng.randrange(7))) for doc_id in range(200)
    ]
    raw_queries = (rng.sample("abcdefghijz", rng.randint(1, 4)) for _ in range(150))
    queries = {tuple(sorted(words)) for words in raw_queries}
    matches_df = containment.containment_join(
        table(spark, "query ARRAY<STRING>", zip(queries)),
        table(spark, WORD_SETS, documents),
        "id",
    )
    assert to_multiset(matches_df.select("query", "id")) == to_multiset(
        (query, doc_id)
        for query in queries
        for doc_id, words in documents
        if set(query) <= set(words)
    )
