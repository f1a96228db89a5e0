import random
from collections import Counter

import pytest

from cellarsweep.llm.spelling_variants import group_spellings, extract_words
from cellarsweep.llm.trie_nodes import with_trie_paths
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import simulate_cluster, to_multiset, table


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(longer) - len(shorter) > 1 or left == right:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_spelling_variants(
    occurrences, min_length=5, min_count=3
) -> list[tuple]:
    all_counts = Counter(
        word for word in occurrences if word and len(word) >= min_length
    )
    counts = {word: count for word, count in all_counts.items() if count >= min_count}
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda x: (-counts[x], x))
        for word in counts
        if neighbors[word]
    }
    parent = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parent[word]) if word in parent else word

    return [
        (
            x,
            parent.get(x),
            find_root(x),
            counts[x],
            len(neighbors[x]),
            counts.get(parent.get(x)),
        )
        for x in counts
    ]


def make_occurrences_df(spark, occurrences):
    return with_conflicting_columns(
        table(spark, "word STRING", zip(occurrences)).repartition(3)
    )


def generate_similar_words(count: int) -> list[str]:
    """Generate random words from a small alphabet so that most have many one-edit neighbors."""
    rng = random.Random(5)
    return [
        "".join(rng.choices("aaabb\né\uffff😀", k=rng.randrange(9)))
        for _ in range(count)
    ]


def test_trie_nodes_map_one_to_one_to_prefixes(spark):
    words = sorted(set(generate_similar_words(3_000)))
    rows = with_trie_paths(
        table(spark, "word STRING", zip(words)), "word", "path"
    ).collect()
    prefix_nodes = {
        (row.word[:depth], node) for row in rows for depth, node in enumerate(row.path)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len(set(dict(prefix_nodes).values()))
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    truncated_rows = (row for row in rows if len(row.path) <= len(row.word))
    assert all(prefix_counts[row.word[: len(row.path)]] == 1 for row in truncated_rows)
    assert [row.word for row in sorted(rows, key=lambda row: row.rank)] == words


@pytest.mark.parametrize("min_length, min_count", [(1, 1), (4, 2)])
def test_variants_match_brute_force(spark, eager_splitting, min_length, min_count):
    occurrences = generate_similar_words(2_500 * min_count**2)
    with simulate_cluster(spark):
        result = group_spellings(
            make_occurrences_df(spark, occurrences), "word", min_length, min_count
        )
    assert to_multiset(result) == to_multiset(
        brute_force_spelling_variants(occurrences, min_length, min_count)
    )


def test_handles_chains_ties_and_doubled_letters(spark):
    counts = {
        "cellar": 24,
        "celar": 12,
        "celer": 6,
        "celery": 3,
        "celert": 6,
        "cellars": 13,
    }
    result = group_spellings(
        make_occurrences_df(spark, list(Counter(counts).elements()))
    )
    assert sorted(map(tuple, result.collect())) == [
        ("celar", "cellar", "cellar", 12, 2, 24),
        ("celer", "celar", "cellar", 6, 3, 12),
        ("celert", None, "celert", 6, 2, None),
        ("celery", "celer", "cellar", 3, 2, 6),
        ("cellar", None, "cellar", 24, 2, None),
        ("cellars", None, "cellars", 13, 1, None),
    ]


def test_handles_edge_case_words_and_empty_input(spark):
    long_word = "a" * 30_000
    occurrences = [
        None,
        "",
        long_word,
        long_word,
        long_word + "a",
        "b" + long_word[1:],
        "ab" * 15_000,
    ] * 3
    assert to_multiset(
        group_spellings(make_occurrences_df(spark, occurrences))
    ) == to_multiset(brute_force_spelling_variants(occurrences))
    assert group_spellings(make_occurrences_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="commoner"):
        group_spellings(make_occurrences_df(spark, occurrences), dominance=1)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(
    spark, odd_docs, no_docs
):
    docs_df = documents(
        spark, [(1, "ÉTÉ d'Été×2 naïveŒuvre"), (None, "x"), (2, None), (3, "")]
    )
    expected = [(1, word) for word in ("ÉtÉ", "d", "Été×", "naïve", "uvre")] + [
        (None, "x")
    ]
    assert to_multiset(extract_words(docs_df)) == to_multiset(expected)
    assert extract_words(odd_docs).count() == 4 * 40 + 30 + 30_000
    assert extract_words(no_docs).collect() == []
