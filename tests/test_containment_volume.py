"""Test that the containment join shuffles only matches rather than all candidate pairs."""

from itertools import combinations

from cellarsweep.operators.containment import containment_join
from tests.support import table, measure_shuffle_bytes


def test_candidates_matching_only_rarest_words_are_filtered_before_shuffle(spark):
    common_words = [f"word{n}" for n in range(12)]
    queries = [
        ["old", "vine", *other_words] for other_words in combinations(common_words, 3)
    ]
    documents = [
        ["old", "vine", *common_words],
        *[["old", "vine"]] * 1_000,
        *[common_words] * 1_100,
    ]
    queries_df = table(spark, "query ARRAY<STRING>", zip(queries))
    documents_df = table(spark, "id BIGINT, words ARRAY<STRING>", enumerate(documents))
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: containment_join(queries_df, documents_df, "id")
    )
    assert sorted(row[:2] for row in rows) == sorted((query, 0) for query in queries)
    assert shuffle_bytes < 400_000
