import random
from dataclasses import replace
from itertools import accumulate
from statistics import mean

import pytest
from pyspark.sql import functions as F

from cellarsweep.llm.mixing import (
    MixConfig,
    allocate_copies,
    mix_sources,
    named_weights,
    cyclic_weights,
)
from tests.brute_force import group_by
from tests.llm.corpora import words_of
from tests.support import simulate_cluster, to_multiset, table

SIZED_DOCUMENTS = "doc_id BIGINT, source STRING, words BIGINT, score BIGINT"
REPEATING_WEIGHTS_RECIPE = MixConfig(cyclic_weights([5, 2, 1]))


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, iteratively capping any above three times the source size."""
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in sizes if name not in capped)
        targets = {
            name: remaining_budget * weights[name] / total_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(rows):
    by_source = group_by(rows, lambda row: row.source)
    sorted_names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in by_source}
    targets = compute_expected_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted_names)}
    )
    for name, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[name])
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(7)
    shares = {"B": 1, "a": 3, "hot": 60, "é": 6, "😀": 9, "\uffff": 9, None: 9}
    names = rng.choices(list(shares), shares.values(), k=3000)
    docs_df = table(
        spark,
        SIZED_DOCUMENTS,
        [(n, name, rng.randrange(900)) for n, name in enumerate(names)],
    )
    config = replace(REPEATING_WEIGHTS_RECIPE, size="words")
    with simulate_cluster(spark):
        rows = allocate_copies(docs_df.repartition(5), config).collect()
    assert_meets_targets(rows)
    assert {row.copies for row in rows if row.source == "B"} == {3}
    assert to_multiset(allocate_copies(docs_df, config)) == to_multiset(rows)


def test_inclusion_probability_is_proportional_to_priority_and_capped_at_one(spark):
    scores = [None, 0, 1, 3, 100]
    web_df = table(
        spark, SIZED_DOCUMENTS, [(n, "web", 10, scores[n % 5]) for n in range(10_000)]
    )
    spam_df = table(spark, SIZED_DOCUMENTS, [(-1, "spam", 100_000, 1)])
    config = MixConfig(
        named_weights({"web": 1}), share=0.7, size="words", priority="score"
    )
    rows = allocate_copies(web_df.union(spam_df), config).collect()

    assert sum(row.copies for row in rows) == 14_000
    by_score = group_by(
        [row for row in rows if row.source == "web"], lambda row: row.score
    )
    mean_copies = [mean(row.copies for row in by_score[score]) for score in scores]
    assert mean_copies == pytest.approx([1, 1, 1.25, 1.75, 2], abs=0.025)


def test_source_of_identical_rows_meets_target(spark):
    docs_df = table(
        spark,
        SIZED_DOCUMENTS,
        [(None, "a", 10)] * 1_000 + [(n, "b", 10) for n in range(1_100)],
    )
    mixed_df = mix_sources(docs_df, replace(REPEATING_WEIGHTS_RECIPE, size="words"))
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"a": 1_500, "b": 600}, abs=6
    )


def test_edge_case_rows_are_mixed_unchanged(odd_docs):
    rows = allocate_copies(odd_docs, REPEATING_WEIGHTS_RECIPE).collect()
    assert [row.size for row in rows] == [len(words_of(row.text)) for row in rows]
    assert len(rows) == odd_docs.count()
    assert_meets_targets(rows)

    mixed_df = mix_sources(odd_docs, REPEATING_WEIGHTS_RECIPE)
    assert mixed_df.dtypes == odd_docs.dtypes
    passthrough_values = ("theirs",) * (len(mixed_df.columns) - 4)
    assert to_multiset(mixed_df) == to_multiset(
        row[:4] + passthrough_values for row in rows for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, REPEATING_WEIGHTS_RECIPE).collect() == []


def pareto_sample(docs, target_words: float) -> set[int]:
    """Return the IDs of the first documents by Pareto rank that total closest to ``target_words``.

    A document's rank is the odds of its random draw divided by its inclusion odds.
    """
    low, high = 0.0, 1.0
    for _ in range(100):
        scale = (low + high) / 2
        is_below_target = (
            sum(doc.words * min(1, scale * doc.score) for doc in docs) < target_words
        )
        low, high = (scale, high) if is_below_target else (low, scale)
    ranked = sorted(
        docs, key=lambda x: x.lot / (1 - x.lot) * (1 / min(1, scale * x.score) - 1)
    )
    errors = [
        abs(total - target_words)
        for total in accumulate((x.words for x in ranked), initial=0)
    ]
    return {doc.doc_id for doc in ranked[: errors.index(min(errors))]}


def test_sampled_documents_match_brute_force_pareto_sampling(spark):
    rng = random.Random(18)
    config = replace(REPEATING_WEIGHTS_RECIPE, size="words", priority="score", seed=3)
    rows = [
        (n, rng.choice("abcc"), *rng.choices(range(1, 400), k=2)) for n in range(1_500)
    ]
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "words"), 12
    )
    docs_df = table(spark, SIZED_DOCUMENTS, rows).withColumn(
        "lot", (hash_bits + 0.5) / 2.0**52
    )
    for source_rows in group_by(
        allocate_copies(docs_df, config).collect(), lambda x: x.source
    ).values():
        base_copies, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        sampled_ids = pareto_sample(source_rows, remainder)
        assert 0 < len(sampled_ids) < len(source_rows)
        assert all(
            doc.copies == base_copies + (doc.doc_id in sampled_ids)
            for doc in source_rows
        )
