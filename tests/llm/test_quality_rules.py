"""All texts are synthetic, and the low-quality samples are deliberately corrupted."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from cellarsweep.llm.quality_rules import (
    CalibrationPolicy,
    Rule,
    binomial_p_value,
    calibrate_cutoffs,
    screen_documents,
)
from cellarsweep.llm.text_measures import compute_text_measures
from tests.llm.corpora import (
    documents,
    generate_fuzz_texts,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import simulate_cluster, to_multiset, collect_by_key, table

LABELS = "doc_id BIGINT, quality BIGINT"


def measures(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols, n_capitals = len(re.findall("[#*$%&|<>]", text)), sum(
        map(str.isupper, text)
    )
    counts = len(words), len("".join(words)), n_symbols, n_capitals
    n_adjacent_repeats = sum(previous == word for previous, word in pairwise(words))
    return (
        *counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_adjacent_repeats,
    )


def test_text_measures_match_reference_without_udfs_or_shuffles(spark, capsys):
    rng = random.Random(8)
    fragments = ["a ", "a ", "a\n", "É| ", "a \n \n"]
    repetitive_texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(1_500)]
    texts = [*repetitive_texts, *generate_fuzz_texts(500), "x " * 20_000]
    measures_df = table(spark, "text STRING", zip(texts)).select(
        "text", compute_text_measures(F.col("text"))
    )
    assert to_multiset(measures_df) == to_multiset(
        (text, *measures(text)) for text in texts
    )
    measures_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_p_values_are_exact(spark):
    cases = [(0, 1), (0, 100), (3, 200), (40, 1_000), (930, 20_000), (0, 0), (10, 200)]
    trials_df = table(spark, "k BIGINT, n BIGINT", cases).coalesce(1)
    actual = [
        p
        for (p,) in trials_df.select(
            binomial_p_value(F.col("k"), F.col("n"), 0.05)
        ).collect()
    ]
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases[:5]
    ]
    assert actual == pytest.approx([*expected, 1, 1], rel=1e-9)


def test_false_rejection_bound_holds_in_all_strata_simultaneously(spark):
    # Good documents score uniformly on [0, 1], so a cutoff c rejects a fraction 1 - c of them.
    # Bad documents score high, which favors a lower cutoff.
    is_good = F.col("id") % 800 < 400
    holdout_df = spark.range(80_000, numPartitions=4).select(
        F.floor(F.col("id") / 800).alias("stratum"),
        is_good.alias("is_good"),
        F.when(is_good, F.rand(1)).otherwise(0.85 + 0.15 * F.rand(2)).alias("score"),
        F.lit(1).alias("one"),
    )
    policy = CalibrationPolicy(
        0.1, rules=[Rule("high", "score", "one", 1.0, 0.8)], rungs=21
    )
    cutoffs = [
        row.cutoffs.high for row in calibrate_cutoffs(holdout_df, policy).collect()
    ]
    assert len(cutoffs) == 100
    assert 0.9 <= min(cutoffs) and max(cutoffs) < 0.99


def test_cutoffs_are_calibrated_per_language_from_labels(spark):
    rng = random.Random(9)
    text_generators = {
        "plain": lambda: generate_text(rng, 30),
        "capitals": lambda: generate_text(rng, 30).upper(),
        "symbols": lambda: generate_text(rng, 30).replace(" ", " | "),
        "stutters": lambda: "".join(
            f"{word} " * 5 for word in generate_text(rng, 6).split()
        ),
    }
    groups = [
        ("en", "plain", 200, 1, True),
        ("en", "capitals", 20, 0, False),
        ("en", "symbols", 20, 0, False),
        ("en", "symbols", 5, None, False),
        ("en", "stutters", 20, 0, False),
        (None, "capitals", 200, 1, True),
        (None, "symbols", 20, 0, False),
        ("few labels", "plain", 20, 1, True),
        ("few labels", "symbols", 20, 0, True),
    ]
    rows = [
        (lang, text_generators[style](), *rest)
        for lang, style, n, *rest in groups
        for _ in range(n)
    ]
    docs_df = documents(
        spark, [(n, text, lang) for n, (lang, text, _, _) in enumerate(rows)]
    )
    # Duplicate labels must not inflate the sample size.
    labels_df = table(spark, LABELS, [(n, row[2]) for n, row in enumerate(rows)] * 10)
    with simulate_cluster(spark):
        kept_by_id = collect_by_key(
            screen_documents(docs_df, labels_df), "doc_id", "kept"
        )
    assert kept_by_id == {n: row[3] for n, row in enumerate(rows)}


@pytest.mark.parametrize(
    "verdicts", [[], [(5, 1), (5, 0), (None, 1), (8, None), (404, 0)]]
)
def test_edge_case_rows_fail_only_base_rules(spark, odd_docs, no_docs, verdicts):
    labels_df = table(spark, LABELS, verdicts)
    screened_df = screen_documents(odd_docs, labels_df).select(
        "doc_id", "n_words", "base_failed", "kept"
    )
    word_counts = [
        (key, len(words_of(text))) for key, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(screened_df) == to_multiset(
        (key, n, n < 20, n >= 20) for key, n in word_counts
    )
    assert screen_documents(no_docs, labels_df).collect() == []


def test_calibrated_cutoffs_match_exhaustive_search(spark):
    def find_valid_candidates(docs):
        n_good = sum(doc[1] for doc in docs)
        for level, disabled_rule in product(
            range(policy.rungs), ["", "capitals", "symbols"]
        ):
            cutoffs = tuple(
                None if rule.name == disabled_rule else rule.loosest / 2**level
                for rule in policy.rules
            )
            outcomes = Counter(
                (
                    is_good,
                    any(
                        cutoff and n / 97 > cutoff for n, cutoff in zip(counts, cutoffs)
                    ),
                )
                for _, is_good, _, *counts in docs
            )
            terms = (
                math.comb(n_good, n) * 19 ** (n_good - n)
                for n in range(outcomes[True, True] + 1)
            )
            if Fraction(sum(terms), 20**n_good) * 3 * len(stratum_sizes) <= Fraction(
                1, 20
            ):
                yield outcomes[True, True] + outcomes[
                    False, False
                ], level, disabled_rule, cutoffs

    rng = random.Random(22)
    stratum_sizes = {"de": 60, "en": 2_500, "es": 300, "fr": 900}
    rules = [
        Rule(name, f"n_{name}", "n_words", 1.0, 1 / 32)
        for name in ("symbols", "capitals")
    ]
    policy = CalibrationPolicy(rules=rules, rungs=6)
    rows = [
        (stratum, is_good, 97, *(int(rng.expovariate(1 / mean)) for mean in means))
        for scale, (stratum, size) in enumerate(stratum_sizes.items(), start=1)
        for is_good in rng.choices([True, True, False], k=size)
        for means in [(scale, 2 * scale**2) if is_good else (40, 30)]
    ]
    schema = "stratum STRING, is_good BOOLEAN, n_words BIGINT, n_symbols BIGINT, n_capitals BIGINT"
    calibrated = calibrate_cutoffs(table(spark, schema, rows), policy).collect()
    actual = {row.stratum: tuple(row.cutoffs) for row in calibrated}
    candidates = {
        name: list(find_valid_candidates([x for x in rows if x[0] == name]))
        for name in stratum_sizes
    }
    assert actual == {
        name: pytest.approx(min(x)[3]) for name, x in candidates.items() if x
    }
    assert len(set(actual.values())) > 1 and "de" not in actual
