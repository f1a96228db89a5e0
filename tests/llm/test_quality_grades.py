"""Tests for quality grading. All texts are synthetic, and junk texts are deliberately corrupted."""

import random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarsweep.llm.ordinal_regression import RIDGE, OrdinalModel, fit_ordinal_model
from cellarsweep.llm.quality_grades import fit_grader, grade_documents, select_by_grade
from cellarsweep.llm.queries import CLEAN, JUNK, TOXIC, read_input, read_ratings
from cellarsweep.llm.text_features import Features
from tests.brute_force import group_by
from tests.llm.corpora import documents, generate_text, words_of
from tests.support import to_multiset, table

RATINGS = "doc_id BIGINT, grade BIGINT"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(12)
    is_present = rng.random((20_000, 40)) < 0.3
    weights = [2, -1.5, 1]
    thresholds = [-1, 0.5, 1, 3]
    values = is_present * rng.uniform(0.5, 2, is_present.shape)
    latent = values[:, :3] @ weights + rng.logistic(size=20_000)
    features = Features(*np.nonzero(is_present), values[is_present])
    model = fit_ordinal_model(features, 10 * np.digitize(latent, thresholds))

    assert model.grades.tolist() == [0, 10, 20, 30, 40]
    learned_weights = dict(zip(model.features, model.weights))
    assert learned_weights == pytest.approx(dict(enumerate(weights)), abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    probabilities = model.probabilities(features, 20_000)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_fit_maximizes_penalized_likelihood():
    def grade_probabilities(params: np.ndarray) -> np.ndarray:
        cdf = 1 / (1 + np.exp((values @ params[:3])[:, None] - params[3:]))
        return np.diff(cdf, prepend=0, append=1)

    def loss(params: np.ndarray) -> float:
        return (
            RIDGE * params[:3] @ params[:3] / 2
            - np.log(grade_probabilities(params)[range(600), grades]).sum()
        )

    rng = np.random.default_rng(13)
    values = rng.normal(size=(600, 3))
    grades = np.digitize(values @ [2, -2, 1.5] + rng.logistic(size=600), [-2, 0, 1])
    best = np.array([0, 0, 0, -1, 0, 1.0])
    step = 0.25
    directions = np.vstack([np.eye(6), -np.eye(6)])
    while step > 1e-5:
        candidate = min(best + step * directions, key=loss)
        best, step = (
            (candidate, step) if loss(candidate) < loss(best) else (best, step / 2)
        )

    features = Features(*np.nonzero(values), values.ravel())
    model = fit_ordinal_model(features, grades)
    assert [*model.weights, *model.thresholds] == pytest.approx(best, abs=2e-3)
    assert model.probabilities(features, 600) == pytest.approx(
        grade_probabilities(best), abs=1e-3
    )


def test_fit_selects_all_predictive_words_regardless_of_count():
    num_words = 600
    num_bad_docs = 6_000
    doc_ids = np.arange(24_000)
    # Each bad document contains one of the predictive words; each good one contains a unique word.
    word_ids = np.where(doc_ids < num_bad_docs, doc_ids % num_words, doc_ids)
    features = Features(doc_ids, word_ids, np.full(len(doc_ids), 3.0))
    model = fit_ordinal_model(features, (doc_ids >= num_bad_docs).astype(int))

    assert sorted(model.features) == list(range(num_words))
    is_kept = model.probabilities(features, len(doc_ids))[:, 1] >= 0.5
    assert (is_kept == (doc_ids >= num_bad_docs)).all()


def test_model_scores_with_large_number_of_weights():
    word_ids = np.arange(70_000)
    weights = np.linspace(-3, 3, 70_000)
    model = OrdinalModel(np.array([0, 1]), np.zeros(1), word_ids, weights)
    probabilities = model.probabilities(
        Features(word_ids, word_ids, np.ones(len(word_ids))), len(word_ids)
    )
    assert np.allclose(probabilities[:, 1], 1 / (1 + np.exp(-weights)))


def test_rejects_held_out_junk_and_toxic_documents_and_keeps_clean_ones(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_input(spark, data_dir, "documents")
    ratings_df = read_ratings(spark, data_dir)
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_grader(docs_df, ratings_df.filter(~is_held_out))
    graded_df = grade_documents(
        docs_df.join(ratings_df.filter(is_held_out), "doc_id"), model, CLEAN
    )
    by_grade = group_by(graded_df.drop("text").collect(), lambda row: row.grade)

    keep_rates = {
        grade: mean(row.kept for row in rows) for grade, rows in by_grade.items()
    }
    assert (
        keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.05
        and keep_rates[CLEAN] > 0.99
    )
    mean_grades = [
        mean(row.expected_grade for row in by_grade[grade])
        for grade in (TOXIC, JUNK, CLEAN)
    ]
    assert mean_grades == sorted(mean_grades)


def test_toxic_word_rejects_short_document_but_not_long_one(spark):
    rng, toxic_suffix = random.Random(18), " zork" * 3
    texts = [
        generate_text(rng, 40) + ("" if n % 4 else toxic_suffix) for n in range(400)
    ]
    ratings_df = table(spark, RATINGS, [(n, min(n % 4, 1)) for n in range(400)])
    model = fit_grader(documents(spark, enumerate(texts)), ratings_df)
    unseen_texts = [
        generate_text(rng, 40) + toxic_suffix,
        generate_text(rng, 40),
        generate_text(rng, 20_000) + toxic_suffix,
    ]
    selected_df = select_by_grade(documents(spark, enumerate(unseen_texts)), model, 1)
    assert sorted(row.doc_id for row in selected_df.collect()) == [1, 2]


@pytest.fixture
def rated(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, 30) for _ in range(300)]
    docs_df = documents(
        spark,
        [(n, text if n % 2 else text.upper()) for n, text in enumerate(texts)] * 2,
    )
    edge_case_ratings = [(None, 0), (1, None), (404, 7), (2, 1)]
    return docs_df, table(
        spark, RATINGS, [*((n, n % 2) for n in range(300)), *edge_case_ratings]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(rated):
    docs_df, ratings_df = rated
    assert len(fit_grader(docs_df, ratings_df, max_examples=1).grades) == 1
    assert len(fit_grader(docs_df, ratings_df, max_features=1).grades) == 1
    model, repartitioned_model = (
        fit_grader(df, ratings_df, 200) for df in (docs_df, docs_df.repartition(7))
    )
    assert model.grades.tolist() == [0, 1]
    assert model.weights.tolist() == repartitioned_model.weights.tolist() != []


def test_grades_edge_case_rows_and_rejects_documents_without_words(
    rated, odd_docs, no_docs
):
    model = fit_grader(*rated)
    rows = grade_documents(odd_docs, model, 1).collect()
    assert to_multiset(row[:-3] for row in rows) == to_multiset(odd_docs.drop("kept"))
    assert {row[-3:] for row in rows if not words_of(row.text)} == {(0, 0, False)}
    assert {(row.doc_id, row.kept) for row in rows} >= {
        (5, True),
        (8, True),
        (10, False),
    }
    selected_df = select_by_grade(odd_docs, model, 1)
    assert to_multiset(selected_df.drop("kept")) == to_multiset(
        row[:-3] for row in rows if row.kept
    )
    assert to_multiset(selected_df) <= to_multiset(odd_docs)
    assert grade_documents(no_docs, model, 1).collect() == []


@pytest.mark.parametrize(
    "ratings", [[], [(404, 0)], [(7, 2)], [(5, 2), (8, 2), (9, 2)]]
)
def test_keeps_all_documents_without_negative_examples(spark, odd_docs, ratings):
    model = fit_grader(odd_docs, table(spark, RATINGS, ratings))
    assert to_multiset(select_by_grade(odd_docs, model, 2)) == to_multiset(odd_docs)
