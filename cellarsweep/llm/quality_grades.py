"""Train a quality classifier on ordinal ratings and score a corpus without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.llm.columns import (
    text_or_empty,
    restore_input_columns,
    nest_input_columns,
)
from cellarsweep.llm.ordinal_regression import OrdinalModel, fit_ordinal_model
from cellarsweep.llm.tasks import map_texts, lengths_to_offsets
from cellarsweep.llm.text_features import Features, extract_hashed_features
from cellarsweep.workspace import materialize, temporary_tables

_FEATURE_LISTS_SCHEMA = "feature array<int>, value array<float>"


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = extract_hashed_features(texts)
    text_order = np.argsort(features.text, kind="stable")
    offsets = lengths_to_offsets(np.bincount(features.text, minlength=len(texts)))
    columns = features.feature.astype(np.int32), features.value.astype(np.float32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[text_order]) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, names=["feature", "value"])


def _sample_rated_texts(
    texts: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    min_grades = grades.dropna().groupBy("key").agg(F.min("grade").alias("grade"))
    matched_grades = min_grades.join(texts.select("key").distinct(), "key")
    sampled_grades = matched_grades.orderBy(F.xxhash64("key"), "key").limit(
        max_examples
    )
    rated_texts = texts.join(F.broadcast(sampled_grades), "key")
    return rated_texts.groupBy("key", "grade").agg(F.min("text").alias("text"))


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 8_000_000,
    key: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
) -> OrdinalModel | None:
    """Fit a model on the full text of a bounded sample of rated documents.

    Documents are sampled in key hash order until there are ``max_examples`` of them or their total
    feature count reaches ``max_features``. Only the sampled features are collected to the driver.
    Returns None if no document is rated.

    Ratings with a null key, a null grade or no matching document are ignored. Duplicate ratings
    resolve to the lowest grade, and duplicate documents to the lexicographically smallest text.
    """
    texts = docs.select(F.col(key).cast("long"), text_or_empty(text)).toDF(
        "key", "text"
    )
    grades = ratings.select(F.col(key).cast("long"), F.col(grade).cast("int")).toDF(
        "key", "grade"
    )
    features = map_texts(
        docs.sparkSession, F.col("text"), _extract_feature_lists, _FEATURE_LISTS_SCHEMA
    )
    with temporary_tables():
        examples = _sample_rated_texts(texts, grades, max_examples).withColumn(
            "features", features
        )
        examples = examples.select("key", "grade", "features.*")
        examples = materialize(examples.withColumn("size", F.size("feature")))
        preceding_size = F.sum("size").over(
            Window.orderBy(F.xxhash64("key"), "key")
        ) - F.col("size")
        selected_keys = examples.select(
            "key", (preceding_size < max_features).alias("fits")
        ).filter("fits")
        train_features, labels = _collect_training_data(
            examples.join(F.broadcast(selected_keys), "key", "left_semi")
        )
    pa.default_memory_pool().release_unused()
    return fit_ordinal_model(train_features, labels) if len(labels) else None


def _collect_training_data(examples: DataFrame) -> tuple[Features, np.ndarray]:
    """Collect the features and grades of ``examples``, which must be bounded in size."""
    sample = examples.toArrow()
    # Index the texts in key order so that the fit does not depend on row order.
    order = pc.sort_indices(sample["key"]).to_numpy()
    key_ranks = np.argsort(order).astype(np.min_scalar_type(len(order)))
    text_indices = np.repeat(
        key_ranks, pc.list_value_length(sample["feature"]).to_numpy()
    )
    columns = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("feature", "value")
    )
    return Features(text_indices, *columns), sample["grade"].to_numpy()[order]


def _with_grades(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float,
    text: str,
) -> DataFrame:
    if model is None:
        model = fit_ordinal_model(
            extract_hashed_features(pa.array([""])), np.array([min_grade])
        )

    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(extract_hashed_features(texts), len(texts))
        return pa.StructArray.from_arrays(
            [
                probabilities @ model.grades,
                (probabilities @ (model.grades >= min_grade)).clip(0, 1),
            ],
            names=["expected_grade", "tail_probability"],
        )

    return_schema = "expected_grade double, tail_probability double"
    prediction = map_texts(
        docs.sparkSession, text_or_empty(text), predict, return_schema
    )
    graded = nest_input_columns(docs, prediction=prediction).select(
        "row", "prediction.*"
    )
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Score each document's full text, adding ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability of ``min_grade`` or higher, and ``kept`` is true when it
    is at least ``min_probability``. A text that is null or has no words gets the model's lowest
    grade with probability 1. If ``model`` is None, every text gets ``min_grade`` and is kept.

    All rows are preserved, including duplicates. Existing columns with the three output names are
    replaced, and all others are preserved. Empty input produces empty output.
    """
    graded = _with_grades(docs, model, min_grade, min_probability, text)
    return restore_input_columns(graded, "expected_grade", "tail_probability", "kept")


def select_by_grade(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`grade_documents` marks as ``kept``, unchanged."""
    return restore_input_columns(
        _with_grades(docs, model, min_grade, min_probability, text).filter("kept")
    )
