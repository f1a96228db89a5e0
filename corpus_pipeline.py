"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables, and
processes the previous stage's full output. Texts are never truncated. All stages except the last
preserve their input columns, including extra columns of any name. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.llm.jaccard_join import Similarity, drop_near_duplicates
from cellarsweep.llm.mixing import MixConfig, mix_sources
from cellarsweep.llm.packing import shuffle_copies
from cellarsweep.llm.pii import fit_span_model, mask_personal_data
from cellarsweep.llm.quality_grades import fit_grader, select_by_grade
from cellarsweep.llm.queries import (
    CLEAN,
    SOURCE_WEIGHTS,
    pack_documents,
    read_input,
    read_ratings,
)
from cellarsweep.workspace import IterationCheckpoint


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the graded labels predicts are junk or toxic.

    Without labels, nothing is dropped. Texts that are null or have no words get the lowest grade.
    Duplicate rows and rows with null keys are scored by their text like any other. A row with a
    probability of exactly 0.5 is kept.
    """
    return select_by_grade(docs, fit_grader(docs, read_ratings(spark, sf_dir)), CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Null keys sort last, and identical rows are collapsed to one. Texts that are null or have no
    words never match another document, so they are kept.
    """
    return drop_near_duplicates(docs, Similarity(words=5, at_least=0.8))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if present.

    No rows are dropped. A null text stays null and has a null ``n_chars``.
    """
    masked = mask_personal_data(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times so that sources match their target weights.

    Copies keep their ``doc_id``. The null source sorts last, a null text counts as zero words, and
    tied rows are sampled by position.
    """
    return mix_sources(docs, MixConfig(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the IDs into 2,048-token sequences.

    Duplicates are numbered in ``copy`` and never share a sequence. A null or empty text produces
    only the EOS token, and segments of a row with a null key also have a null key.
    """
    return pack_documents(shuffle_copies(docs), copy="copy")


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", deduplicate),
    ("pii", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's checkpoint replaces the previous one."""
    docs = read_input(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
