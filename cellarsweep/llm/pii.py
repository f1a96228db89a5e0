"""PII detection and masking using weak supervision, with no hand-labelled spans.

Four strict patterns produce high-confidence spans. Looser patterns generate candidates, which
regex, checksum, gazetteer and context labelers vote on. Spark counts the vote patterns over the
whole corpus. From those counts, expectation-maximisation estimates the class prior and labeler
reliabilities for each kind. The resulting soft labels train the span classifier, which scores a
span by its weighted votes. When all labelers abstain, it falls back to hashed character and context
features, so it can detect, for example, names that are missing from the gazetteer.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import typed_literal, let
from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.newton import SparseMatrix
from cellarsweep.llm.pii_labelers import FEATURE_BUCKETS, LABELERS, text_features, votes
from cellarsweep.llm.pii_spans import (
    HIGH_CONFIDENCE_PATTERNS,
    CONTEXT_WORDS,
    FINDINGS_SCHEMA,
    CANDIDATE_PATTERNS,
    find_spans,
)
from cellarsweep.llm.tasks import map_texts
from cellarsweep.llm.weak_supervision import fit_label_model, log_odds, train_classifier
from cellarsweep.workspace import materialize, temporary_tables

HIGH_CONFIDENCE_KINDS = tuple(pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS)

# A span with no votes uses its kind's class prior, capped at this value.
MAX_UNVOTED_PRIOR = 0.2
# Most spans with no votes are not PII, so they train as negatives with this sample weight.
UNVOTED_WEIGHT = 0.2

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class KindModel(NamedTuple):
    """Fitted parameters for one kind of span."""

    reliabilities: dict[str, float]
    class_prior: float
    vote_weights: list[float]
    text_offset: float
    text_weights: list[float]


@dataclass(frozen=True)
class SpanModel:
    """Per-kind span classifiers and the context window size, in words, used to train them."""

    kinds: dict[str, KindModel]
    context_words: int = CONTEXT_WORDS
    min_probability: float = 0.6

    def accepts(self, finding: Column) -> Column:
        def get_param(field: str, data_type: str) -> Column:
            values = {kind: getattr(model, field) for kind, model in self.kinds.items()}
            return typed_literal(values, f"map<string, {data_type}>")[finding["kind"]]

        def array_sum(terms: Column) -> Column:
            return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

        def score_features(buckets: Column) -> Column:
            weights = get_param("text_weights", "array<double>")
            return array_sum(
                F.transform(buckets, lambda x: weights[x] / F.sqrt(F.size(buckets)))
            )

        def score_span(span_votes: Column) -> Column:
            weighted_votes = F.zip_with(
                span_votes,
                get_param("vote_weights", "array<double>"),
                lambda x, y: x * y,
            )
            text_score = array_sum(F.transform(text_features(finding), score_features))
            has_votes = F.exists(span_votes, lambda vote: vote != 0)
            fallback_score = get_param("text_offset", "double") + text_score
            return F.when(has_votes, array_sum(weighted_votes)).otherwise(
                fallback_score
            )

        return let(votes(finding), score_span) >= float(log_odds(self.min_probability))


def _candidate_spans(docs: DataFrame, text: str, context_words: int) -> Column:
    span_finder = partial(find_spans, context_words=context_words)
    return map_texts(
        docs.sparkSession, text_or_empty(text), span_finder, FINDINGS_SCHEMA
    )


def _fit_kind_model(pattern_counts: dict[tuple, int], examples: pa.Table) -> KindModel:
    """Fit one kind's model to vote pattern counts and ``examples`` (``votes``, ``features``)."""
    patterns = np.array(list(pattern_counts), int).reshape(-1, len(LABELERS))
    counts = np.array(list(pattern_counts.values()))
    prior_reliabilities = np.array([x.assumed for x in LABELERS])
    reliabilities, class_prior, labels = fit_label_model(
        patterns, counts, prior_reliabilities
    )
    vote_matrix = SparseMatrix(
        *patterns.nonzero(), patterns[patterns != 0], patterns.shape
    )
    vote_weights = train_classifier(
        vote_matrix, labels, counts, log_odds(reliabilities)
    )

    # Train on spelling and context as separate examples so that each is predictive on its own.
    pattern_to_id = {pattern: i for i, pattern in enumerate(pattern_counts)}
    example_votes = map(tuple, examples["votes"].to_pylist())
    pattern_ids = np.fromiter(map(pattern_to_id.get, example_votes), int).repeat(2)
    feature_lists = pc.list_flatten(examples["features"])
    has_votes = patterns.any(axis=1)[pattern_ids]
    sizes = pc.list_value_length(feature_lists).to_numpy()
    buckets = pc.list_flatten(feature_lists).to_numpy()
    rows = np.arange(len(sizes)).repeat(sizes)
    offset = float(log_odds(min(class_prior, MAX_UNVOTED_PRIOR)))
    text_weights = train_classifier(
        SparseMatrix(rows, buckets, sizes[rows] ** -0.5, (len(sizes), FEATURE_BUCKETS)),
        labels[pattern_ids] * has_votes,
        np.where(has_votes, 1, UNVOTED_WEIGHT),
        np.zeros(FEATURE_BUCKETS),
        offset,
    )
    reliability_by_labeler = dict(
        zip((labeler.name for labeler in LABELERS), reliabilities.tolist())
    )
    rounded_weights = text_weights.round(4).tolist()
    return KindModel(
        reliability_by_labeler,
        class_prior,
        vote_weights.tolist(),
        offset,
        rounded_weights,
    )


def fit_span_model(
    docs: DataFrame,
    text: str = "text",
    context_words: int = CONTEXT_WORDS,
    max_examples: int = 4_000,
    max_example_length: int = 200,
) -> SpanModel:
    """Fit a span model to all candidate spans in the full text of every document.

    Reliabilities, class priors and vote weights are estimated from counts grouped by kind and vote
    pattern (at most 8 * 3 ** 6 rows). Character and context weights are fitted to a sample of about
    ``max_examples`` spans per kind, each no longer than ``max_example_length``. Context keywords
    are matched within ``context_words`` words of a span. A kind with no candidates keeps its
    priors. Warns if a fit does not converge.
    """
    finding = F.col("finding")
    kind = F.col("finding.kind")
    with temporary_tables():
        spans = materialize(
            docs.select(
                F.explode_outer(_candidate_spans(docs, text, context_words)).alias(
                    "finding"
                )
            )
            .filter(~kind.isin(*HIGH_CONFIDENCE_KINDS))
            .select(finding.dropFields("start", "end"), votes(finding))
            .toDF("finding", "votes")
        )
        pattern_counts = {pattern.kind: {} for pattern in CANDIDATE_PATTERNS}
        for kind_name, vote_pattern, count in sorted(
            spans.groupBy(kind, "votes").count().collect()
        ):
            pattern_counts[kind_name][tuple(vote_pattern)] = count
        totals = typed_literal(
            {x: sum(pattern_counts[x].values()) for x in pattern_counts},
            "map<string, long>",
        )
        sample_hash = F.xxhash64("finding")
        examples = (
            spans.filter(F.pmod(sample_hash, totals[kind]) < max_examples)
            .filter(F.length("finding.value") <= max_example_length)
            .distinct()
            .orderBy(sample_hash)
            .limit(len(CANDIDATE_PATTERNS) * max_examples)
            .select(kind, "votes", text_features(finding).alias("features"))
            .toArrow()
        )
    kind_models = {
        x: _fit_kind_model(pattern_counts[x], examples.filter(pc.field("kind") == x))
        for x in pattern_counts
    }
    return SpanModel(kind_models, context_words)


def _accepted_spans(docs: DataFrame, model: SpanModel, text: str) -> Column:
    def is_accepted(finding: Column) -> Column:
        return finding["kind"].isin(*HIGH_CONFIDENCE_KINDS) | ~finding[
            "covered"
        ] & model.accepts(finding)

    def to_span(finding: Column) -> Column:
        return F.struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        )

    return F.transform(
        F.filter(_candidate_spans(docs, text, model.context_words), is_accepted),
        to_span,
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add an array column of the PII spans (``kind, start, end``) in each document's full text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    the order listed in :mod:`cellarsweep.llm.pii_spans`. Spans of ``HIGH_CONFIDENCE_KINDS`` are
    always included; the model adds candidates that those do not fully cover. Null and empty texts
    have no spans. All rows, including duplicates, and all columns are preserved, except that an
    existing ``output`` column is overwritten. Empty input produces empty output.
    """
    return docs.withColumn(output, _accepted_spans(docs, model, text))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substr(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_masked_segment(span: Column, index: Column) -> Column:
            # Ends are sorted independently of starts, so span i overlaps no earlier span if
            # i spans have ended by its start.
            prev_end = F.coalesce(F.get(inputs["ends"], index - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(F.array_max(inputs["ends"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    # UTF-32 allows constant-time indexing; with UTF-8, every slice would rescan the text.
    utf32_text = F.encode(text, "UTF-32")
    ends = F.sort_array(spans["end"])
    inputs = F.struct(utf32_text.alias("wide"), ends.alias("ends"))
    return F.when(F.size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def mask_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's mask. All other text, null texts, and all
    rows and columns are preserved.
    """
    return docs.withColumn(
        text,
        let(
            _accepted_spans(docs, model, text),
            lambda spans: _mask_spans(F.col(text), spans),
        ),
    )
