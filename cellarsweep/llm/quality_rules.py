"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Calibration uses Learn then Test (Angelopoulos et al., 2021). Each rule has a grid of cutoffs from
loose to strict, whose steps are called rungs. A candidate applies the same step to all rules, or to
all but one, so that a rule unsuited to a language does not constrain the others. For each stratum
and candidate, an exact binomial test on the labelled good documents checks whether the false
rejection rate could exceed the limit. Rejections increase monotonically along a grid, so its steps
use fixed-sequence testing with no extra correction; a Bonferroni correction covers the grids and
strata. The passing candidate with the fewest misclassified labels is selected.

This module uses only DataFrame operations. No Python runs on executors and nothing is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import null_safe_key, text_or_empty
from cellarsweep.llm.text_measures import compute_text_measures
from cellarsweep.operators.joins import salted_join
from cellarsweep.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """Reject a text when the ratio of its measures ``count`` and ``per`` exceeds a cutoff."""

    name: str
    count: str
    per: str
    loosest: float
    strictest: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 2.0, 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 30.0, 10.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.3, 0.15),
    Rule("stutters", "n_stutters", "n_words", 0.6, 0.15),
)


@dataclass(frozen=True)
class CalibrationPolicy:
    """Settings for cutoff calibration.

    With probability ``confidence``, the cutoffs reject at most ``max_false_rejection`` of the good
    documents in any stratum, provided that the labelled documents are a random sample.

    Texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of their
    words in repeated windows, fail the base checks and are excluded from this guarantee.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES
    rungs: int = 16
    min_words: int = 20
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, the confidence between 0.5 and 1"
            )
        if self.rungs < 2 or not all(
            0 < rule.strictest <= rule.loosest for rule in self.rules
        ):
            raise ValueError(
                "a ladder needs two rungs, and positive cutoffs that do not rise"
            )

    def fails_outright(self) -> Column:
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def cutoffs(self, step: Column, disabled_rule: Column) -> Column:
        """Return a struct of the cutoffs at grid ``step``, with null for ``disabled_rule``."""

        def compute_cutoff(rule: Rule) -> Column:
            value = rule.loosest * F.pow(
                rule.strictest / rule.loosest, step / (self.rungs - 1)
            )
            return F.when(disabled_rule != rule.name, value).alias(rule.name)

        return F.struct(*map(compute_cutoff, self.rules))

    def broken_rule(self, cutoffs: Column) -> Column:
        """Return the name of the first rule that a row violates, or null if all rules pass."""
        return F.coalesce(
            *(
                F.when(
                    F.try_divide(rule.count, rule.per) > cutoffs[rule.name], rule.name
                )
                for rule in self.rules
            )
        )


def binomial_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact binomial probability of at most ``failures`` in ``trials`` at ``rate``.

    At or above the mean, the probability is at least 0.5 and never significant, so 1 is returned.
    """

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.log(
            (trials - count + 1) / count * (rate / (1 - rate))
        )
        return F.struct(
            log_term.alias("log_term"), (acc["sum"] + F.exp(log_term)).alias("sum")
        )

    log_p_zero = trials * F.log1p(F.lit(-rate))
    initial = F.struct(log_p_zero.alias("log_term"), F.exp(log_p_zero).alias("sum"))
    return (
        F.when(failures >= trials * rate, 1.0)
        .when(failures == 0, initial["sum"])
        .otherwise(
            F.aggregate(F.sequence(F.lit(1), failures), initial, add_term)["sum"]
        )
    )


def calibrate_cutoffs(
    holdout: DataFrame, policy: CalibrationPolicy = CalibrationPolicy()
) -> DataFrame:
    """Return the best ``cutoffs`` and their test statistics for each ``stratum``.

    ``holdout`` has one row per labelled document: ``stratum``, ``is_good`` and the text measures.
    Strata in which no candidate passes the test are omitted.
    """
    disabled_rules = ["", *(rule.name for rule in policy.rules)]
    cutoffs = policy.cutoffs(F.col("rung"), F.col("waived"))
    is_good = F.col("is_good")
    is_rejected = policy.broken_rule(cutoffs).isNotNull()
    candidates = (
        holdout.withColumn("waived", F.explode(F.lit(disabled_rules)))
        .withColumn("rung", F.explode(F.lit(list(range(policy.rungs)))))
        .groupBy("stratum", "waived", "rung")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    p_value = binomial_p_value(
        F.col("good_rejected"), F.col("n_good"), policy.max_false_rejection
    )
    bonferroni_factor = holdout.select(F.count_distinct("stratum")).scalar() * len(
        disabled_rules
    )
    passing_candidates = candidates.withColumn("p_value", p_value).filter(
        F.col("p_value") * bonferroni_factor <= 1 - policy.confidence
    )
    result = F.struct(
        cutoffs.alias("cutoffs"), "n_good", "good_rejected", "bad_kept", "p_value"
    )
    sort_key = F.struct(F.col("good_rejected") + F.col("bad_kept"), "rung", "waived")
    best = passing_candidates.groupBy("stratum").agg(
        F.min_by(result, sort_key).alias("best")
    )
    return best.select("stratum", "best.*")


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    policy: CalibrationPolicy = CalibrationPolicy(),
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
) -> DataFrame:
    """Calibrate cutoffs on the labelled documents and apply them to all documents.

    Measures are computed once, on the full text. Returns one row per row of ``docs``, with ``key``,
    the text measures, ``base_failed``, ``broken_rule`` (null if none) and ``kept``. A measure equal
    to its cutoff passes.

    A null text is treated as empty and fails the base checks. Null is a separate stratum. A stratum
    with too few good labels to calibrate any cutoff applies only the base checks. A document is
    good if any of its labels is above 0; null labels and labels with null keys are ignored. Rows
    with duplicate keys are each evaluated, but are deduplicated for calibration. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(key).cast("long"), null_safe_key(F.col(stratum)), text_or_empty(text)
    )
    measures = materialize(
        texts.toDF("key", "stratum", "text")
        .select("key", "stratum", compute_text_measures(F.col("text")))
        .withColumn("base_failed", policy.fails_outright())
    )
    binary_labels = (
        labels.select(F.col(key).cast("long"), F.col(label).cast("double") > 0)
        .toDF("key", "is_good")
        .dropna()
        .groupBy("key")
        .agg(F.max("is_good").alias("is_good"))
    )
    holdout = materialize(
        measures.filter(~F.col("base_failed"))
        .groupBy("key")
        .agg(F.min(F.struct(*measures.columns[1:])).alias("first"))
        .join(binary_labels, "key")
        .select("first.*", "is_good")
    )
    stratum_cutoffs = materialize(
        calibrate_cutoffs(holdout, policy).select("stratum", "cutoffs")
    )
    return (
        salted_join(measures, stratum_cutoffs, ["stratum"], "left", spread_by="key")
        .withColumn("broken_rule", policy.broken_rule(F.col("cutoffs")))
        .withColumn("kept", ~F.col("base_failed") & F.isnull("broken_rule"))
        .drop("stratum", "cutoffs")
        .withColumnRenamed("key", key)
    )
