"""Mix sources to target weights using Pareto order sampling.

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remaining
0.3 is an unequal-probability sample (Rosén, "On Sampling with Probability Proportional to Size",
1997): each document gets an inclusion probability p proportional to its priority and a uniform
random u, and those with the smallest ``(u / (1 - u)) / (p / (1 - p))`` are selected. The sample
size is fixed in the same unit as the targets, words by default, so each source is within half a
document of its target.

The sample is computed from a few numeric columns per document and reduces to one cutoff per source.
The full rows, with their text, only need to be compared with that cutoff.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import (
    null_safe_key,
    restore_input_columns,
    word_count,
    nest_input_columns,
)
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.ordered import (
    CHUNK_COL,
    split_into_chunks,
    with_preceding_totals,
)
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    temporary_tables,
    write_and_read,
)

_GOLDEN_RATIO = (1 + 5**0.5) / 2

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name, with ``None`` for the null source. Unlisted sources get 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source") == null_safe_key(F.lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        chunks = split_into_chunks(sources, [], ["source"])
        ranked = with_preceding_totals(
            chunks, [], ["source"], earlier=(F.sum, F.lit(1))
        )
        cycle_index = (F.coalesce("earlier", F.lit(0)) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit(list(map(float, cycle)))[cycle_index].alias("weight"),
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Mixing parameters and input column names.

    The total budget is ``share`` times the corpus size, split across sources by ``weights``. Each
    target is capped at ``max_copies`` times the source's size, and any excess is redistributed to
    the other sources by weight.

    ``size`` names an integer column, such as a token count, and defaults to the word count of
    ``text``. ``priority`` names a column, such as a quality score, to which the probability of the
    sampled copy is proportional. By default that probability grows with the logarithm of the size.
    """

    weights: Weights
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"
    text: str = "text"
    size: str | None = None
    priority: str | None = None


def _with_sampling_columns(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = F.col(config.size).cast("long") if config.size else word_count(config.text)
    rows = nest_input_columns(
        docs,
        source=null_safe_key(F.col(config.source)),
        size=F.greatest(size, F.lit(0)),
    )
    priority = (
        F.col("row")[config.priority].cast("double")
        if config.priority
        else F.log1p("size")
    )
    is_valid_priority = (priority > 0) & (priority < float("inf"))
    random_bits = F.xxhash64(F.lit(config.seed), F.col("row")[config.key], "size")
    return rows.withColumns(
        {
            "priority": F.when(is_valid_priority, priority).otherwise(0.0),
            "origin": F.spark_partition_id(),
            "lot": (F.shiftrightunsigned(random_bits, 12) + 0.5) / float(1 << 52),
        }
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to ``sources``, which is broadcast only if it is known to be small."""
    return salted_join(
        rows, sources, ["source"], spread_by="origin", counted_in="documents"
    )


def _solve_water_filling(buckets: DataFrame) -> DataFrame:
    """For each ``group``, find the ``level`` where sum(min(cap, level * width)) equals ``budget``.

    Buckets saturate in order of cap / width. Treating the first k as saturated and the rest as
    uncapped gives a lower bound on the level that is exact for one k, so the level is the maximum
    of these bounds.
    """
    merged = (
        buckets.filter(F.col("width") > 0)
        .groupBy(
            "group", "budget", (-F.col("cap") / F.col("width")).alias("last_full_first")
        )
        .agg(F.sum("cap").alias("cap"), F.sum("width").alias("width"))
    )
    chunks = split_into_chunks(merged, ["group"], ["last_full_first"])
    running_totals = with_preceding_totals(
        chunks,
        ["group"],
        ["last_full_first"],
        open_cap=(F.sum, F.col("cap")),
        open_width=(F.sum, F.col("width")),
    ).fillna(0, ["open_cap", "open_width"])
    totals = chunks.groupBy("group").agg(F.sum("cap").alias("all_caps"))
    saturated_cap = F.col("all_caps") - F.col("open_cap") - F.col("cap")
    lower_bound = (F.col("budget") - saturated_cap) / (
        F.col("open_width") + F.col("width")
    )
    joined = salted_join(
        running_totals, totals, ["group"], spread_by=CHUNK_COL, like=chunks
    )
    return joined.groupBy("group").agg(F.max(lower_bound).alias("level"))


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, guaranteed copies and the ``remainder`` to sample."""
    aggregates = F.sum("size").alias("source_size"), F.count("*").alias("documents")
    source_sizes = doc_stats.groupBy("source").agg(*aggregates)
    sources = materialize(config.weights(source_sizes))
    cap = F.col("source_size") * float(config.max_copies)
    budget = sources.select(F.sum("source_size") * float(config.share)).scalar()
    buckets = sources.select(F.lit(0), budget, cap, "weight")
    buckets = buckets.toDF("group", "budget", "cap", "width")
    level = F.coalesce(
        _solve_water_filling(buckets).select(F.max("level")).scalar(), F.lit(0.0)
    )
    # Round first: floating-point error can put a target of exactly one copy just below 1.
    guaranteed_copies = F.zeroifnull(
        F.floor(F.round(F.try_divide("target", "source_size"), 14))
    )
    return materialize(
        sources.withColumn(
            "target", F.least(cap, level * F.greatest("weight", F.lit(0.0)))
        )
        .select(
            "source",
            "source_size",
            "documents",
            "target",
            guaranteed_copies.alias("certain"),
        )
        .withColumn(
            "remainder", F.col("target") - F.col("certain") * F.col("source_size")
        )
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    probability = F.least(F.col("level") * F.col("priority"), F.lit(1.0))
    uniform = F.col("lot")
    return F.when(
        probability > 0, uniform / (1 - uniform) * (1 - probability) / probability
    )


def _build_sampling_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, cutoff and ``level`` (the priority-to-probability factor)."""
    targets = _compute_source_targets(doc_stats, config)
    # One bucket per priority: cap is its size at probability 1, width its size per unit of level.
    buckets = (
        _join_sources(doc_stats, targets)
        .groupBy(
            F.col("source").alias("group"),
            F.col("remainder").alias("budget"),
            "priority",
        )
        .agg(F.sum("size").alias("cap"))
        .withColumn("width", F.col("cap") * F.col("priority"))
    )
    levels = _solve_water_filling(buckets).withColumnRenamed("group", "source")
    sources = materialize(targets.join(levels, "source", "left").fillna(0.0, "level"))

    ranks = (
        _join_sources(doc_stats, sources)
        .groupBy("source", "remainder", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("tied"))
        .filter(F.isnotnull("rank") & (F.col("size") > 0))
    )
    chunks = split_into_chunks(ranks, ["source"], ["rank"])
    running_totals = with_preceding_totals(
        chunks, ["source"], ["rank"], before=(F.sum, F.col("size"))
    )
    shortfall = F.col("remainder") - F.zeroifnull("before")
    tie_count = F.col("tied")
    # Of the documents tied at the last rank (usually one), take the fraction closest to the target.
    cutoff = F.struct(
        "rank",
        (F.round(shortfall / F.col("size") * tie_count) / tie_count).alias("share"),
    )
    cutoffs = (
        running_totals.filter(shortfall > 0)
        .groupBy("source")
        .agg(F.max(cutoff).alias("cutoff"))
    )
    return sources.join(cutoffs, "source", "left")


def _with_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    if config.share < 0 or config.max_copies < 1:
        raise ValueError(
            "a mix needs a share of 0 or more, and room for at least one copy"
        )
    rows = _with_sampling_columns(docs, config)
    folder = ScratchFolder(docs.sparkSession, "mix")
    with temporary_tables():
        plan = write_and_read(
            _build_sampling_plan(materialize(rows.drop("row")), config), folder
        )
    # Duplicate rows tie on rank. A golden-ratio sequence selects an evenly spread fraction of them.
    tiebreaker = F.monotonically_increasing_id() % 1_000_003 * _GOLDEN_RATIO % 1
    sort_key = F.struct(_pareto_rank().alias("rank"), F.col("turn").alias("share"))
    sampled_copies = F.when(
        sort_key["rank"].isNotNull() & (sort_key < F.col("cutoff")), 1
    ).otherwise(0)
    rows_with_plan = _join_sources(rows.withColumn("turn", tiebreaker), plan)
    return rows_with_plan.withColumn(
        "copies", (F.col("certain") + sampled_copies).cast("int")
    )


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    The result is deterministic for a given input and seed, regardless of row order or partitioning.
    Only rows with the same key (including null) and size tie, and ties are broken by row position.
    A null text or size counts as 0, null is treated as its own source, and a source of size 0 gets
    no copies. A row whose priority is not a positive number gets only its guaranteed copies. All
    rows and columns are preserved, except that existing columns with those four names are
    overwritten. Empty input returns an empty result.
    """
    return restore_input_columns(
        _with_copies(docs, config), "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row, unchanged, the number of times assigned by :func:`allocate_copies`."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return restore_input_columns(
        _with_copies(docs, config).select("row", exploded_copies)
    )
