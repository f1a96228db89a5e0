"""Suggest food tags from a product's names.

The model is a table of votes: weights that measure how much a name term raises a tag's frequency
above its catalog-wide prior. A product's score for a tag is the sum of its terms' votes. Training
and scoring use only aggregations and joins, so neither terms nor tags need to fit on one machine.

Common terms have small votes for many tags. Scoring therefore sums the top votes first, and reads
more for a product only while the remaining votes could still change its suggestions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.functions.columns import typed_literal, array_or_empty
from cellarsweep.functions.text import normalize_or_null, loose, terms
from cellarsweep.operators.joins import bloom_prefilter, salted_join
from cellarsweep.operators.reshape import repartition_for_fan_out, union_all, unnest
from cellarsweep.workspace import materialize, materialize_with_metric, stored_step

# Pseudo-count added to each term's frequency to shrink the votes of rare terms toward zero.
SMOOTHING_COUNT = 5
# Number of votes read per term on the first pass, and its growth factor for each later pass.
INITIAL_DEPTH = 16
DEPTH_GROWTH_FACTOR = 4
# Vote sums are rounded to this precision so floating-point summation order cannot break ties.
VOTE_UNIT = 1e-9


@dataclass(frozen=True)
class TagModel:
    """Tag model stored as ``votes`` (``term, tag, vote``) and ``tags`` (``tag, tagged_rows``)."""

    votes: DataFrame
    tags: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "TagModel":
        """Fit the model on a DataFrame with ``terms`` and ``tag`` columns."""
        tag_counts_df, total_rows = materialize_with_metric(
            training_df.groupBy("tag").agg(F.count("*").alias("tagged_rows")),
            F.sum("tagged_rows"),
        )
        terms_df = unnest(training_df, "terms", "term", "tag")
        cooccurrence_df = materialize(terms_df.groupBy("term", "tag").count())
        term_counts_df = cooccurrence_df.groupBy("term").agg(
            F.sum("count").alias("sightings")
        )
        pairs_df = salted_join(
            cooccurrence_df, term_counts_df, ["term"], spread_by="tag"
        )
        expected_count = F.col("sightings") * (F.col("tagged_rows") / (total_rows or 1))
        smoothed_count = F.col("sightings") + SMOOTHING_COUNT
        # A common term can co-occur with a rare tag by chance, so discount up to one co-occurrence.
        residual = F.col("count") - expected_count - F.col("sightings") / smoothed_count
        votes = (
            salted_join(pairs_df, tag_counts_df, ["tag"], spread_by="term")
            .filter(residual > 0)
            .select("term", "tag", (residual / smoothed_count).alias("vote"))
        )
        return cls(materialize(votes), tag_counts_df)

    def suggest(self, rows: DataFrame, count: int) -> DataFrame:
        """Add the top ``count`` tags as ``suggestions``, padded with the most frequent tags."""
        fallback_tags = [
            row.tag
            for row in self.tags.orderBy(F.desc("tagged_rows"), "tag").take(count)
        ]
        ranked_df = _rank_tags(rows, self.votes, count)
        candidates = F.array_union(
            array_or_empty("ranked"), typed_literal(fallback_tags, "array<string>")
        )
        joined_df = rows.join(ranked_df, "id", "left")
        return joined_df.withColumn("suggestions", F.slice(candidates, 1, count)).drop(
            "ranked"
        )


@stored_step
def _rank_tags(rows: DataFrame, votes: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` tags by total vote as ``ranked``, for each ``id`` that has votes."""
    depth = max(INITIAL_DEPTH, count + 1)
    converged_dfs = []
    while True:
        scored_df = _aggregate_top_votes(rows, votes, count, depth)
        converged_dfs.append(scored_df.filter("is_settled").select("id", "ranked"))
        pending_df = scored_df.filter(~F.col("is_settled"))
        if pending_df.isEmpty():
            return union_all(converged_dfs)
        rows = materialize(
            bloom_prefilter(rows, pending_df, ["id"]).join(
                pending_df, "id", "left_semi"
            )
        )
        depth *= DEPTH_GROWTH_FACTOR


def _top_votes_per_term(votes: DataFrame, depth: int) -> DataFrame:
    """Collect each term's top ``depth`` votes, plus the next one, if any, with a null tag."""
    row_number = F.row_number().over(
        Window.partitionBy("term").orderBy(F.desc("vote"), "tag")
    )
    tag = F.when(F.col("place") <= depth, F.col("tag")).alias("tag")
    return (
        votes.withColumn("place", row_number)
        .filter(F.col("place") <= depth + 1)
        .groupBy("term")
        .agg(F.collect_list(F.struct(tag, "vote")).alias("votes"))
    )


@stored_step
def _aggregate_top_votes(
    rows: DataFrame, votes: DataFrame, count: int, depth: int
) -> DataFrame:
    """Rank each id's tags using the top ``depth`` votes per term, and flag converged rankings.

    The null-tag votes sum to an upper bound on the score any tag can still gain. ``is_settled`` is
    true if each tag in ``ranked`` leads the next by more than that bound.
    """
    terms_df = unnest(rows, "terms", "term", "id")
    top_votes_df = materialize(
        _top_votes_per_term(bloom_prefilter(votes, terms_df, ["term"]), depth)
    )
    product_votes_df = salted_join(
        terms_df, top_votes_df, ["term"], spread_by="id"
    ).select("id", "votes")
    has_tag = F.isnotnull("tag")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(has_tag, "rank", "tag")
    )
    scored_df = (
        repartition_for_fan_out(product_votes_df, "id")
        .select("id", F.inline("votes"))
        .groupBy("id", "tag")
        .agg((-F.floor(F.sum("vote") / VOTE_UNIT + 0.5)).alias("rank"))
        .withColumn("place", row_number)
        .filter(F.col("place") <= count + 2)
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(has_tag, F.struct("rank", "tag")))
            ).alias("best"),
            F.max(F.when(~has_tag, -F.col("rank"))).alias("unread"),
        )
    )
    ranks = F.col("best.rank")

    def has_safe_margin(rank: Column, index: Column) -> Column:
        # Rounding these three sums and the final scores can reduce the margin by up to three units.
        return F.get(ranks, index + 1) - rank > F.col("unread") + 3

    is_converged = F.isnull("unread") | F.array_min(
        F.transform(F.slice(ranks, 1, count), has_safe_margin)
    )
    top_tags = F.slice("best.tag", 1, count)
    return scored_df.select(
        "id", top_tags.alias("ranked"), is_converged.alias("is_settled")
    )


def predict_missing_tags(
    catalog_df: DataFrame, held_out: Column, count: int = 3
) -> DataFrame:
    """Train on tagged rows that are not ``held_out``, and predict ``ws_paring`` for the rest."""
    text_df = catalog_df.withColumn("text", loose(F.concat_ws(" ", "name", "ws_name")))
    features_df = materialize(
        text_df.select(
            "id",
            terms("text").alias("terms"),
            normalize_or_null("ws_paring").alias("tag"),
            held_out.alias("held_out"),
        )
    )
    is_training = F.isnotnull("tag") & ~F.col("held_out")
    predictions_df = TagModel.fit(features_df.filter(is_training)).suggest(
        features_df.filter(~is_training), count
    )
    return predictions_df.select("id", F.col("tag").alias("actual_tag"), "suggestions")
