"""Suggest vocabulary entries from tag co-occurrence on products tagged by both sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.tags import listed_tags, distinct_lowercase_tags
from cellarsweep.functions.text import fold, is_blank
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import unnest
from cellarsweep.operators.vocabulary import active_entries
from cellarsweep.workspace import materialize_with_metric


def learn_tag_mapping(catalog_df: DataFrame, min_wines: int = 30) -> DataFrame:
    """Map each "vv" ``tag`` on at least ``min_wines`` labelled products to a "ws" ``label``.

    Selects the label whose co-occurrence with the tag is most significantly above chance, so a
    label is not chosen just for being common. ``confidence`` is the fraction of the tag's products
    that have the label, excluding those expected to have it by chance.
    """
    labelled_df = catalog_df.filter(~is_blank("ws_paring")).withColumn(
        "label", fold("ws_paring")
    )
    cooccurrence_df, total_count = materialize_with_metric(
        unnest(
            labelled_df,
            distinct_lowercase_tags(listed_tags("vv_parings")),
            "tag",
            "label",
        )
        .groupBy("tag", "label")
        .count(),
        F.sum("count"),
    )
    tag_counts_df = cooccurrence_df.groupBy("tag").agg(F.sum("count").alias("wines"))
    label_priors_df = cooccurrence_df.groupBy("label").agg(
        (F.sum("count") / (total_count or 1)).alias("share")
    )
    frequent_tags_df = tag_counts_df.filter(F.col("wines") >= min_wines)
    pairs_df = salted_join(
        cooccurrence_df, frequent_tags_df, ["tag"], spread_by="label"
    )

    expected_count = F.col("wines") * F.col("share")
    residual = F.col("count") - expected_count
    confidence = F.coalesce(
        F.try_divide(residual, F.col("wines") - expected_count), F.lit(0.0)
    )
    candidate = F.struct(
        (residual / F.sqrt(expected_count + 1)).alias("significance"),
        "label",
        F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)).alias("confidence"),
    )
    return (
        salted_join(pairs_df, label_priors_df, ["label"], spread_by="tag")
        .groupBy("tag", "wines")
        .agg(F.max(candidate).alias("best"))
        .select("tag", "wines", "best.label", "best.confidence")
    )


def add_known_labels(mapping_df: DataFrame, synonyms_df: DataFrame) -> DataFrame:
    """Add ``known_label`` from the curated vocabulary, to help validate or extend it."""
    known_labels_df = active_entries(synonyms_df).select(
        F.col("synonym").alias("tag"), F.lower("label").alias("known_label")
    )
    joined_df = mapping_df.join(known_labels_df, "tag", "left")
    return joined_df.select("tag", "wines", "known_label", "label", "confidence")
