"""Reports that help editors maintain the tag vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.tags import (
    is_stop_tag,
    lookup_label,
    distinct_lowercase_tags,
)
from cellarsweep.functions.text import is_blank
from cellarsweep.operators.chains import find_chain_ends
from cellarsweep.operators.edit_distance import within_edit_distance
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import unnest
from cellarsweep.operators.vocabulary import (
    InlineVocabulary,
    TableVocabulary,
    Vocabulary,
    active_entries,
)
from cellarsweep.plans import wine
from cellarsweep.workspace import materialize


def count_tag_spellings(
    catalog: DataFrame, vocabulary: InlineVocabulary = wine.FIXED_VOCABULARY
) -> DataFrame:
    """Count the ``uses`` of each tag spelling, with its mapped label and stop tag flag."""
    spelling_counts_df = (
        unnest(catalog, wine.source_tags(), "tag").groupBy("tag").count()
    )
    label = lookup_label("tag", vocabulary.labels)
    return spelling_counts_df.select(
        "tag",
        label.alias("label"),
        is_stop_tag(label, vocabulary.stop_tags).alias("excluded"),
        F.col("count").alias("uses"),
    )


def count_wines_per_tag(catalog: DataFrame) -> DataFrame:
    """Count the ``wines`` that have each lowercased source ``tag``."""
    exploded_df = unnest(catalog, distinct_lowercase_tags(wine.source_tags()), "tag")
    return exploded_df.groupBy("tag").agg(F.count("*").alias("wines"))


def unmapped_tags(
    catalog: DataFrame, vocabulary: TableVocabulary, max_edits: int = 2
) -> DataFrame:
    """Return out-of-vocabulary tags, each with the nearest synonym within ``max_edits``, if any."""
    unmapped_df = materialize(
        count_wines_per_tag(catalog).join(vocabulary.known_tags(), "tag", "left_anti")
    )
    synonyms_df = active_entries(vocabulary.synonyms).select("entry_id", "synonym")
    suggestions_df = (
        within_edit_distance(
            unmapped_df.select("tag"), "tag", synonyms_df, "synonym", max_edits
        )
        .groupBy("tag")
        .agg(
            F.min_by("synonym", F.struct("distance", "entry_id")).alias("suggestion"),
            F.min("distance").alias("distance"),
        )
    )
    return unmapped_df.join(suggestions_df, "tag", "left")


def audit_vocabulary(catalog: DataFrame, vocabulary: TableVocabulary) -> DataFrame:
    """Classify each entry as blank, shadowed, stopped, chained or ok, and count affected wines."""
    active_df = active_entries(vocabulary.synonyms).withColumn(
        "label", F.lower("label")
    )
    remapped_df = active_df.filter(F.col("synonym") != F.col("label"))
    audit_df = (
        active_df.join(
            count_wines_per_tag(catalog).withColumnRenamed("tag", "synonym"),
            "synonym",
            "left",
        )
        .join(
            vocabulary.stop_tags().toDF("stop"), F.col("label") == F.col("stop"), "left"
        )
        .join(
            remapped_df.select("synonym").toDF("onward"),
            F.col("label") == F.col("onward"),
            "left",
        )
        .select("entry_id", "wines", "stop", "onward", F.lit(True).alias("active"))
    )
    status = (
        F.when(is_blank("synonym") | is_blank("label"), "blank")
        .when(F.isnull("active"), "shadowed")
        .when(F.isnotnull("stop"), "stopped")
        .when(F.isnotnull("onward"), "chained")
        .otherwise("ok")
    )
    return vocabulary.synonyms.join(audit_df, "entry_id", "left").select(
        "entry_id", status.alias("status"), F.zeroifnull("wines").alias("wines")
    )


def vocabulary_change_impact(
    catalog: DataFrame, new: Vocabulary, old: Vocabulary = wine.FIXED_VOCABULARY
) -> DataFrame:
    """Count the products that would keep, gain or lose each tag if ``new`` replaced ``old``."""
    tag_lists_df = wine.products(catalog).select("id", wine.source_tags().alias("old"))
    tag_lists_df = new.apply(
        old.apply(tag_lists_df.withColumn("new", F.col("old")), "old", "id"),
        "new",
        "id",
    )
    tag_sets_df = tag_lists_df.select(
        distinct_lowercase_tags("old").alias("old"),
        distinct_lowercase_tags("new").alias("new"),
    )
    in_old, in_new = (
        F.array_contains(column, F.col("tag")) for column in ("old", "new")
    )
    return (
        unnest(tag_sets_df, F.array_union("old", "new"), "tag", "old", "new")
        .groupBy("tag")
        .agg(
            F.count_if(in_old & in_new).alias("kept"),
            F.count_if(~in_old).alias("gained"),
            F.count_if(~in_new).alias("lost"),
        )
    )


def resolve_synonym_chains(catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Resolve product tags that need multiple lookups because their label is also a synonym."""
    edges_df = active_entries(synonyms).select(
        F.col("synonym").alias("node"), F.lower("label").alias("next")
    )
    multi_hop_df = (
        find_chain_ends(edges_df.filter(F.col("node") != F.col("next")))
        .filter(F.isnull("hops") | (F.col("hops") > 1))
        .toDF("tag", "final_tag", "hops")
    )
    exploded_df = unnest(
        catalog, distinct_lowercase_tags(wine.source_tags()), "tag", "id"
    )
    return salted_join(exploded_df, multi_hop_df, ["tag"], spread_by="id").select(
        "id",
        "tag",
        "final_tag",
        F.col("hops").cast("int"),
        F.isnull("hops").alias("cyclic"),
    )
