"""Jobs that populate the ``pairing`` tag list and build the corresponding tag table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.json_text import to_json_list
from cellarsweep.functions.tags import (
    listed_tags,
    lowercase_tags,
    single_tag_array,
    deduplicate_tags,
)
from cellarsweep.operators.reshape import unnest_with_position
from cellarsweep.operators.revision import Revision
from cellarsweep.operators.selection import filter_pending, first_matches, in_id_range
from cellarsweep.operators.tags import tags_to_json
from cellarsweep.operators.vocabulary import Vocabulary
from cellarsweep.plans import wine
from cellarsweep.workspace import materialize


def backfill_tags(
    catalog: DataFrame,
    vocabulary: Vocabulary = wine.FIXED_VOCABULARY,
    start_id: int | None = 0,
    end_id: int | None = None,
) -> Revision:
    """Fill null tag lists by merging both sources. Rows with no tags stay null."""
    needs_backfill = F.isnull("pairing") & in_id_range("id", start_id, end_id)
    return Revision.of(
        "backfill_tags",
        wine.with_tags(catalog, vocabulary, output="_tags", only_if=needs_backfill),
        "pairing",
        to_json_list("_tags"),
        columns=catalog.columns,
        start_id=start_id,
        end_id=end_id,
        scan_if=F.isnull("pairing"),
    )


def rebuild_tags(
    catalog: DataFrame,
    vocabulary: Vocabulary,
    start_id: int | None = 0,
    end_id: int | None = None,
) -> Revision:
    """Recompute every tag list, e.g. after a vocabulary change. The revision includes ``_tags``."""
    return Revision.of(
        "rebuild_tags",
        wine.with_tags(catalog, vocabulary, output="_tags"),
        "pairing",
        to_json_list("_tags"),
        columns=catalog.columns,
        carried=["_tags"],
        start_id=start_id,
        end_id=end_id,
    )


def sample_tag_merges(
    catalog: DataFrame, limit: int = 3, vocabulary: Vocabulary = wine.FIXED_VOCABULARY
) -> DataFrame:
    """Preview a backfill's first rows: both inputs, the merged ``tags`` and the JSON ``after``."""
    pending_df = filter_pending(wine.products(catalog), "pairing").select(
        "id", *wine.TAG_COLUMNS
    )
    # Materialize so the merge is not pushed below the limit, turning the top-k into a full sort.
    sample_df = materialize(first_matches(pending_df, "id", limit))
    return tags_to_json(wine.with_tags(sample_df, vocabulary), "tags")


def tags_by_source(catalog: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``id`` and the labels from each source, as the arrays ``vv`` and ``ws``."""
    sources_df = wine.products(catalog).select(
        "id",
        listed_tags("vv_parings").alias("vv"),
        single_tag_array("ws_paring").alias("ws"),
    )
    return vocabulary.apply(vocabulary.apply(sources_df, "vv", "id"), "ws", "id")


def tag_table(catalog: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one ``id, pos, tag, origin`` row per product and merged tag."""
    merged_df = tags_by_source(catalog, vocabulary).select(
        "id",
        deduplicate_tags(F.concat("vv", "ws")).alias("tags"),
        F.size(F.array_distinct(lowercase_tags("vv"))).alias("vv_count"),
        F.lower(F.get("ws", 0)).alias("ws_tag"),
    )
    origin = (
        F.when(F.col("pos") > F.col("vv_count"), "ws")
        .when(F.lower("tag") == F.col("ws_tag"), "both")
        .otherwise("vv")
    )
    exploded_df = unnest_with_position(
        merged_df, "tags", "tag", "id", "vv_count", "ws_tag"
    )
    return exploded_df.select("id", "pos", "tag", origin.alias("origin"))
