"""DataFrame-level transformations for tag arrays."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions import tags
from cellarsweep.functions.json_text import to_json_list
from cellarsweep.functions.text import tidy
from cellarsweep.operators.vocabulary import InlineVocabulary, Vocabulary


def split_top_level(df: DataFrame, column: str, output: str = "tags") -> DataFrame:
    """Split a comma-separated string into an array column, ignoring commas inside brackets."""
    return df.withColumn(output, tags.split_top_level(column))


def canonicalize_tags(
    df: DataFrame, column: str, vocabulary: InlineVocabulary
) -> DataFrame:
    """Normalize whitespace in each tag and map it to its label. Unknown tags are kept."""
    return df.withColumn(
        column, tags.map_tags_to_labels(F.transform(column, tidy), vocabulary.labels)
    )


def exclude_tags(df: DataFrame, column: str, stop_tags: Iterable[str]) -> DataFrame:
    """Remove stop tags from an array of whitespace-normalized tags, ignoring case."""
    normalized_stop_tags = InlineVocabulary.of([], stop_tags).stop_tags
    return df.withColumn(column, tags.remove_stop_tags(column, normalized_stop_tags))


def distinct_tags(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate a tag array case-insensitively, keeping the first position and spelling."""
    # Nearly all duplicates are exact matches, which are removed in linear time without a lambda.
    distinct_df = df.withColumn(column, F.array_distinct(column))
    deduped = F.when(
        tags.may_have_duplicates(column), tags.deduplicate_tags(column)
    ).otherwise(F.col(column))
    return distinct_df.withColumn(column, deduped)


def merge_tags(
    df: DataFrame,
    list_column: str,
    single_column: str,
    vocabulary: Vocabulary,
    key: str = "id",
    output: str = "tags",
    only_if: Column | bool = True,
) -> DataFrame:
    """Merge a comma-separated column and a single-tag column into one tag array.

    Tags are mapped to labels after splitting, because labels may contain commas. Stop tags and
    duplicates are then removed. The array may be empty but is never null. Rows that fail
    ``only_if`` get an empty array at almost no cost.
    """
    cleaned_columns = {
        name: F.when(F.isnotnull(column) & only_if, tidy(column)).otherwise("")
        for name, column in (("_listed", list_column), ("_single", single_column))
    }
    # Spark evaluates lambdas and their nested expressions in interpreted mode. Separate columns
    # keep the cleaning and splitting in the scan's whole-stage codegen.
    split_df = df.withColumns(cleaned_columns).withColumn(
        "_pieces", tags.split_shallow_tags(F.col("_listed"))
    )
    fallback_tags = tags.trim_tags(tags.split_on_top_level_commas(F.col("_listed")))
    parsed_tags = F.when(F.isnull("_pieces"), fallback_tags).otherwise(F.col("_pieces"))
    merged_df = split_df.withColumn(
        output, F.array_remove(F.concat(parsed_tags, F.array("_single")), "")
    )
    return distinct_tags(
        vocabulary.apply(merged_df.drop(*cleaned_columns, "_pieces"), output, key),
        output,
    )


def tags_to_json(df: DataFrame, column: str, output: str = "after") -> DataFrame:
    """Serialize a tag array to its stored JSON format. An empty array becomes null."""
    return df.withColumn(output, to_json_list(column))
