"""Group rare spelling variants under more frequent words at edit distance 1.

Two words differ by one inserted, deleted or replaced code point if and only if they share the
prefix and suffix around some *gap*, where a gap either skips one code point or lies between two.
The prefix is a node in the trie of the words, and the suffix is a node in the trie of the reversed
words, so a gap key is a pair of integers (Belazzougui, "Faster and Space-Optimal Edit Distance 1
Dictionary", 2009). Keys are not hashed, so matches need no verification.

A gap key matches at most one word per letter of the alphabet, plus one. These words are all
neighbors, so each key stores counts and the most frequent word instead of enumerating word pairs.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.trie_nodes import with_trie_paths
from cellarsweep.operators.chains import find_chain_ends
from cellarsweep.operators.reshape import unnest
from cellarsweep.workspace import (
    ScratchFolder,
    materialize,
    short_lived_shuffles,
    temporary_tables,
    write_and_read,
)

LATIN_LETTERS = r"[A-Za-z\xC0-\xFF]"


def extract_words(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    letter_pattern: str = LATIN_LETTERS,
) -> DataFrame:
    """Return a ``key, word`` row for each maximal run of letters, with A-Z lowercased.

    Null texts produce no rows. Duplicate rows are each processed, and other columns are ignored.
    """
    word = F.col("word")
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(word.rlike("[A-Z]"), translated).otherwise(word)
    matches = F.regexp_extract_all(
        text_or_empty("text"), F.lit(f"{letter_pattern}+"), 0
    )
    words_df = unnest(
        docs.select(key, text).toDF("key", "text"), matches, "word", "key"
    )
    return words_df.select(F.col("key").alias(key), lowercased.alias("word"))


def _with_prefix_and_suffix_nodes(vocabulary_df: DataFrame) -> DataFrame:
    """Add each word's ``rank`` and its prefix and suffix trie nodes, indexed by length."""
    prefix_df = with_trie_paths(vocabulary_df, "word", "beginnings")
    reversed_df = vocabulary_df.select(F.reverse("word").alias("reversal"))
    suffix_df = with_trie_paths(reversed_df, "reversal", "endings")
    return prefix_df.join(
        suffix_df.select(F.reverse("reversal").alias("word"), "endings"), "word"
    )


def _explode_gap_keys(words_df: DataFrame) -> DataFrame:
    """Return a row per gap that another word may share, keyed by nodes ``before`` and ``after``.

    Deleting any letter in a run of equal letters gives the same word, so ``shortens`` is set only
    for the first.
    """
    letters = F.col("letters")
    position = F.col("place")
    skips = F.col("skips")
    suffix_node = F.get("endings", F.size(letters) - position - skips.cast("int"))
    is_repeat = F.get(letters, position).eqNullSafe(F.get(letters, position - 1))
    return (
        words_df.withColumn("letters", F.regexp_extract_all("word", F.lit("(?s)."), 0))
        .select("*", F.posexplode("beginnings").alias("place", "before"))
        .select("*", F.explode(F.lit([False, True])).alias("skips"))
        .withColumns({"after": suffix_node, "shortens": skips & ~is_repeat})
        .select("rank", "n", "before", "after", "skips", "shortens")
        .filter(F.isnotnull("after"))
    )


def _aggregate_neighbors(words_df: DataFrame) -> DataFrame:
    """Return the neighbor count ``n_near`` and the most frequent word ``best`` for each ``rank``.

    ``best`` is a ``(-n, rank)`` struct, chosen from the word itself and its neighbors.
    """
    gaps_df = _explode_gap_keys(words_df).repartition("before", "after")
    gap_stats_df = (
        gaps_df.groupBy("before", "after")
        .agg(
            F.count_if("skips").alias("skipping"),
            F.count_if("shortens").alias("longer"),
            F.count_if(~F.col("skips")).alias("shorter"),
            F.min(F.struct((-F.col("n")).alias("minus_n"), "rank")).alias("best"),
        )
        .filter(F.col("skipping") + F.col("shorter") > 1)
    )
    replaced_or_deleted = (
        F.col("skipping") - 1 + F.col("shortens").cast("int") * F.col("shorter")
    )
    neighbor_count = F.when(F.col("skips"), replaced_or_deleted).otherwise(
        F.col("longer")
    )
    return (
        gaps_df.join(gap_stats_df, ["before", "after"])
        .groupBy("rank")
        .agg(F.sum(neighbor_count).alias("n_near"), F.min("best").alias("best"))
    )


def _with_canonical_forms(words_df: DataFrame, dominance: float) -> DataFrame:
    """Add each word's canonical ``form``, its count ``form_n``, and the neighbor count ``n_near``.

    The most frequent word in its own neighborhood cannot dominate itself, so its form is null.
    """
    is_dominated = -F.col("best.minus_n") >= dominance * F.col("n")
    keyed_df = words_df.join(_aggregate_neighbors(words_df), "rank", "left").select(
        "word",
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        # Give words without a form distinct join keys that match nothing, to avoid skew.
        F.when(is_dominated, F.col("best.rank"))
        .otherwise(-1 - F.col("rank"))
        .alias("rank"),
    )
    forms_df = words_df.select(
        "rank", F.col("word").alias("form"), F.col("n").alias("form_n")
    )
    return keyed_df.join(forms_df, "rank", "left").drop("rank")


def group_spellings(
    occurrences_df: DataFrame,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for words meeting the length and count minima.

    ``occurrences_df`` has one row per word occurrence, as returned by :func:`extract_words`, and
    ``n`` counts those rows. ``n_near`` is the number of other qualifying words at edit distance 1
    (one inserted, deleted or replaced code point). The most frequent of them, with ties broken by
    code point order, is the word's ``form`` if its count ``form_n`` is at least ``dominance`` times
    ``n``; otherwise both are null. ``root`` is the last word in the chain of forms, or the word
    itself if it has no form.

    Null and empty words are dropped, and there is no maximum word length. Duplicate rows are all
    counted. Other columns are ignored, and empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or they could form a circle"
        )
    spark = occurrences_df.sparkSession
    output_folder = ScratchFolder(occurrences_df.sparkSession, "spellings")
    with temporary_tables(), short_lived_shuffles(spark):
        vocabulary_df = materialize(
            occurrences_df.select(F.col(word).cast("string").alias("word"))
            .fillna("")
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            # A single predicate stops the length check being pushed down and run per occurrence.
            .filter(
                F.least(F.col("n") - min_count, F.length("word") - max(min_length, 1))
                >= 0
            )
        )
        words_df = materialize(
            _with_canonical_forms(
                materialize(_with_prefix_and_suffix_nodes(vocabulary_df)), dominance
            )
        )
        edges_df = (
            words_df.filter(F.isnotnull("form"))
            .select("word", "form")
            .toDF("node", "next")
        )
        roots_df = find_chain_ends(edges_df).select(F.col("node").alias("word"), "end")
        result_df = words_df.join(roots_df, "word", "left").select(
            "word",
            "form",
            F.coalesce("end", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
        return write_and_read(result_df, output_folder)
