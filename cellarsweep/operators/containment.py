"""Set containment join: match each query to the documents that contain all of its words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.joins import bloom_prefilter, salted_join
from cellarsweep.workspace import materialize, stored_step

# A word is hot if it is the rarest word of more than this many queries. Those queries add a second
# word to their join key.
QUERIES_PER_WORD = 8
# Maximum number of hot word hashes to broadcast. Any others keep a single-word join key.
MAX_CROWDED_WORDS = 100_000


def containment_join(queries: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Join each distinct ``query`` to the documents whose ``words`` include all of its words.

    Both columns are arrays of distinct words. Each query is indexed by its rarest word, or by its
    two rarest if that word is hot. A document is compared only with the queries indexed by its own
    words, so common words add no work unless they determine a match.

    A Bloom filter drops most join keys that have no query before the shuffle. Bloom signatures of
    both sides then prune nearly all non-matching pairs, so few false positives reach the exact
    word-by-word check.

    ``key`` identifies a document. ``documents`` is read multiple times.
    """
    rarest_words = _rarest_words(queries, documents)
    hot_words = F.broadcast(_hot_words(rarest_words))
    join_condition = F.xxhash64("word") == F.col("crowded")
    is_hot = F.isnotnull("crowded")

    # xxhash64 skips nulls, so a null second word gives the same join key as the first word alone.
    query_index = rarest_words.join(hot_words, join_condition, "left").select(
        "query",
        _bloom_signature("query").alias("wanted"),
        F.xxhash64("word", F.when(is_hot, F.col("second"))).alias("heading"),
    )
    probes = (
        documents.withColumn("held", _bloom_signature("words"))
        .withColumn("word", F.explode("words"))
        .join(hot_words, join_condition, "left")
        .withColumn("second", F.explode_outer(F.when(is_hot, F.col("words"))))
        .select(
            key, "held", F.xxhash64("word", F.nullif("second", "word")).alias("heading")
        )
    )
    return (
        salted_join(
            bloom_prefilter(probes, query_index, ["heading"]),
            query_index,
            ["heading"],
            spread_by=key,
        )
        .filter(F.col("wanted").bitwiseAND(F.col("held")) == F.col("wanted"))
        .select(key, "query")
        .join(documents, key)
        .filter(F.size(F.array_except("query", "words")) == 0)
        .select("query", *documents.columns)
    )


def _bloom_signature(words: str) -> Column:
    """Build a 64-bit signature with one bit per word. A subset of words sets a subset of bits."""

    def set_word_bit(bits: Column, word: Column) -> Column:
        bit_index = F.hash(word).bitwiseAND(63)
        return bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    return F.aggregate(words, F.lit(0).cast("long"), set_word_bit)


@stored_step
def _rarest_words(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the two rarest words of each ``query`` as ``word`` and ``second``.

    Queries with a word that appears in no document are dropped.
    """
    queries_with_id = materialize(
        queries.select("query", F.monotonically_increasing_id().alias("number"))
    )
    query_words = queries_with_id.select("number", F.explode("query").alias("word"))
    doc_words = bloom_prefilter(
        documents.select(F.explode("words").alias("word")), query_words, ["word"]
    )
    return (
        salted_join(
            query_words, doc_words.groupBy("word").count(), ["word"], spread_by="number"
        )
        .repartition("number")
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "known"
            )
        )
        .join(queries_with_id, "number")
        .filter(F.size("known") == F.size("query"))
        .select(
            "query", F.get("known", 0).alias("word"), F.get("known", 1).alias("second")
        )
    )


def _hot_words(rarest_words: DataFrame) -> DataFrame:
    return (
        rarest_words.groupBy(F.xxhash64("word").alias("crowded"))
        .count()
        .filter(F.col("count") > QUERIES_PER_WORD)
        .orderBy(F.desc("count"), "crowded")
        .limit(MAX_CROWDED_WORDS)
        .select("crowded")
    )
