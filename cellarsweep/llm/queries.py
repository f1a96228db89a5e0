"""Corpus queries that run the operators with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location
from cellarsweep.llm.columns import text_or_empty, word_count
from cellarsweep.llm.conversations import pack_conversations
from cellarsweep.llm.embedding_dedup import EmbeddingSimilarity, find_similar_embeddings
from cellarsweep.llm.jaccard_join import Similarity, find_similar_documents
from cellarsweep.llm.mixing import MixConfig, allocate_copies, cyclic_weights
from cellarsweep.llm.packing import SequenceLimits, pack_examples
from cellarsweep.llm.pii import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    fit_span_model,
)
from cellarsweep.llm.quality_grades import fit_grader, grade_documents
from cellarsweep.llm.quality_rules import screen_documents
from cellarsweep.llm.sharding import compute_shard_id, write_shards
from cellarsweep.llm.token_alignment import align_documents
from cellarsweep.llm.token_counts import count_tokens
from cellarsweep.llm.token_files import read_token_files, write_token_files
from cellarsweep.llm.tokenizing import resolve_tokenizer_path
from cellarsweep.llm.top_k import quantize, search_top_k
from cellarsweep.workspace import materialize, new_folder

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = cyclic_weights([5, 2, 1])
SEQUENCE = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
INSTRUCTION_SEQUENCE = SequenceLimits(tokens=4096, segments=8, loss_tokens=2048)
SHARDS = 8
LONG_DOCUMENT_TOKENS = 1024
TOXIC, JUNK, CLEAN = range(3)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{table}.parquet").uri)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as three grades: toxic (regardless of quality), non-toxic junk, and clean."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(toxic == 1, TOXIC).when(quality == 0, JUNK).when(quality == 1, CLEAN)
    return read_input(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def pack_documents(docs: DataFrame, copy: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's token IDs and checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    pieces = pack_examples(
        docs, tokenizer_path, SEQUENCE, end_id=1, max_padding=8, copy=copy
    )
    return pieces.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "loss_tokens", "ids"),
        *([copy] if copy else []),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    docs = read_input(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(docs, output_dir, resolve_tokenizer_path(TOKENIZER), end_id=0)
    stored = read_token_files(output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    token_counts = count_tokens(
        read_input(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > LONG_DOCUMENT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_input(spark, data_dir, "documents")).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all conversations into instruction-tuning sequences, with loss on assistant turns."""
    turns = read_input(spark, data_dir, "conversations")
    return pack_conversations(
        turns, resolve_tokenizer_path(TOKENIZER), INSTRUCTION_SEQUENCE, end_id=1
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to eight shards, then read back each one's shard, slot and checksum.

    ``grown_shard`` is the document's shard after resharding to nine shards.
    """
    docs = read_input(spark, data_dir, "documents")
    output_dir = new_folder(spark, "shards")
    write_shards(docs, output_dir, SHARDS)
    stored = spark.read.parquet(output_dir.uri)
    text_bytes = text_or_empty("text").cast("binary")
    digests = stored.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        *("shard", "slot"),
    )
    return digests.withColumn(
        "grown_shard", compute_shard_id(spark, "doc_id", SHARDS + 1)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights 5, 2, 1."""
    docs = read_input(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocations = allocate_copies(doc_sizes, MixConfig(SOURCE_WEIGHTS, size="size"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it passes its language's calibrated cutoffs."""
    docs, labels = (
        read_input(spark, data_dir, table) for table in ("documents", "labels")
    )
    return screen_documents(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "broken_rule"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the high-confidence ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    docs = read_input(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``kept`` flag."""
    docs = read_input(spark, data_dir, "documents")
    graded = grade_documents(
        docs, fit_grader(docs, read_ratings(spark, data_dir)), CLEAN
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 0.85.
    """
    docs = read_input(spark, data_dir, "documents")
    return find_similar_documents(docs, Similarity(words=4, at_least=0.85))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_input(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return search_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and link count.

    Embeddings are linked if they share a label and have a cosine similarity of at least 0.98.
    """
    embeddings = read_input(spark, data_dir, "embeddings")
    return find_similar_embeddings(
        embeddings, EmbeddingSimilarity(at_least=0.98), within="label"
    )


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    docs = read_input(spark, data_dir, "documents")
    return align_documents(
        docs, resolve_tokenizer_path(TOKENIZER), resolve_tokenizer_path(PIECE_TOKENIZER)
    )
