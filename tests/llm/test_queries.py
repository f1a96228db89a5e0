"""Test the built-in corpus queries and pipeline against pure-Python references on sample data."""

import hashlib
import math
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellarsweep.llm import queries, queries_sql
from cellarsweep.llm.jaccard_join import Similarity
from cellarsweep.workspace import materialize
from tests.brute_force import group_by
from tests.llm.corpora import make_edge_case_rows, unpack, words_of
from tests.llm.test_jaccard_join import brute_force_jaccard_matches
from tests.llm.test_mixing import assert_meets_targets
from tests.llm.test_packing import assert_within_limits
from tests.llm.test_pii import base_spans
from tests.llm.test_quality_rules import measures
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_top_k import brute_force_top_k
from tests.support import to_multiset, read_stored_rows, table


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture
def texts(sample_tables) -> dict:
    return dict(
        sorted(
            (x["doc_id"], x["text"])
            for x in read_stored_rows(sample_tables, "documents")
        )
    )


def test_token_file_round_trip(spark, sample_tables, texts, encode):
    ids = [[*encode(text), 0] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert to_multiset(
        queries.token_file_round_trip(spark, sample_tables)
    ) == to_multiset(expected)


def test_document_token_counts(spark, sample_tables, texts, encode):
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    expected = [(*row, row[2] > 1024) for row in sizes]
    assert to_multiset(
        queries.document_token_counts(spark, sample_tables)
    ) == to_multiset(expected)


def test_packed_pieces(spark, sample_tables, texts, encode):
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert_within_limits(pieces, queries.SEQUENCE)
    pieces_by_doc = group_by(sorted(pieces), lambda piece: piece.doc_id)
    for doc_id, text in texts.items():
        ids, doc_pieces = [*encode(text), 1], pieces_by_doc[doc_id]
        assert [*(x.start for x in doc_pieces), len(ids)] == [
            0,
            *(x.start + x.length for x in doc_pieces),
        ]
        assert all(
            x.ids_crc32 == checksum(ids[x.start :][: x.length]) for x in doc_pieces
        )
        assert {x.doc_tokens for x in doc_pieces} == {len(ids)}
    assert sum(x.length for x in pieces) > 0.98 * 2048 * len(
        {x.sequence_id for x in pieces}
    )


def test_document_shards(spark, sample_tables, texts):
    rows = queries.document_shards(spark, sample_tables).collect()
    expected = [
        (doc_id, len(x.encode()) + 1, zlib.crc32(x.encode()), "key")
        for doc_id, x in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_contiguous_slots(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_document_shards_writes_texts(spark, sample_tables, texts, folder, monkeypatch):
    monkeypatch.setattr(queries, "new_folder", lambda spark, purpose: folder / purpose)
    rows = queries.document_shards(spark, sample_tables).collect()
    written_df = spark.read.parquet((folder / "shards").uri).select(
        "doc_id", "text", "shard", "slot"
    )
    assert len(rows) == len(texts)
    assert to_multiset(written_df) == to_multiset(
        (x.doc_id, texts[x.doc_id], x.shard, x.slot) for x in rows
    )


def test_document_shards_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, folder
):
    for name, docs_df in (("odd", odd_docs), ("none", no_docs)):
        docs_df.write.parquet((folder / name / "documents.parquet").uri)
        sharded_df = queries.document_shards(spark, (folder / name).uri)
        expected = [
            (x.doc_id, zlib.crc32((x.text or "").encode())) for x in docs_df.collect()
        ]
        assert to_multiset(sharded_df.select("doc_id", "text_crc32")) == to_multiset(
            expected
        )


def test_source_mix(spark, sample_tables, texts):
    rows = queries.source_mix(spark, sample_tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(words_of(x))) for doc_id, x in texts.items()
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)


def test_rule_verdicts(spark, larger_tables):
    verdicts = {
        row.doc_id: row for row in queries.rule_verdicts(spark, larger_tables).collect()
    }
    for doc in read_stored_rows(larger_tables, "documents"):
        n_words, n_chars, n_symbols, _, _, n_duplicate_lines, n_repeated_words, _ = (
            measures(doc["text"])
        )
        base_failed = n_words < 20 or 100 * n_repeated_words > 30 * n_words
        assert verdicts[doc["doc_id"]][1:7] == (
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            base_failed,
        )
    labelled = [
        (x["quality"], verdicts[x["doc_id"]])
        for x in read_stored_rows(larger_tables, "labels")
    ]
    outcomes = to_multiset(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert (
        outcomes[1, False] <= 0.01 * outcomes[1, True]
        and outcomes[0, False] > outcomes[0, True]
    )


def test_personal_data_spans(spark, sample_tables, texts):
    rows = queries.personal_data_spans(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id])
        entries, pii_types = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        assert row[1:5] == tuple(map(pii_types.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert [entry for entry in row.spans.split(",") if entry in entries] == entries


def test_document_grades(spark, larger_tables):
    graded_df = queries.document_grades(spark, larger_tables)
    rated_df = graded_df.join(queries.read_ratings(spark, larger_tables), "doc_id")
    outcomes = to_multiset(rated_df.select("grade", "kept"))
    assert graded_df.count() == len(read_stored_rows(larger_tables, "documents"))
    assert (
        outcomes[queries.JUNK, True] + outcomes[queries.CLEAN, False]
        <= 0.01 * outcomes.total()
    )


def test_nearest_embeddings(spark, sample_tables):
    embedding_rows = read_stored_rows(sample_tables, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in embedding_rows
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert to_multiset(queries.nearest_embeddings(spark, sample_tables)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["near_duplicate_groups", "nearest_embeddings"])
def test_query_matches_reference_sql(spark, larger_tables, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{larger_tables}/{table_name}.parquet"
            ).create_view(table_name)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result = getattr(queries, name)(spark, larger_tables).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert to_multiset(result) == to_multiset(expected)


def run_stages_separately(spark, docs_df, data_dir) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert stage is corpus_pipeline.pack or docs_df.dtypes == input_df.dtypes
        results.append(docs_df.collect())
    return results


def test_every_pipeline_stage_takes_effect(spark, larger_tables, encode):
    docs_df = queries.read_input(spark, larger_tables, "documents")
    graded, deduplicated, masked, mixed, pieces = run_stages_separately(
        spark, docs_df, larger_tables
    )

    assert 0.7 * docs_df.count() < len(graded) < 0.9 * docs_df.count()
    canonical_ids = {
        group
        for _, _, group, _ in brute_force_jaccard_matches(graded, Similarity(5, 0.8))
    }
    assert sorted(row.doc_id for row in deduplicated) == sorted(canonical_ids) and len(
        canonical_ids
    ) < len(graded)
    assert any(base_spans(row.text) for row in deduplicated) and len(masked) == len(
        deduplicated
    )
    assert all(
        not base_spans(row.text) and row.n_chars == len(row.text) for row in masked
    )
    assert set(mixed) < set(masked) and max(to_multiset(mixed).values()) in (2, 3)
    expected = to_multiset((row.doc_id, len(encode(row.text)) + 1) for row in mixed)
    for result in (pieces, corpus_pipeline.run(spark, larger_tables).collect()):
        assert (
            to_multiset((x.doc_id, x.doc_tokens) for x in result if x.start == 0)
            == expected
        )
        assert len({(x.doc_id, x.copy, x.start) for x in result}) == len(result)
        sequences = group_by(result, lambda piece: piece.sequence_id).values()
        assert sum(len({x.doc_id for x in s}) < len(s) for s in sequences) < 0.01 * len(
            sequences
        )


def test_pipeline_handles_empty_input(spark, no_docs, sample_tables):
    assert run_stages_separately(spark, no_docs, sample_tables) == [[]] * 5


def test_each_stage_handles_edge_case_rows(spark, odd_docs, folder, encode):
    labels_df = table(
        spark, "doc_id BIGINT, quality BIGINT, toxic BIGINT", [(8, 1, 0), (9, 0, 0)]
    )
    labels_df.write.parquet((folder / "labels.parquet").uri)
    input_rows = odd_docs.collect()
    results = [
        stage(spark, odd_docs, folder.uri) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == odd_docs.dtypes for result in results[:-1])
    graded, deduplicated, masked, mixed, pieces = (
        result.collect() for result in results
    )

    accepted_texts = {row.text for row in graded}
    assert accepted_texts and all(map(words_of, accepted_texts))
    assert to_multiset(graded) == to_multiset(
        row for row in input_rows if row.text in accepted_texts
    )
    assert to_multiset(row[:4] for row in deduplicated) == to_multiset(
        make_edge_case_rows()[n] for n in (0, 2, 4, 5, 6, 7, 8, 9)
    )
    assert to_multiset(masked) == to_multiset(input_rows)
    assert mixed and to_multiset(mixed) <= to_multiset(input_rows * 3)
    packed_tokens = [
        (piece.doc_id, token) for piece in pieces for token in unpack(piece.ids)
    ]
    assert to_multiset(packed_tokens) == to_multiset(
        (row.doc_id, x) for row in input_rows for x in [*encode(row.text), 1]
    )
    assert sorted(x.copy for x in pieces if x.doc_id == 5 and not x.start) == [0, 0, 1]

    recounted_df = corpus_pipeline.mask(
        spark, odd_docs.withColumn("n_chars", F.lit(-1)), folder.uri
    )
    assert all(
        x.n_chars == (None if x.text is None else len(x.text))
        for x in recounted_df.collect()
    )
