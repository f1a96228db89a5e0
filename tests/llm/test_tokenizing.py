from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from cellarsweep.llm import tasks, tokenizing
from cellarsweep.llm.token_counts import count_tokens, prove_whole_tokens
from cellarsweep.llm.tokenizing import (
    Encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.llm.corpora import documents, generate_fuzz_texts, make_edge_case_rows
from tests.support import to_multiset, collect_by_key


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_chunked_encoding_matches_unchunked_when_cache_overflows(
    tokenizer_path, encode, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_CHUNKS", 500)
    encoder = Encoder(read_tokenizer_definition(tokenizer_path))
    texts = generate_fuzz_texts(20_000)
    for block in ([], [""], [" "], ["."], texts[:10_000], texts[5_000:]):
        assert encode_texts(encoder, block) == list(map(encode, block))


def test_non_byte_level_tokenizer_falls_back_to_unchunked_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = generate_fuzz_texts(300)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Encoder(read_tokenizer_definition(path)), texts) == [
        encoding.ids for encoding in expected
    ]
    with pytest.raises(ValueError, match="byte-level"):
        prove_whole_tokens(read_tokenizer_definition(path))


def test_blocks_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(tasks, "BLOCK_BYTES", 4)
    texts = pa.array(["ab", "cd", "", "a long one", "e"])
    blocks = [texts[block].to_pylist() for block in tasks.split_text_blocks(texts)]
    assert blocks == [["ab", "cd"], ["", "a long one"], ["e"]]


def test_token_counts_match_tokenizers_library(spark, tokenizer_path, encode):
    texts = generate_fuzz_texts(5_000)
    counts_df = count_tokens(documents(spark, enumerate(texts)), tokenizer_path)
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == dict(
        enumerate(map(len, map(encode, texts)))
    )


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token(spark, tmp_path):
    vocab = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "bc", "abc"]
    merges = [("a", "b"), ("b", "c"), ("a", "bc")]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.enable_truncation(2)
    path = tmp_path / "tokenizer.json"
    path.write_text(tokenizer.to_str())

    assert set(vocab) - prove_whole_tokens(path.read_text()) == {"abc"}
    counts_df = count_tokens(
        documents(spark, [(1, "abc"), (2, "bc"), (3, "abc ab")]), str(path)
    )
    assert collect_by_key(counts_df, "doc_id", "n_tokens") == {1: 2, 2: 1, 3: 4}


def test_count_tokens_preserves_edge_case_rows_and_columns(
    odd_docs, no_docs, tokenizer_path, encode
):
    counts_df = count_tokens(odd_docs, tokenizer_path)
    without_counts_df = odd_docs.drop("n_tokens")
    assert counts_df.columns == odd_docs.columns
    assert count_tokens(without_counts_df, tokenizer_path).columns == [
        *without_counts_df.columns,
        "n_tokens",
    ]
    expected = [(key, len(encode(text))) for key, text, *_ in make_edge_case_rows()]
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(expected)
    assert count_tokens(no_docs, tokenizer_path).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer_path, encode
):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    counts_df = count_tokens(docs_df, tokenizer_path).select("n_tokens")
    assert counts_df.first()[0] == len(encode("a\ufffd b"))
