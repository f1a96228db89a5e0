"""Exact token counting with a fast path for whole tokens.

A vocabulary string does not always encode to one token, because the BPE merges may never produce
it. Each vocabulary string is therefore encoded once before the job to verify that it does. A
pre-token in the verified set counts as one token, and only the rest go through the merges.
"""

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.tasks import map_texts, lengths_to_offsets
from cellarsweep.llm.tokenizing import (
    ChunkCache,
    split_into_chunks,
    is_plain_byte_bpe,
    load_tokenizer,
    read_tokenizer_definition,
)


@lru_cache(maxsize=1)
def prove_whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary strings, in the byte-level alphabet, that encode to a single token."""
    if not is_plain_byte_bpe(definition):
        raise ValueError(
            "the whole-token shortcut needs a byte-level BPE without a normalizer"
        )
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(token for token in vocabulary if len(tokenize(token)) == 1)


class _TokenCounter:
    def __init__(self, definition: str, whole_tokens: frozenset[str]):
        tokenizer = load_tokenizer(definition)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._split_at_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole_tokens = whole_tokens
        self._memo = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = split_into_chunks(texts)
        token_offsets = lengths_to_offsets(self._memo.look_up(chunks).to_numpy())[
            chunk_offsets
        ]
        return pa.array(token_offsets[1:] - token_offsets[:-1])

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count_chunk, chunks.to_numpy(zero_copy_only=False)), pa.int64()
        )

    def _count_chunk(self, chunk: str) -> int:
        parts = self._split_at_added(chunk)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokenize(part):
                count += (
                    1
                    if pre_token in self._whole_tokens
                    else len(self._merge(pre_token))
                )
        return count


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str, whole_tokens: frozenset[str]) -> _TokenCounter:
    return _TokenCounter(definition, whole_tokens)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add a column with the token count of each full ``text``, without a shuffle.

    No BOS or EOS token is added, and a special token's string in a text counts as one token. Null
    and empty texts have 0 tokens. All rows and columns are preserved, including duplicate rows,
    except that an existing column named ``output`` is replaced.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    tokenizer_bc = spark.sparkContext.broadcast(
        (definition, prove_whole_tokens(definition))
    )

    def count_block(texts: pa.Array) -> pa.Array:
        return _get_worker_counter(*tokenizer_bc.value).count(texts)

    return docs.withColumn(
        output, map_texts(spark, text_or_empty(text), count_block, "long")
    )
