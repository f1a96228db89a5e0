"""Tokenization with the ``tokenizers`` library, encoding each distinct word only once.

Byte-level BPE never merges across pre-token boundaries, and two kinds of boundary can be detected
from the raw bytes: whitespace after non-whitespace, and a comma or period after a letter. Texts are
split into chunks at these boundaries. Each worker caches the token ids of the chunks it has seen,
so the output matches the library's exactly in a fraction of the time.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cellarsweep.llm.tasks import to_binary_array, to_byte_buffer, lengths_to_offsets

# Token ids are passed between operators as binary values packed with this dtype.
ID_TYPE = np.dtype("<u4")

MAX_REMEMBERED_CHUNKS = 600_000
MAX_REMEMBERED_BYTES = 32 << 20

_CHUNKS_PER_CALL = 256
_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. Jobs broadcast it, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(definition: str) -> bool:
    """Return whether encoding a text chunk by chunk gives the same ids as encoding it whole."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks, and return it with each text's offset into it."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)

    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data.take(spaces - 1, mode="clip")
    prev2_byte = data.take(spaces - 2, mode="clip")
    is_boundary[spaces] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_WIDE_SPACE_BYTES[prev2_byte]
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _LETTERS[data.take(punctuation - 1, mode="clip")]
    is_boundary[offsets] = True

    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds).view(pa.large_string()), np.searchsorted(
        bounds, offsets
    )


class ChunkCache:
    """A size-bounded cache of ``compute`` results, keyed by chunk."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._values = compute(self._chunks)

    def look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the value of each chunk, computing any that are not cached."""
        encoded = chunks.dictionary_encode()
        # Build the hash table on the batch and probe it with the cache: the batch is far smaller.
        positions = pc.index_in(self._chunks, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._chunks) + np.arange(len(misses))

        values = pa.concat_arrays([self._values, self._compute(misses)])
        self._remember(pa.concat_arrays([self._chunks, misses]), values)
        return values.take(slots).take(encoded.indices)

    def _remember(self, chunks: pa.Array, values: pa.Array) -> None:
        # Frequent chunks tend to be cached early, so evict the newest entries first.
        while (
            len(chunks) > MAX_REMEMBERED_CHUNKS
            or chunks.nbytes + values.nbytes > MAX_REMEMBERED_BYTES
        ):
            new_size = len(chunks) * 3 // 4
            chunks = chunks[:new_size]
            values = values[:new_size]
        self._chunks, self._values = chunks, values


class Encoder:
    """Encodes batches of texts. Chunking and caching apply only to plain byte-level BPE."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._memo = None
        if is_plain_byte_bpe(definition):
            self._token_bytes = self._bytes_per_token()
            self._memo = ChunkCache(self._encode_chunks)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        if self._memo:
            chunks, first_chunks = split_into_chunks(texts)
            data, chunk_offsets = to_byte_buffer(self._memo.look_up(chunks))
            ids = data.view(ID_TYPE)
            offsets = chunk_offsets[first_chunks] // ID_TYPE.itemsize
        else:
            id_lists = [self._ids(text, False) for text in texts.to_pylist()]
            ids = np.fromiter(chain(*id_lists), ID_TYPE)
            offsets = lengths_to_offsets(list(map(len, id_lists)))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids

    def _bytes_per_token(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(strings), _CHUNKS_PER_CALL)
        id_lists = (
            self._ids(strings[start : start + _CHUNKS_PER_CALL], True)
            for start in starts
        )
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        # Tokens cover the input bytes exactly, so their byte lengths locate the chunk boundaries.
        token_offsets, (_, chunk_offsets) = lengths_to_offsets(
            self._token_bytes[ids]
        ), to_byte_buffer(chunks)
        return to_binary_array(ids, np.searchsorted(token_offsets, chunk_offsets))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its chunk cache is reused across tasks."""
    return Encoder(definition)
