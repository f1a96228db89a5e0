"""Byte-level and SentencePiece tokenizers that expose each token's bytes as ``spellings``.

Both expect texts that already have the leading space a SentencePiece model would normally add.
Special token strings are encoded as plain text.
"""

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cellarsweep.llm.tasks import to_binary_array, to_byte_buffer, lengths_to_offsets
from cellarsweep.llm.tokenizing import ID_TYPE, ChunkCache, Encoder, split_into_chunks

# The character that represents a space in a SentencePiece model.
_SPACE_MARK = "▁"
_CHUNKS_PER_CALL = 64


def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of a byte-level vocabulary.

    Printable Latin-1 bytes represent themselves; the rest use consecutive code points from U+0100.
    """
    is_printable = [byte != 0x20 and chr(byte).isprintable() for byte in range(256)]
    non_printable = [byte for byte in range(256) if not is_printable[byte]]
    remapped = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in range(256) if is_printable[byte]} | remapped


class ByteLevelTokenizer:
    """A wrapper for a byte-level tokenizer from the ``tokenizers`` library."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        alphabet = _byte_level_alphabet()
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only the tokens of a byte-level vocabulary can be traced to bytes"
            )
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        bytes_by_id = {
            token_id: bytes(alphabet[symbol] for symbol in token if symbol in alphabet)
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._encoder = Encoder(json.dumps(config))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the per-text offsets."""
        return self._encoder.encode(texts)


class SentencePieceTokenizer:
    """A SentencePiece wrapper that caches encoded chunks if no piece can span a chunk boundary."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)

        def get_token_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        self.spellings = pa.array(
            map(get_token_bytes, range(model.vocab_size())), pa.large_binary()
        )
        self._line_break = model.piece_to_id("<0x0A>")
        self._memo = (
            ChunkCache(self._encode_chunks) if self._respects_chunks() else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the per-text offsets."""
        if self._memo is None:
            return self._encode_each(
                [text.removeprefix(" ") for text in texts.to_pylist()]
            )
        chunks, first_chunk_indices = split_into_chunks(texts)
        data, offsets = to_byte_buffer(self._memo.look_up(chunks))
        return data.view(ID_TYPE), offsets[first_chunk_indices] // ID_TYPE.itemsize

    def _respects_chunks(self) -> bool:
        probe = "  A\n\N{LATIN SMALL LIGATURE FI}  "
        return (
            self._model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and self._model.is_byte(self._line_break)
            and pc.sum(pc.count_substring(self.spellings, "\n")).as_py() == 1
            and len(split_into_chunks(self.spellings)[0]) == len(self.spellings)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._model.encode(text), ID_TYPE) for text in texts]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches, each chunk on its own line so the model adds no space to it."""
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(strings), _CHUNKS_PER_CALL)
        batches = [
            "\n" + "\n".join(strings[start : start + _CHUNKS_PER_CALL])
            for start in starts
        ]
        ids, batch_offsets = self._encode_each(batches)
        ids = np.delete(ids, batch_offsets[:-1])
        line_offsets = lengths_to_offsets(
            pc.count_substring(chunks, "\n").to_numpy() + 1
        )[:-1]
        separator_indices = np.flatnonzero(ids == self._line_break)[line_offsets]
        offsets = np.append(separator_indices, len(ids)) - np.arange(
            len(separator_indices) + 1
        )
        return to_binary_array(np.delete(ids, separator_indices), offsets)


AlignableTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


class TokenizerFile(NamedTuple):
    """The contents of a ``.json`` or ``.model`` tokenizer file, for shipping to executors."""

    is_json: bool
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        return cls(path.endswith(".json"), Path(path).read_bytes())

    def load(self) -> AlignableTokenizer:
        return (ByteLevelTokenizer if self.is_json else SentencePieceTokenizer)(
            self.content
        )
