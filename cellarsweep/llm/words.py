"""Vectorized word splitting and hashing for batches of texts. Words split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    ``spellings`` is the dictionary. For each word in order, ``spelling`` holds its dictionary index
    and ``text`` holds the index of its source text.
    """

    spellings: pa.Array
    spelling: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces empty strings, which are not words.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_indices]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return Words(encoded.dictionary, word_indices[is_word], text_indices[is_word])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
