"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarsweep.llm.tasks import lengths_to_offsets, sorted_distinct
from cellarsweep.llm.words import hash_strings, split_words

# Odd 64-bit multiplier (2 ** 64 over the golden ratio) for a polynomial hash of the word hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.text, minlength=len(texts))
    # Zero-pad each text so that a short text's single shingle does not extend into the next text.
    padded = np.zeros(len(words.text) + width * (len(texts) + 1), np.uint64)
    positions = np.arange(len(words.text)) + width * words.text
    padded[positions] = hash_strings(words.spellings)[words.spelling]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset - width]
        hashes *= _HASH_MULTIPLIER

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for start, count in zip(
        lengths_to_offsets(word_counts + width).tolist(), shingle_counts.tolist()
    ):
        yield sorted_distinct(hashes[start : start + count].view(np.int64))
