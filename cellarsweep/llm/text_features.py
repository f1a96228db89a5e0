"""Hashed document-level text features for linear models."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarsweep.llm.tasks import to_byte_buffer, sorted_distinct
from cellarsweep.llm.words import Words, hash_strings, split_words

HASH_BITS = 22
STEM_LETTERS = 5
# Above this word count, term frequencies are divided by sqrt(word count / FULL_WEIGHT_WORDS).
FULL_WEIGHT_WORDS = 100
# Cap term frequency, since further occurrences of a word add no information.
MAX_TERM_FREQUENCY = 3

# Byte classes. All remaining bytes share one additional class.
_BYTE_GROUPS = (string.ascii_uppercase, string.digits, ".,;:", "!?", "#*$%&|<>=+~^_/\\")
_BYTE_CLASS = sum(
    class_id * np.isin(np.arange(256), list(group.encode()))
    for class_id, group in enumerate(_BYTE_GROUPS, 1)
)
_NUM_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_LENGTH_BIN_EDGES = (2, 4, 8, 16, 32)
_NUM_SHAPES = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1
# Each ratio is encoded as one binary feature per threshold that it exceeds.
_SHARE_BIN_EDGES = np.array([0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])

FIRST_SHAPE_FEATURE = 1 << HASH_BITS
NUM_FEATURES = FIRST_SHAPE_FEATURE + (_NUM_SHAPES + 2) * len(_SHARE_BIN_EDGES)


class Features(NamedTuple):
    """Sparse feature matrix in COO format. Only texts without words have no entries."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def _vocabulary_features(words: Words, word_counts: np.ndarray) -> Features:
    """Return hashed term frequencies of lowercased, punctuation-trimmed words and their stems.

    A long text contains almost any word, so frequencies are normalized by text length.
    """
    terms = pc.ascii_trim(pc.utf8_lower(words.spellings), string.punctuation)
    # Stems use different hash bits, so a short word and its identical stem are separate features.
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(terms, 0, STEM_LETTERS)) >> HASH_BITS
    )
    buckets = (np.stack([hash_strings(terms), stem_hashes]) % (1 << HASH_BITS)).astype(
        np.int64
    )
    pairs = words.text << HASH_BITS | buckets[:, words.spelling]
    pairs, term_counts = np.unique(pairs, return_counts=True)
    text_ids = pairs >> HASH_BITS
    length_norm = np.sqrt(np.maximum(word_counts / FULL_WEIGHT_WORDS, 1))
    return Features(
        text_ids,
        pairs % (1 << HASH_BITS),
        np.minimum(term_counts / length_norm[text_ids], MAX_TERM_FREQUENCY),
    )


def _shape_counts(words: Words, num_texts: int) -> np.ndarray:
    """Count each text's words by (first, last) byte class pair and by length bin."""
    data, offsets = to_byte_buffer(words.spellings)
    first_class, last_class = _BYTE_CLASS[
        data.take([offsets[:-1], offsets[1:] - 1], mode="clip")
    ]
    length_bin = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES + np.digitize(
        np.diff(offsets), _LENGTH_BIN_EDGES
    )
    flat_indices = (
        words.text * _NUM_SHAPES
        + np.stack([first_class * _NUM_BYTE_CLASSES + last_class, length_bin])[
            :, words.spelling
        ]
    )
    return np.bincount(flat_indices.ravel(), minlength=num_texts * _NUM_SHAPES).reshape(
        num_texts, _NUM_SHAPES
    )


def _repeat_counts(words: Words, num_texts: int) -> np.ndarray:
    """Count each text's consecutive duplicate words and duplicate bigrams."""
    is_same_text = words.text[1:] == words.text[:-1]
    text_ids = words.text[1:][is_same_text]
    prev_word = words.spelling[:-1][is_same_text]
    next_word = words.spelling[1:][is_same_text]
    vocab_size = len(words.spellings)
    distinct_bigram_text_ids = (
        sorted_distinct((text_ids * vocab_size + prev_word) * vocab_size + next_word)
        // vocab_size**2
    )
    n_consecutive_duplicates, n_bigrams, n_distinct_bigrams = (
        np.bincount(x, minlength=num_texts)
        for x in (text_ids[prev_word == next_word], text_ids, distinct_bigram_text_ids)
    )
    return np.column_stack([n_consecutive_duplicates, n_bigrams - n_distinct_bigrams])


def extract_hashed_features(texts: pa.Array) -> Features:
    """Return each text's hashed term frequencies and binned word shape and repetition ratios."""
    words = split_words(texts)
    if not len(words.text):
        return Features(words.text, words.text, np.empty(0))
    word_counts = np.bincount(words.text, minlength=len(texts))
    counts = np.hstack(
        [_shape_counts(words, len(texts)), _repeat_counts(words, len(texts))]
    )
    ratios = counts / np.maximum(word_counts, 1)[:, None]
    text_ids, bin_ids = np.nonzero(
        (ratios[:, :, None] > _SHARE_BIN_EDGES).reshape(len(texts), -1)
    )
    shape_features = Features(
        text_ids, FIRST_SHAPE_FEATURE + bin_ids, np.ones(len(text_ids))
    )
    return Features(
        *map(np.append, _vocabulary_features(words, word_counts), shape_features)
    )
