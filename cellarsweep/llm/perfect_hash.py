"""A minimal perfect hash of 64-bit keys (Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets", 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array at the next level. A key's slot is the rank of its bit (the number of set bits
before it), so n keys map to slots 0 to n - 1 using about three bits per key.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from cellarsweep.llm.tasks import lengths_to_offsets

# Size of each level's bit array, in bits per key hashed into it.
_BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def _bit_positions(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    mixed = keys.view(np.uint64) + np.uint64((level + 1) * _STEP % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND_MIX)
    return ((mixed ^ mixed >> 31) % np.uint64(64 * words)).view(np.int64)


class PerfectHash:
    """A minimal perfect hash over a fixed set of keys.

    ``words`` holds the concatenated bit arrays of all levels, ``starts`` the word offset of each
    level, and ``keys`` the keys in slot order.
    """

    def __init__(self, starts: np.ndarray, words: np.ndarray, keys: np.ndarray):
        self.starts = starts
        self.words = words.view(np.uint64)
        self.keys = keys
        self._bits_before = lengths_to_offsets(np.bitwise_count(self.words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a hash over the distinct values in ``keys``."""
        keys = remaining = np.unique(keys.astype(np.int64))
        levels = []
        while len(remaining):
            num_words = -(-_BITS_PER_KEY * len(remaining) // 64)
            positions = _bit_positions(remaining, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            remaining = remaining[~is_unique[positions]]
        starts = lengths_to_offsets([len(level) for level in levels])
        result = cls(
            starts, np.concatenate([np.empty(0, "<u8"), *levels]), np.empty_like(keys)
        )
        result.keys[result._unverified_slots(keys)] = keys
        return result

    @classmethod
    def from_bytes(cls, buffers: Sequence[bytes]) -> "PerfectHash":
        return cls(*(np.frombuffer(buffer, np.int64) for buffer in buffers))

    def to_bytes(self) -> list[bytes]:
        return [array.tobytes() for array in (self.starts, self.words, self.keys)]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if unknown. Hits are verified against the stored keys."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = -1
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.starts.tolist())):
            positions = _bit_positions(keys[remaining], level, stop - start)
            word = start + (positions >> 6)
            bit = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = self.words[word] & bit != 0
            ranks = self._bits_before[word] + np.bitwise_count(
                self.words[word] & (bit - 1)
            )
            slots[remaining[is_set]], remaining = ranks[is_set], remaining[~is_set]
        return slots
