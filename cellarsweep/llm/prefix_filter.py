"""Adaptive prefix filtering (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Shingles that occur in exactly the same sets, such as those of a shared paragraph, are merged into
one *token*, weighted by their count. Tokens are sorted in a global order. The similarity threshold
bounds how much of a set's weight a similar set can be missing, so the first m tokens they share lie
in a prefix of the set. Standard prefix filtering uses m = 1. A larger m needs a longer prefix but
yields fewer candidate pairs, so each set chooses its own m and one of two join strategies:

* Join on single tokens and count the matches. A pair needs at least the smaller of its two m values.
* Join on *compound* keys, one per possible combination of the first m shared tokens. When posting
  lists are long, as in texts assembled from common paragraphs, this avoids generating the many
  pairs that share only one token.

Two sets join on a key if both have it and at least one uses it as a probe key (``sought``). Each
set probes with its chosen keys and is also indexed under the less selective ones (``offered``), so
a pair is joined using the less selective of its two choices.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellarsweep.llm.tasks import to_byte_buffer, lengths_to_offsets, sorted_distinct

MAX_MATCHES = 12
# Costs of verifying one candidate shingle and of shuffling one key, relative to joining one posting.
VERIFICATION_COST = 0.1
KEY_COST = 8
# Expected fraction of candidates that pass one more match, on any prefix token or on a given one.
ANY_TOKEN_PASS_RATE = 1 / 2
GIVEN_TOKEN_PASS_RATE = 1 / 16
# Stop extending a compound key once it is expected in at most this many other sets.
SHORT_POSTING_LIST_LENGTH = 1
KEYS_PER_TOKEN = 16
# A key's lowest bit flags it as compound, in which case a single match is sufficient.
COMPOUND = 1

# Odd multiplier (2 ** 64 divided by the golden ratio) for order-sensitive hashing of tokens.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_MAX_MATRIX_CELLS = 1 << 20


def min_required_overlap(size: int, threshold: Fraction) -> int:
    """Return the minimum overlap, and so the minimum size, of a set similar to one of ``size``."""
    return -(-size * threshold.numerator // threshold.denominator)


class Prefix(NamedTuple):
    """A set's globally ordered ``tokens``, with ``matches`` required among the first ``length``.

    ``anchor`` combines three tokens that near-duplicates are unlikely to lack, so they usually
    share it. ``sought`` holds the probe keys for the join and ``offered`` the index-only keys.
    """

    tokens: np.ndarray
    weights: np.ndarray
    length: int
    matches: int
    anchor: int
    sought: np.ndarray
    offered: np.ndarray


def _max_missing_tokens(weights: np.ndarray, slack: int) -> int:
    """Return the most tokens a similar set can lack without their weight exceeding ``slack``."""
    return int(np.searchsorted(np.cumsum(np.sort(weights)), slack, "right"))


def _compound_keys(
    tokens: np.ndarray,
    weights: np.ndarray,
    doc_freqs: np.ndarray,
    slack: int,
    key_budget: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield probe keys, index-only keys and expected candidates for max key lengths 1, 2, ..."""
    weight_offsets = lengths_to_offsets(weights)[:-1]
    final_keys = []
    extended_keys = [tokens[:0]]
    final_candidates = 0.0
    keys, matched_weight, starts = np.zeros((3, 1), np.int64)
    est_candidates = None
    for _ in range(min(MAX_MATCHES, len(tokens) - _max_missing_tokens(weights, slack))):
        # A token can be the next match if the weight of all skipped tokens fits within the slack.
        fan_out = (
            np.searchsorted(weight_offsets, slack + matched_weight, "right") - starts
        )
        if (key_budget := key_budget - fan_out.sum()) < 0 or not len(keys):
            return
        parent_idx = np.arange(len(keys)).repeat(fan_out)
        token_idx = (
            np.arange(len(parent_idx))
            + (starts - lengths_to_offsets(fan_out)[:-1])[parent_idx]
        )
        keys = (keys[parent_idx] ^ tokens[token_idx]) * _HASH_MULTIPLIER
        est_candidates = (
            doc_freqs[token_idx] - 1
            if est_candidates is None
            else est_candidates[parent_idx] * GIVEN_TOKEN_PASS_RATE
        )
        probe_keys = np.concatenate([*final_keys, keys]) | COMPOUND
        yield probe_keys, np.concatenate(
            extended_keys
        ) | COMPOUND, final_candidates + est_candidates.sum()

        should_extend = est_candidates > SHORT_POSTING_LIST_LENGTH
        final_keys.append(keys[~should_extend])
        extended_keys.append(keys[should_extend])
        final_candidates += est_candidates[~should_extend].sum()
        states = (
            keys,
            matched_weight[parent_idx] + weights[token_idx],
            token_idx + 1,
            est_candidates,
        )
        keys, matched_weight, starts, est_candidates = (
            state[should_extend] for state in states
        )


def choose_prefix(
    tokens: np.ndarray,
    weights: np.ndarray,
    doc_freqs: np.ndarray,
    size: int,
    threshold: Fraction,
) -> Prefix:
    """Choose the prefix and join keys with the lowest estimated cost for a set of ``size`` shingles.

    ``tokens`` are those shared with other sets, and ``doc_freqs`` is the number of sets containing
    each. Tokens are ordered by ascending frequency, bucketed by powers of two. Shingles unique to
    this set are omitted, since they would sort first and never match.
    """
    freq_buckets = np.frexp(doc_freqs)[1]
    order = np.lexsort((tokens, freq_buckets))
    tokens, weights, doc_freqs, freq_buckets = (
        x[order] for x in (tokens, weights, doc_freqs, freq_buckets)
    )
    slack = weights.sum() - min_required_overlap(size, threshold)
    verify_cost = size * VERIFICATION_COST

    min_length = int(np.searchsorted(np.cumsum(weights), slack, "right")) + 1
    lengths = np.arange(min_length, min(min_length + MAX_MATCHES, len(tokens) + 1))
    matches = np.maximum(
        1, lengths - _max_missing_tokens(weights[: lengths[-1]], slack)
    )
    posting_counts = np.cumsum(doc_freqs - 1)[lengths - 1]
    costs = posting_counts + verify_cost * posting_counts[0] * ANY_TOKEN_PASS_RATE ** (
        matches - 1
    )
    best = int(costs.argmin())
    probe_keys = single_keys = tokens[: lengths[best]] & ~COMPOUND
    index_keys = single_keys[:0]
    min_cost = costs[best]

    key_budget = min(size, KEYS_PER_TOKEN * len(tokens), int(min_cost / KEY_COST))
    for keys, shorter_keys, est_candidates in _compound_keys(
        tokens, weights, doc_freqs, slack, key_budget
    ):
        cost = (
            KEY_COST * (len(keys) + len(shorter_keys))
            + (1 + verify_cost) * est_candidates
        )
        if cost < min_cost:
            probe_keys = keys
            index_keys = np.append(single_keys, shorter_keys)
            min_cost = cost

    core_tokens = tokens[np.searchsorted(freq_buckets, freq_buckets[min_length - 1]) :]
    anchor = int(core_tokens[0] ^ np.sort(core_tokens[1:])[:2].sum())
    return Prefix(
        tokens,
        weights,
        int(lengths[best]),
        int(matches[best]),
        anchor,
        probe_keys,
        index_keys,
    )


class _Postings(NamedTuple):
    """Parallel arrays of postings, where ``holder`` is a set ID in ``range(sets)``."""

    sets: int
    holder: np.ndarray
    token: np.ndarray
    weight: np.ndarray

    def of_sets(self, set_mask: np.ndarray) -> "_Postings":
        posting_mask = set_mask[self.holder]
        new_ids = np.cumsum(set_mask) - 1
        set_ids = new_ids[self.holder[posting_mask]]
        return _Postings(
            int(set_mask.sum()),
            set_ids,
            self.token[posting_mask],
            self.weight[posting_mask],
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        column_idx = np.searchsorted(columns, self.token)
        is_present = columns.take(column_idx, mode="clip") == self.token
        matrix = np.zeros((self.sets, len(columns)))
        matrix[self.holder[is_present], column_idx[is_present]] = self.weight[
            is_present
        ]
        return matrix

    def shared_with(self, other: "_Postings") -> np.ndarray:
        """Return the matrix of weighted overlaps between these sets and those in ``other``."""
        distinct_tokens = sorted_distinct(self.token), sorted_distinct(other.token)
        common_tokens = np.intersect1d(*distinct_tokens, assume_unique=True)
        overlap = np.zeros((self.sets, other.sets))
        chunk_size = _MAX_MATRIX_CELLS // max(self.sets, other.sets, 1)
        for start in range(0, len(common_tokens), chunk_size):
            columns = common_tokens[start : start + chunk_size]
            overlap += self.incidence(columns) @ np.sign(other.incidence(columns)).T
        return overlap.astype(np.int64)


class Block:
    """A bounded batch of sets and their prefixes, held in memory by one task."""

    def __init__(self, members: pa.StructArray):
        self._sizes, self._matches, lengths = (
            members.field(name).to_numpy() for name in ("size", "matches", "length")
        )
        tokens, offsets = to_byte_buffer(members.field("tokens"))
        weights, _ = to_byte_buffer(members.field("weights"))
        tokens = tokens.view(np.int64)
        self._offsets = offsets // 8
        set_ids = np.repeat(np.arange(len(members)), np.diff(self._offsets))
        in_prefix = np.arange(len(tokens)) < (self._offsets[:-1] + lengths)[set_ids]
        self._whole = _Postings(len(members), set_ids, tokens, weights.view(np.int64))
        unit_weights = np.ones(lengths.sum())
        self._prefixes = _Postings(
            len(members), set_ids[in_prefix], tokens[in_prefix], unit_weights
        )

    def pivots(self, threshold: Fraction) -> np.ndarray:
        """Return each set's pivot: the index of a set with at least ``threshold`` of its weight."""
        num_sets, set_ids, tokens, weights = self._whole
        distinct_tokens, codes = np.unique(tokens, return_inverse=True)
        total_weights = np.bincount(set_ids, weights, num_sets)
        pivots = np.full(num_sets, -1)
        for pivot in np.argsort(-total_weights, kind="stable"):
            if pivots[pivot] < 0:
                in_pivot = np.zeros(len(distinct_tokens), bool)
                in_pivot[codes[self._offsets[pivot] : self._offsets[pivot + 1]]] = True
                overlap = np.bincount(set_ids, weights * in_pivot[codes], num_sets)
                meets_threshold = overlap >= float(threshold) * total_weights
                pivots[meets_threshold & (pivots < 0)] = pivot
        return pivots

    def links_to(self, other: "Block", threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of pairs with ``other`` that meet the Jaccard ``threshold``."""
        required_matches = np.minimum.outer(self._matches, other._matches)
        is_link = self._prefixes.shared_with(other._prefixes) >= required_matches
        left_mask = is_link.any(axis=1)
        right_mask = is_link.any(axis=0)

        overlap = self._whole.of_sets(left_mask).shared_with(
            other._whole.of_sets(right_mask)
        )
        union = np.add.outer(self._sizes[left_mask], other._sizes[right_mask]) - overlap
        is_similar = overlap * threshold.denominator >= union * threshold.numerator
        is_link[np.ix_(left_mask, right_mask)] &= is_similar
        return is_link
