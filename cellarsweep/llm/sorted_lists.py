"""No-random-access (NRA) top-k aggregation over the sorted lists of one block of candidates.

Implements NRA from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003).
Each dimension is a list of the candidates' non-zero components, sorted by descending magnitude.
All lists are scanned to the same magnitude, one page at a time. An unread component lies between
the minimum and maximum unread entries, so three sums give lower and upper bounds on a score: the
partial score, and the query's positive and negative weights on the unread dimensions. Each entry
is added to these sums once, when its page is read.

A candidate is pruned when its upper bound falls below the k-th largest lower bound, and later
entries are applied only to the remaining candidates. A query meets the stopping condition once
only k remain; their unread entries are then applied to get exact scores.
"""

import io
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cellarsweep.llm.tasks import lengths_to_offsets

# The first page reduces score uncertainty to this fraction. Looser bounds prune very little.
FIRST_PAGE_UNCERTAINTY = 1 / 64
# Each later page holds this fraction of the entries read so far, capped at half of the remainder.
PAGE_GROWTH = 1 / 8
# Switch to sparse updates once at most this fraction of the query-candidate pairs remains.
SPARSE_SHARE = 1 / 8


@dataclass(frozen=True)
class Page:
    """A page of list entries, grouped by candidate and delimited by ``offsets``.

    ``least`` and ``most`` bound the values that are still unread after this page.

    The methods' ``weights`` give an entry's contribution to the three sums, by query and dimension.
    The first weight is multiplied by the entry's value; the other two are added once per entry.
    """

    offsets: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    least: int
    most: int
    width: int

    @cached_property
    def _columns(self) -> tuple[np.ndarray | slice, np.ndarray]:
        """The candidates with entries in this page, and their dense factors for the three sums."""
        counts = np.diff(self.offsets)
        candidates = np.flatnonzero(counts)
        values = np.zeros((self.width, len(candidates)), self.values.dtype)
        values[
            self.dimensions, np.arange(len(candidates)).repeat(counts[candidates])
        ] = self.values
        return slice(None) if counts.all() else candidates, np.stack(
            [values, values != 0, values != 0]
        )

    def add_to_all(self, sums: np.ndarray, weights: np.ndarray) -> None:
        """Add this page's entries to the sums of every query-candidate pair."""
        candidates, factors = self._columns
        sums[:, :, candidates] += weights @ factors

    def add_to_pairs(
        self,
        sums: np.ndarray,
        weights: np.ndarray,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
    ) -> None:
        """Add this page's entries to the sums of only the given query-candidate pairs."""
        counts = self.offsets[candidate_idx + 1] - self.offsets[candidate_idx]
        pair_idx = np.arange(len(query_idx)).repeat(counts)
        entry_idx = (
            np.arange(len(pair_idx))
            + (self.offsets[candidate_idx] - lengths_to_offsets(counts)[:-1])[pair_idx]
        )
        weight_idx = query_idx[pair_idx] * self.width + self.dimensions[entry_idx]
        terms = weights.reshape(3, -1).take(weight_idx, axis=1)
        terms[0] *= self.values[entry_idx]
        for total, term in zip(sums, terms):
            np.add.at(total, pair_idx, term)

    def bounds(self, sums: np.ndarray) -> np.ndarray:
        """Return the lower and upper score bounds, given ``sums`` that include this page."""
        factors = [[1, self.least, -self.most], [1, self.most, -self.least]]
        return np.tensordot(np.array(factors, sums.dtype), sums, 1)


class SortedLists(NamedTuple):
    """Candidate ``ids`` in ascending order, and their list entries ordered by page, then candidate.

    For each page, ``counts`` holds the number of entries per candidate and ``unread`` holds the
    range of the values after that page.
    """

    ids: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    counts: np.ndarray
    unread: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "SortedLists":
        candidate_idx, dimensions = np.nonzero(vectors)
        values = vectors[candidate_idx, dimensions]
        order = np.lexsort((values < 0, -np.abs(values, dtype=float)))
        reversed_values = np.append(values[order], 0)[::-1]
        suffix_min, suffix_max = (
            ufunc.accumulate(reversed_values)[::-1]
            for ufunc in (np.minimum, np.maximum)
        )

        uncertainty = np.subtract(suffix_max, suffix_min, dtype=float) * np.arange(
            len(order), -1, -1
        )
        page_ends = _page_boundaries(
            int(
                np.searchsorted(-uncertainty, -uncertainty[0] * FIRST_PAGE_UNCERTAINTY)
            ),
            len(order),
            len(ids),
        )
        pages = [np.sort(order[start:end]) for start, end in pairwise([0, *page_ends])]
        counts = np.stack(
            [np.bincount(candidate_idx[page], minlength=len(ids)) for page in pages]
        )
        entries = np.concatenate(pages)
        unread_ranges = np.column_stack([suffix_min[page_ends], suffix_max[page_ends]])
        return cls(
            ids,
            *map(_downcast_integers, (dimensions[entries], values[entries], counts)),
            unread_ranges,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SortedLists":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @property
    def width(self) -> int:
        return int(self.dimensions.max(initial=0)) + 1

    def pages(self, dtype: type) -> list[Page]:
        split_points = lengths_to_offsets(self.counts.sum(axis=1))[1:-1]
        values = self.values.astype(dtype)
        entries = zip(
            np.split(self.dimensions, split_points), np.split(values, split_points)
        )
        return [
            Page(lengths_to_offsets(counts), *page, *unread_range, self.width)
            for counts, page, unread_range in zip(
                self.counts, entries, self.unread.tolist()
            )
        ]


def _page_boundaries(
    first_page_size: int, num_entries: int, num_candidates: int
) -> list[int]:
    """Return the end offset of each page.

    Pages have a minimum size because checking the bounds is not worth the cost for much less than
    one entry per candidate.
    """
    page_ends = [first_page_size]
    while (num_read := page_ends[-1]) < num_entries:
        page_size = max(
            min(PAGE_GROWTH * num_read, (num_entries - num_read) / 2),
            num_candidates / 16,
        )
        page_ends.append(min(num_read + 1 + int(page_size), num_entries))
    return page_ends


def _downcast_integers(numbers: np.ndarray) -> np.ndarray:
    signed_bound = min(int(numbers.min(initial=0)), -1 - int(numbers.max(initial=0)))
    return numbers.astype(np.min_scalar_type(signed_bound))


class TopKResult(NamedTuple):
    """Top-k matches as parallel ``query``, ``candidate`` and ``score`` arrays.

    ``depths`` holds the number of entries each query read before meeting the stopping condition.
    """

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray
    depths: np.ndarray


def find_top_k(
    pages: list[Page], queries: np.ndarray, excluded: np.ndarray, k: int
) -> TopKResult:
    """Return each query's top ``k`` candidates that are not ``excluded``, breaking ties by index."""
    num_candidates, page_iter = excluded.shape[1], iter(pages)
    depth, depths = 0, np.full(len(queries), sum(len(page.values) for page in pages))

    def update_depths(page: Page, num_remaining: np.ndarray) -> None:
        nonlocal depth
        depth += len(page.values)
        np.minimum(depths, depth, out=depths, where=num_remaining <= k)

    # Scale by the candidate count and subtract each index so that no two candidates' bounds tie.
    weights = num_candidates * np.stack(
        [queries, -np.maximum(queries, 0), np.minimum(queries, 0)]
    )
    sums = np.empty((3, *excluded.shape), queries.dtype)
    sums[0] = -np.arange(num_candidates).astype(sums.dtype)
    sums[1:] = -weights[1:].sum(axis=2, keepdims=True)
    for page in page_iter:
        page.add_to_all(sums, weights)
        lower, upper = page.bounds(sums)
        lower[excluded] = -np.inf
        lower.partition(max(num_candidates - k, 0))
        is_viable = (upper >= lower[:, [max(num_candidates - k, 0)]]) & ~excluded
        update_depths(page, num_remaining := np.count_nonzero(is_viable, axis=1))
        if num_remaining.mean() <= max(k, SPARSE_SHARE * num_candidates):
            break

    query_idx, candidate_idx = np.nonzero(is_viable)
    sums = sums[:, query_idx, candidate_idx]
    for page in page_iter:
        page.add_to_pairs(sums, weights, query_idx, candidate_idx)
        lower, upper = page.bounds(sums)
        kth_idx = (
            lengths_to_offsets(num_remaining)[:-1] + np.minimum(num_remaining, k) - 1
        )
        keep_mask = upper >= lower[np.lexsort((-lower, query_idx))[kth_idx[query_idx]]]
        query_idx, candidate_idx, sums = (
            query_idx[keep_mask],
            candidate_idx[keep_mask],
            sums[:, keep_mask],
        )
        update_depths(
            page, num_remaining := np.bincount(query_idx, minlength=len(queries))
        )
    return TopKResult(
        query_idx, candidate_idx, (sums[0] + candidate_idx) // num_candidates, depths
    )
