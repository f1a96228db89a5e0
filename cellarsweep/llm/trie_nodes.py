"""Assign ids to the nodes of a word trie without materializing the trie.

In sorted order, the words under a node are contiguous. Each task therefore scans one range
partition of the sorted words, keeps only the path to the current word, and allocates ids from its
own id space. A node that spans several partitions lies on the path to a boundary word, and those
few paths are assigned ids up front.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, islice, pairwise, tee
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.llm.tasks import Batches, map_batches
from cellarsweep.operators.key_ranges import KeyRanges

ROOT = 0
# Node ids in range n start at (n + 1) << _RANGE_SHIFT.
_RANGE_SHIFT = 40


class RangeBoundary(NamedTuple):
    """A boundary ``word`` between two ranges, and the node ids on its full ``path``."""

    word: str
    path: list[int]


def _common_prefix_length(left: str, right: str) -> int:
    return len(commonprefix((left, right)))


def build_range_boundaries(split_points: Sequence[str]) -> list[RangeBoundary]:
    """Build boundaries so that range ``n`` lies between boundaries ``n`` and ``n + 1``.

    The first and last boundaries contain only the root.
    """
    boundaries = [RangeBoundary("", [ROOT])]
    node_ids = count(ROOT + 1)
    for word in split_points:
        path = boundaries[-1].path[
            : _common_prefix_length(boundaries[-1].word, word) + 1
        ]
        boundaries.append(
            RangeBoundary(word, [*path, *islice(node_ids, len(word) + 1 - len(path))])
        )
    return [*boundaries, boundaries[0]]


def iter_range_paths(
    words: Iterable[str], range_id: int, boundaries: Sequence[RangeBoundary]
) -> Iterator[list[int]]:
    """Yield each sorted word's path in one range, up to the longest prefix a neighbour shares."""
    lower, upper = boundaries[range_id : range_id + 2]
    prev_word = lower.word
    path = lower.path
    node_ids = count((range_id + 1) << _RANGE_SHIFT)
    for word, next_word in pairwise(chain(words, [upper.word])):
        path = path[: _common_prefix_length(prev_word, word) + 1]
        path += upper.path[len(path) : _common_prefix_length(word, upper.word) + 1]
        path += islice(
            node_ids, max(0, _common_prefix_length(word, next_word) + 1 - len(path))
        )
        prev_word = word
        yield path


def with_trie_paths(words: DataFrame, word_col: str, output_col: str) -> DataFrame:
    """Add each distinct word's ``rank`` in code point order and its node ids from the root down.

    Two words share a node if and only if they share that prefix. A path may be truncated once no
    other word shares it. Ranks are increasing but not consecutive.
    """

    def append_paths(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        batches, lookahead = tee(chain([first_batch], batches))
        sorted_words = chain.from_iterable(
            batch[word_col].to_pylist() for batch in lookahead
        )
        paths = iter_range_paths(
            sorted_words, first_batch["range"][0].as_py(), boundaries.value
        )
        for batch in batches:
            path_array = pa.array(list(islice(paths, len(batch))), pa.list_(pa.int64()))
            yield batch.append_column(output_col, path_array)

    ranges = KeyRanges.of(words, word_col)
    boundaries = words.sparkSession.sparkContext.broadcast(
        build_range_boundaries(ranges.cuts)
    )
    ranked_df = ranges.arrange(words).withColumns(
        {"rank": F.monotonically_increasing_id(), "range": F.spark_partition_id()}
    )
    return map_batches(
        ranked_df, append_paths, f"{ranked_df.schema.toDDL()}, {output_col} array<long>"
    ).drop("range")
