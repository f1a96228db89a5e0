"""Range partitioning by key with precomputed boundaries.

``repartitionByRange`` evaluates its input an extra time to sample boundaries, and picks different
ones on each run. Precomputed boundaries only require reading the key column, can be shared by
several tables, and are stable across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.functions.columns import typed_literal

MIN_RANGES = 8
SAMPLES_PER_RANGE = 400
MAX_SAMPLE_SIZE = 2_000_000

_RANGE_COL = "_range"


class RowLayout(Enum):
    """How a table's rows are partitioned: as scanned, by key range, or arbitrarily."""

    AS_READ = auto()
    IN_RANGES = auto()
    SCATTERED = auto()


@dataclass(frozen=True)
class KeyRanges:
    """Range ``n`` covers ``cuts[n - 1] < key <= cuts[n]``. The first and last are open-ended."""

    key: str
    cuts: Sequence[int] | Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, num_ranges: int | None = None
    ) -> "KeyRanges":
        """Build up to ``num_ranges`` ranges of similar size; by default one per shuffle partition.

        The key must be a unique integer or string. A bounded sample is collected to the driver.
        """
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_count = num_ranges or max(MIN_RANGES, shuffle_partitions)
        stride = 1 + rows.count() // min(
            target_count * SAMPLES_PER_RANGE, MAX_SAMPLE_SIZE
        )
        sampled_keys = rows.select(key).filter(
            F.isnotnull(key) & (F.xxhash64(key) % stride == 0)
        )
        sample = sorted(value for (value,) in sampled_keys.collect())
        boundary_ranks = {
            len(sample) * i // target_count for i in range(1, target_count)
        } - {0}
        return cls(key, sorted({sample[rank - 1] for rank in boundary_ranks}))

    def number(self) -> Column:
        """Return the index of the range that contains a row's key, using binary search."""
        if not self.cuts:
            return F.lit(0)
        key_type = "string" if isinstance(self.cuts[0], str) else "long"
        boundaries = typed_literal(list(self.cuts), f"array<{key_type}>")
        steps = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            exceeds_boundary = F.get(boundaries, index + step - 1) < F.col(self.key)
            return F.when(exceeds_boundary, index + step).otherwise(index)

        # Coalesce makes the index non-nullable, so a join does not recompute it for a null check.
        return F.coalesce(F.aggregate(F.lit(steps), F.lit(0), advance), F.lit(0))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition so that range ``n`` is partition ``n``, and sort each partition by key."""
        partitioned = rows.repartitionById(len(self.cuts) + 1, self.number())
        return partitioned.sortWithinPartitions(self.key)


def join_by_key(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Join on ``key``. With ``ranges``, the join's shuffle also range-partitions the result."""
    if ranges is None:
        return rows.join(table, key, how)
    left, right = (
        side.withColumn(_RANGE_COL, ranges.number()).repartitionById(
            len(ranges.cuts) + 1, _RANGE_COL
        )
        for side in (rows, table)
    )
    return (
        left.join(right, [_RANGE_COL, key], how)
        .sortWithinPartitions(_RANGE_COL, key)
        .drop(_RANGE_COL)
    )
