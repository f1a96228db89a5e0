"""Track the data files of a catalog version, with min/max id statistics for each file.

Each version lists its files in a manifest, which may reference files written by earlier versions.
This lets id range reads skip irrelevant files and small updates rewrite only the affected ones.
The manifest has one entry per file, like the file index that Spark keeps for any scan.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarsweep.operators.key_ranges import KeyRanges
from cellarsweep.sources.store import VERSION_NAME, TableStore, Version

KEY = "id"

_MANIFEST = "files.json"


class CatalogFileStats(NamedTuple):
    """A file's min and max id, row count, and ``path`` relative to the store root."""

    low: int
    high: int
    rows: int
    path: str


def _path_in_store() -> Column:
    return F.regexp_extract("_metadata.file_path", f".*/({VERSION_NAME}/.*)", 1)


def collect_file_stats(df: DataFrame) -> list[CatalogFileStats]:
    """Collect statistics for each file in a store scan, in a single pass over the id column."""
    agg_exprs = (
        F.min(KEY).alias("low"),
        F.max(KEY).alias("high"),
        F.count("*").alias("rows"),
    )
    stats_df = df.groupBy(F.struct("_metadata.file_path").alias("_metadata")).agg(
        *agg_exprs
    )
    stats_rows = stats_df.select("low", "high", "rows", _path_in_store()).collect()
    return sorted(CatalogFileStats(*row) for row in stats_rows)


def write_manifest(version: Version, files: Iterable[CatalogFileStats]) -> None:
    (version.folder / _MANIFEST).create(
        json.dumps([file._asdict() for file in sorted(files)])
    )


def read_manifest(version: Version) -> list[CatalogFileStats] | None:
    if not version.has(_MANIFEST):
        return None
    return [
        CatalogFileStats(**entry)
        for entry in json.loads((version.folder / _MANIFEST).read_text())
    ]


@dataclass(frozen=True)
class FileSet:
    """A subset of the data files in ``store``, sorted by min id."""

    store: TableStore
    schema: StructType
    files: Sequence[CatalogFileStats]

    @property
    def is_clustered(self) -> bool:
        """Whether the files' id ranges are non-overlapping."""
        return all(
            file.high < next_file.low for file, next_file in pairwise(self.files)
        )

    def read(self, path_col: str | None = None) -> DataFrame:
        """Read the files, adding each row's file path as column ``path_col`` if specified."""
        root = self.store.root
        if self.files:
            paths = ((root / file.path).uri for file in self.files)
            df = root.spark.read.schema(self.schema).parquet(*paths)
            path_expr = _path_in_store()
        else:
            df = root.spark.createDataFrame([], self.schema).limit(0)
            path_expr = F.lit("")
        return df.withColumn(path_col, path_expr) if path_col else df

    def ranges(self) -> KeyRanges:
        """Return as many key ranges as files. If clustered, each file maps to its own range."""
        if self.is_clustered:
            return KeyRanges(KEY, [file.high for file in self.files[:-1]])
        return KeyRanges.of(self.read(), KEY, len(self.files))

    def meeting(self, start_id: int | None, end_id: int | None) -> "FileSet":
        """Return the files whose id ranges overlap ``start_id < id <= end_id``; None is unbounded."""
        return self._only(
            file
            for file in self.files
            if (start_id is None or start_id < file.high)
            and (end_id is None or file.low <= end_id)
        )

    def with_lowest(self, limit: int, start_id: int | None) -> "FileSet":
        """Return enough files to cover the lowest ``limit`` ids greater than ``start_id``."""
        for file in sorted(self.files, key=lambda file: file.high):
            limit -= file.rows if start_id is None or start_id < file.low else 0
            if limit <= 0:
                return self.meeting(start_id, file.high)
        return self.meeting(start_id, None)

    def holding(self, ids_df: DataFrame) -> "FileSet":
        """Return the files containing any id in ``ids_df``, pruning by id range first if clustered."""
        ids_df, candidates = ids_df.select(KEY), self
        if self.is_clustered:
            ranges_df = ids_df.select(self.ranges().number()).distinct()
            range_indices = {index for (index,) in ranges_df.collect()}
            candidates = self._only(
                file for i, file in enumerate(self.files) if i in range_indices
            )
        paths_df = (
            candidates.read("_path")
            .join(ids_df, KEY, "left_semi")
            .select("_path")
            .distinct()
        )
        paths = {path for (path,) in paths_df.collect()}
        return self._only(file for file in self.files if file.path in paths)

    def without(self, other: "FileSet") -> "FileSet":
        return self._only(set(self.files) - set(other.files))

    def _only(self, files: Iterable[CatalogFileStats]) -> "FileSet":
        return replace(self, files=sorted(files))
