"""A versioned store that publishes a run's tables atomically.

Each run writes a new version folder and then commits it with a small numbered pointer file.
Readers follow the highest number, so they never see partial output, and a failed run needs no
cleanup before a retry. Each number can be claimed only once, so a run fails if a concurrent run
commits first. Nothing is overwritten or deleted: a run may read the version it replaces, and old
version folders remain until the owner's retention policy expires them.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellarsweep.filesystem import Location

log = logging.getLogger(__name__)

# Pattern for version folder names: the version number and a random suffix unique to each attempt.
VERSION_NAME = "v[0-9]{10}-[0-9a-f]{12}"
# Every version is retained, so compression ratio matters more than write speed.
COMPRESSION = "zstd"


class StaleVersionError(RuntimeError):
    """The version that a run started from is no longer the current one."""


@dataclass(frozen=True)
class Version:
    """The tables of one run, each in a subfolder."""

    number: int
    folder: Location

    @property
    def name(self) -> str:
        return self.folder.uri.rpartition("/")[2]

    def write(
        self,
        name: str,
        df: DataFrame,
        rows_per_file: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Write a table. The ``partition_by`` column splits the files and is not stored in them."""
        writer = df.write.options(
            **{"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        writer.parquet(
            (self.folder / name).uri, partitionBy=partition_by, compression=COMPRESSION
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(schema) if schema else reader).parquet(
            (self.folder / name).uri
        )

    def has(self, name: str) -> bool:
        return (self.folder / name).exists()


@dataclass(frozen=True)
class TableStore:
    """A folder of versions, numbered from 0 without gaps."""

    root: Location

    def next_number(self) -> int:
        """Find the next version number by exponential search, avoiding a directory listing."""

        def is_unused(number: int) -> bool:
            return not self._pointer(number).exists()

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def history(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return map(self.version, reversed(range(self.next_number())))

    def version(self, number: int) -> Version:
        if not self._pointer(number).exists():
            raise FileNotFoundError(f"{self.root.uri} has no version {number}")
        return Version(number, self.root / self._pointer(number).read_text())

    def current(self) -> Version | None:
        return next(self.history(), None)

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root.uri}")
        return version

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the current version."""
        return self.require_current().read(name, schema)

    @contextmanager
    def draft(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and publish it if the block exits without an error.

        A run based on a version it read earlier should pass that version's ``number`` plus one.
        """
        if number is None:
            number = self.next_number()
        self._require_next(number)
        name = f"v{number:010d}-{uuid.uuid4().hex[:12]}"
        version = Version(number, self.root / name)
        yield version
        # Write to a temporary path and then rename, so that readers never see an empty pointer.
        temp_pointer = version.folder / "_pointer"
        temp_pointer.create(name)
        (self.root / "published").make_folder()
        self._require_next(number)
        temp_pointer.move_to(self._pointer(number))
        log.info("published %s", version.folder.uri)

    def publish(self, **tables: DataFrame) -> Version:
        """Publish these tables as a new version that supersedes the current one."""
        with self.draft() as version:
            for name, df in tables.items():
                version.write(name, df)
        return version

    def _pointer(self, number: int) -> Location:
        return self.root / "published" / f"{number:010d}"

    def _require_next(self, number: int) -> None:
        if number != self.next_number():
            raise StaleVersionError(
                f"another run published in {self.root.uri} in the meantime"
            )
