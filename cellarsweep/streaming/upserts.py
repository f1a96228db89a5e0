"""Base class for streaming jobs that upsert into keyed Parquet tables with exactly-once semantics.

Each micro-batch commits only its changed rows, as one store version. Readers merge these deltas
with the latest snapshot (merge-on-read), and they are periodically compacted into a new snapshot.
The version number is derived from the batch ID, so a batch that Spark replays after a crash is
detected and skipped.

A key lookup reads the recent deltas and only the snapshot partitions that the requested keys
map to.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellarsweep.filesystem import Location
from cellarsweep.operators.reshape import union_all
from cellarsweep.sources.parts import PartitionedTable
from cellarsweep.sources.store import TableStore, Version
from cellarsweep.workspace import temporary_tables

BATCHES_PER_FULL_COPY = 32


class KeyedTableSpec(NamedTuple):
    """A table's schema and its non-null primary key columns.

    Snapshots are partitioned by key if ``looked_up`` is set, and retain only rows that match
    the ``keep_if`` predicate.
    """

    keys: Sequence[str]
    schema: str
    looked_up: bool = False
    keep_if: str = "true"


def start_writer(
    writer: DataStreamWriter, folder: Location, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if unset."""
    triggered = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered.option("checkpointLocation", (folder / "checkpoint").uri).start()


class UpsertJob(ABC):
    """Base upsert job. Subclasses declare ``TABLES`` and compute each batch's changes to them."""

    TABLES: ClassVar[Mapping[str, KeyedTableSpec]]

    def __init__(self, folder: Location):
        self.folder = folder
        self.store = TableStore(folder / "tables")

    def initial_tables(self) -> Mapping[str, DataFrame]:
        """Return the initial contents of all tables, if any. Omitted columns are read as null."""
        return {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Only this step can prune source columns."""
        return stream

    @abstractmethod
    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        """Return the rows to upsert into each table. Keys must be unique."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.store.current() is None:
            with self.store.draft(0) as version:
                for name, rows in self.initial_tables().items():
                    self._write_full_copy(version, name, rows)
        writer = self.prepare(stream).writeStream.outputMode("update")
        return start_writer(writer.foreachBatch(self.apply_batch), self.folder, every)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_version = batch_id + 1
        next_version = self.store.next_number()
        if batch_version < next_version - 1:
            raise RuntimeError(
                f"the tables in {self.folder.uri} are ahead of the checkpoint"
            )
        if batch_version < next_version:
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with self.store.draft(batch_version) as version, temporary_tables():
            for name, rows in self.changed_rows(batch).items():
                version.write(f"delta/{name}", rows)
            if batch_version % BATCHES_PER_FULL_COPY == 0:
                for name, spec in self.TABLES.items():
                    delta = version.read(f"delta/{name}", spec.schema)
                    unchanged = self.read(name).join(
                        delta, list(spec.keys), "left_anti"
                    )
                    self._write_full_copy(version, name, delta.unionByName(unchanged))

    def _write_full_copy(self, version: Version, name: str, rows: DataFrame) -> None:
        spec = self.TABLES[name]
        if spec.looked_up:
            self._full_copy(version, name).write(rows.filter(spec.keep_if))
        else:
            version.write(f"full/{name}", rows.filter(spec.keep_if))

    def _full_copy(self, version: Version, name: str) -> PartitionedTable:
        spec = self.TABLES[name]
        return PartitionedTable(version.folder / "full" / name, spec.keys, spec.schema)

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows. For ``looked_up`` tables, ``only`` can filter by key."""
        keys = list(self.TABLES[name].keys)
        schema = self.TABLES[name].schema
        snapshot = self.folder.spark.createDataFrame([], schema).limit(0)
        deltas = [snapshot.withColumn("_version", F.lit(0))]
        for version in self.store.history():
            if version.has("full"):
                snapshot = self._full_copy(version, name).read(around=only)
                break
            if version.has("delta"):
                delta = version.read(f"delta/{name}", schema)
                deltas.append(delta.withColumn("_version", F.lit(version.number)))

        updates = union_all(deltas)
        if only is not None:
            snapshot, updates = (
                df.join(only, keys, "left_semi") for df in (snapshot, updates)
            )
        latest_row = F.max_by(F.struct(*snapshot.columns), "_version").alias("row")
        latest_updates = updates.groupBy(*keys).agg(latest_row).select("row.*")
        return snapshot.join(updates, keys, "left_anti").unionByName(latest_updates)
