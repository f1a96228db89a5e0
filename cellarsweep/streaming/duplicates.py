"""Streaming jobs that detect duplicates in the change log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarsweep.filesystem import Location
from cellarsweep.functions.text import is_blank
from cellarsweep.operators.joins import salted_join
from cellarsweep.operators.reshape import union_all
from cellarsweep.operators.selection import filter_complete_keys
from cellarsweep.plans.feed import EVENT_ORDER, get_latest_events
from cellarsweep.plans.wine import GROUP_KEY
from cellarsweep.sources.parts import PartitionedTable
from cellarsweep.sources.store import TableStore, Version
from cellarsweep.streaming.upserts import KeyedTableSpec, UpsertJob
from cellarsweep.workspace import materialize

_GROUP_COLUMNS = ", ".join(f"{name} STRING" for name in GROUP_KEY)


class DuplicateGroupsJob(UpsertJob):
    """Incrementally maintains the size of each duplicate group as products change groups.

    ``members`` stores each product's current group, so a batch updates only the affected groups.
    """

    TABLES = {
        "members": KeyedTableSpec(
            ["id"],
            f"id BIGINT, {_GROUP_COLUMNS}, changed_at TIMESTAMP, event_id BIGINT",
            looked_up=True,
        ),
        "groups": KeyedTableSpec(
            GROUP_KEY,
            f"{_GROUP_COLUMNS}, cnt BIGINT",
            looked_up=True,
            keep_if="cnt > 0",
        ),
    }

    def __init__(self, folder: Location, catalog: DataFrame):
        super().__init__(folder)
        self.catalog = catalog

    def initial_tables(self) -> Mapping[str, DataFrame]:
        members = self.catalog.select("id", *GROUP_KEY)
        return {"members": members, "groups": _sum_counts(_to_count_deltas(members, 1))}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", *EVENT_ORDER, *GROUP_KEY)

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        events = materialize(get_latest_events(batch, GROUP_KEY))
        updates = materialize(
            _filter_newer_events(events, self.read("members", only=events))
        )
        deltas = _sum_counts(
            _to_count_deltas(updates, 1), _to_count_deltas(updates.select("old.*"), -1)
        )
        deltas = materialize(deltas.filter(F.col("cnt") != 0))
        return {
            "members": updates.drop("old"),
            "groups": _sum_counts(deltas, self.read("groups", only=deltas)),
        }

    def result(self) -> DataFrame:
        return self.read("groups").filter(F.col("cnt") > 1)


def _filter_newer_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the events (one per id) newer than the stored row, with that row attached as ``old``.

    Nulls sort first, so an event always counts as newer if the row is missing or has no prior event.
    """
    old_rows = stored.select("id", F.struct(*stored.columns).alias("old"))
    stored_order = F.struct(*(f"old.{name}" for name in EVENT_ORDER))
    return events.join(old_rows, "id", "left").filter(
        F.struct(*EVENT_ORDER) > stored_order
    )


def _to_count_deltas(df: DataFrame, delta: int) -> DataFrame:
    delta_col = F.lit(delta).cast("long").alias("cnt")
    return filter_complete_keys(df, GROUP_KEY).select(*GROUP_KEY, delta_col)


def _sum_counts(*counts: DataFrame) -> DataFrame:
    return union_all(counts).groupBy(*GROUP_KEY).agg(F.sum("cnt").alias("cnt"))


class DuplicateAlertsJob(UpsertJob):
    """Appends one alert for each event that gives a product a preferred name already in use.

    The catalog's names and their counts are persisted once, when the job first starts.
    """

    TABLES = {
        "alerts": KeyedTableSpec(
            ["event_id"],
            "event_id BIGINT, id BIGINT, ws_name STRING, holders BIGINT, first_holder BIGINT",
            looked_up=True,
        )
    }

    def __init__(self, folder: Location, catalog: DataFrame):
        super().__init__(folder)
        self.catalog = catalog
        self.filed_names = TableStore(folder / "names")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.filed_names.current() is None:
            names = self.catalog.filter(~is_blank("ws_name")).select("id", "ws_name")
            aggregates = F.count("*").alias("holders"), F.min("id").alias(
                "first_holder"
            )
            with self.filed_names.draft() as version:
                _product_names_table(version).write(names)
                _name_counts_table(version).write(
                    names.groupBy("ws_name").agg(*aggregates)
                )
        return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_blank("ws_name")).select("event_id", "id", "ws_name")

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        # Check each distinct (product, name) pair once, however many events contain it.
        join_keys = ["id", "ws_name"]
        version = self.filed_names.require_current()
        events = materialize(batch.distinct())
        product_names, name_counts = (
            get_table(version).read(around=events)
            for get_table in (_product_names_table, _name_counts_table)
        )
        renames = (
            events.select(*join_keys)
            .distinct()
            .join(product_names, join_keys, "left_anti")
        )
        conflicts = salted_join(
            renames, name_counts, ["ws_name"], spread_by="id", like=events
        )
        alerts = materialize(
            salted_join(events, conflicts, join_keys, spread_by="event_id")
        )
        return {
            "alerts": alerts.join(
                self.read("alerts", only=alerts), "event_id", "left_anti"
            )
        }

    def result(self) -> DataFrame:
        return self.read("alerts")


def _product_names_table(version: Version) -> PartitionedTable:
    return PartitionedTable(version.folder / "own", ["id"], "id BIGINT, ws_name STRING")


def _name_counts_table(version: Version) -> PartitionedTable:
    schema = "ws_name STRING, holders BIGINT, first_holder BIGINT"
    return PartitionedTable(version.folder / "holders", ["ws_name"], schema)
