"""Streaming jobs that keep search keys and tag lists up to date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarsweep.filesystem import Location
from cellarsweep.functions.names import key_source, unique_name_or_fallback
from cellarsweep.functions.text import is_blank
from cellarsweep.plans import wine
from cellarsweep.plans.feed import get_latest_events
from cellarsweep.plans.runs import backfill_catalog
from cellarsweep.sources import schemas
from cellarsweep.streaming.upserts import KeyedTableSpec, UpsertJob, start_writer


class BackfillJob:
    """Backfills missing keys and tag lists in incoming catalog rows and appends them to a table."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.table = folder / "catalog"

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = (
            backfill_catalog(stream)
            .writeStream.format("parquet")
            .option("path", self.table.uri)
        )
        return start_writer(writer, self.folder, every)

    def result(self) -> DataFrame:
        return self.folder.spark.read.schema(schemas.CATALOG).parquet(self.table.uri)


class KeyRebuildJob(UpsertJob):
    """Rebuilds keys as catalog rows arrive, updating a row once its name is no longer unique.

    Spark's streaming state holds the row count and the first row for each preferred name. Only that
    row can ever have had the name as a unique one, so a micro-batch never reads the stored keys.
    Assumes that each id arrives only once.
    """

    TABLES = {"keys": KeyedTableSpec(["id"], "id BIGINT, source STRING, after STRING")}

    def prepare(self, stream: DataFrame) -> DataFrame:
        names_df = stream.select(
            "id", "ws_name", wine.composed_name().alias("composed")
        )
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on retry.
        first_row = F.min(F.struct("arrived", "id", "composed"))
        first_per_name_df = (
            names_df.filter(~is_blank("ws_name"))
            .withColumn("arrived", F.current_timestamp())
            .groupBy("ws_name")
            .agg(first_row.alias("first"), F.count("*").alias("holders"))
            .select("first.id", "ws_name", "first.composed", "holders")
        )
        return names_df.unionByName(first_per_name_df, allowMissingColumns=True)

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        df = batch.groupBy("id", "ws_name", "composed").agg(
            F.max("holders").alias("holders")
        )
        is_shared = ~F.col("holders").eqNullSafe(1)
        source = key_source("ws_name", is_shared)
        key = unique_name_or_fallback("ws_name", is_shared, F.col("composed"))
        return {"keys": df.select("id", source.alias("source"), key.alias("after"))}

    def result(self) -> DataFrame:
        return wine.products(self.read("keys"))


class FeedMergeJob(UpsertJob):
    """Upserts change log events into a cleaned catalog, handling out-of-order events.

    Spark's streaming state holds the latest event per id, so a micro-batch never reads the catalog.
    """

    TABLES = {"catalog": KeyedTableSpec(["id"], f"{schemas.CATALOG}, event_id BIGINT")}

    def __init__(self, folder: Location, catalog: DataFrame):
        super().__init__(folder)
        self.catalog = catalog

    def initial_tables(self) -> Mapping[str, DataFrame]:
        return {"catalog": self.catalog}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_events(stream)

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        return {"catalog": wine.with_derived_columns(batch).drop("changed_at")}

    def result(self) -> DataFrame:
        return self.read("catalog")
