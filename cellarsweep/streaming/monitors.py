"""Stateful streaming aggregations over the change log.

Late events must not be dropped, so there is no watermark and the state grows with the number
of events. Run these jobs with the RocksDB state store when the log is large.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location
from cellarsweep.functions.tags import distinct_lowercase_tags
from cellarsweep.functions.text import is_blank
from cellarsweep.operators.reshape import unnest
from cellarsweep.operators.vocabulary import TableVocabulary
from cellarsweep.plans import wine
from cellarsweep.streaming.arrivals import deduplicate_stream
from cellarsweep.streaming.upserts import KeyedTableSpec, UpsertJob

LATENESS_THRESHOLD = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


class DailyQualityJob(UpsertJob):
    """Counts, per UTC day, the events that are late, unmatched, or would produce no key or tags."""

    TABLES = {
        "days": KeyedTableSpec(
            ["change_date"],
            "change_date DATE, events BIGINT, late_events BIGINT,"
            " blank_ws_names BIGINT, keyless BIGINT, tagless BIGINT",
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Use epoch microseconds so the result does not depend on the session time zone.
        changed_micros = F.unix_micros("changed_at")
        received_micros = F.unix_micros("received_at")
        epoch_day = F.floor(
            changed_micros.cast("decimal(20)") / (timedelta(days=1) // _MICROSECOND)
        )
        quality_flags = {
            "late_events": received_micros - changed_micros
            > LATENESS_THRESHOLD // _MICROSECOND,
            "blank_ws_names": is_blank("ws_name"),
            "keyless": wine.all_names_blank(),
            "tagless": F.size("tags") == 0,
        }
        flagged_events = wine.with_tags(stream).select(
            "event_id",
            F.date_from_unix_date(epoch_day.cast("int")).alias("change_date"),
            *(flag.alias(name) for name, flag in quality_flags.items()),
        )
        return (
            deduplicate_stream(flagged_events, "event_id")
            .groupBy("change_date")
            .agg(
                F.count("*").alias("events"),
                *(F.count_if(name).alias(name) for name in quality_flags),
            )
        )

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        return {"days": batch}

    def result(self) -> DataFrame:
        return self.read("days")


class UnmappedTagsJob(UpsertJob):
    """Lists incoming tags missing from the vocabulary, with first- and last-seen timestamps.

    All tags are counted and filtered at read time, so vocabulary edits take effect immediately.
    """

    TABLES = {
        "tags": KeyedTableSpec(
            ["tag"],
            "tag STRING, events BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP",
        )
    }

    def __init__(self, folder: Location, vocabulary: TableVocabulary):
        super().__init__(folder)
        self.vocabulary = vocabulary

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.select("event_id", "changed_at", *wine.TAG_COLUMNS)
        events = deduplicate_stream(events, "event_id")
        return (
            unnest(
                events, distinct_lowercase_tags(wine.source_tags()), "tag", "changed_at"
            )
            .groupBy("tag")
            .agg(
                F.count("*").alias("events"),
                F.min("changed_at").alias("first_seen"),
                F.max("changed_at").alias("last_seen"),
            )
        )

    def changed_rows(self, batch: DataFrame) -> Mapping[str, DataFrame]:
        return {"tags": batch}

    def result(self) -> DataFrame:
        return self.read("tags").join(self.vocabulary.known_tags(), "tag", "left_anti")
