"""Parquet readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellarsweep.filesystem import Location
from cellarsweep.operators.vocabulary import TableVocabulary
from cellarsweep.sources import schemas


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Tables:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def catalog(self) -> DataFrame:
        return self._read("wine", schemas.CATALOG)

    def feed(self) -> DataFrame:
        return self._read("wine_feed", schemas.FEED)

    def edits(self) -> DataFrame:
        return self._read("wine_edits", schemas.EDITS)

    def import_lines(self) -> DataFrame:
        return self._read("wine_import", schemas.IMPORT_LINES)

    def lookups(self) -> DataFrame:
        return self._read("search_lookups", schemas.LOOKUPS)

    def pair_verdicts(self) -> DataFrame:
        return self._read("pair_reviews", schemas.PAIR_LABELS)

    def worker_ranges(self) -> DataFrame:
        return self._read("worker_ranges", schemas.WORKER_RANGES)

    def documents(self) -> DataFrame:
        return self._read("documents", schemas.DOCUMENTS)

    def synonyms(self) -> DataFrame:
        return self._read("tag_synonyms", schemas.SYNONYMS)

    def vocabulary(self) -> TableVocabulary:
        return TableVocabulary(
            self.synonyms(), self._read("tag_stop_list", schemas.STOP_LIST)
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        path = Location(self.spark, self.folder) / f"{name}.parquet"
        return read_table(self.spark, path.uri, schema)
