"""A table hash-partitioned by key, so that a lookup reads only the partitions it needs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location

ROWS_PER_PART = 8_192
# Larger tables get larger partitions, which bounds the file count and the list of paths to read.
MAX_PARTS = 65_536

_COUNT_FILE = "_parts"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table in ``folder`` with the given ``schema``, hash-partitioned by ``keys``."""

    folder: Location
    keys: Sequence[str]
    schema: str

    def write(self, rows: DataFrame) -> None:
        num_partitions = min(MAX_PARTS, max(1, math.ceil(rows.count() / ROWS_PER_PART)))
        partitioned_df = rows.withColumn(
            "part", self._part(num_partitions)
        ).repartition("part")
        partitioned_df.write.partitionBy("part").parquet(self.folder.uri)
        (self.folder / _COUNT_FILE).create(str(num_partitions))

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the partitions that the keys in ``around`` hash to.

        Passing ``around`` triggers a Spark job to find those partitions.
        """
        spark = self.folder.spark
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        if around is None:
            return reader.parquet(self.folder.uri)
        part_id = self._part(int((self.folder / _COUNT_FILE).read_text()))
        folders = (
            self.folder / f"part={n}"
            for (n,) in around.select(part_id).distinct().collect()
        )
        paths = [folder.uri for folder in folders if folder.exists()]
        return (
            reader.parquet(*paths)
            if paths
            else spark.createDataFrame([], self.schema).limit(0)
        )

    def _part(self, num_partitions: int) -> Column:
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)),
            F.lit(num_partitions),
        )
