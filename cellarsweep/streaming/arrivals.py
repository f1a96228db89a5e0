"""Streaming ingestion of Parquet files from a landing folder."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellarsweep.filesystem import Location
from cellarsweep.workspace import ScratchFolder


def read_landing_stream(
    landing: Location, schema: StructType | str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing`` or any of its subfolders."""
    reader = landing.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(landing.uri)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row no matter how late a duplicate arrives.

    Spark's streaming deduplication has no map-side step. Duplicates are therefore first dropped
    within each Arrow batch, which is stateless and prevents a hot key from overloading a single
    task.
    """

    # A nested function is pickled by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay a static table through a streaming job, split into several file deliveries.

    The job is started after each delivery and runs until it has caught up, as under a scheduler.
    Every delivery after the first is therefore processed by a restart from the job's checkpoint.
    """
    folder = ScratchFolder(df.sparkSession, "replay")
    backlog = folder / "backlog"
    landing = folder / "landing"
    delivery_id = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        backlog.uri
    )
    landing.make_folder()
    for index in range(num_deliveries):
        delivery = backlog / f"delivery={index}"
        if delivery.exists():
            delivery.move_to(landing / str(index))
        start_query(read_landing_stream(landing, df.schema)).awaitTermination()
    folder.remove()
