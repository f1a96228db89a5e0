"""Intermediate tables on the cluster's shared storage.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``. Unlike cached blocks, these
tables survive executor loss and give Spark accurate size statistics for planning the next join.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cellarsweep.filesystem import Location

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folders: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. Only local mode may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cellarsweep-"))
    return Location(spark, context.getCheckpointDir())


def new_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the checkpoint folder for persistent output."""
    return get_checkpoint_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


class ScratchFolder(Location):
    """A unique folder for intermediate results. This library never deletes any other folders."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, new_folder(spark, purpose).uri)
        if (folders := _temporary_folders.get()) is not None:
            folders.append(self)

    def remove(self) -> None:
        self._file_system().delete(self._path(), True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Data needed afterwards must be written to a folder allocated before entering the block.
    """
    folders: list[ScratchFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files when it ends instead of waiting for garbage collection.

    A job that materializes every step then needs only enough local disk for its largest step.
    """
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``folder`` must not already exist."""
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder so they can be reused without recomputation."""
    return write_and_read(rows, ScratchFolder(rows.sparkSession, "table"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to materialize its result and drop its scratch and shuffle files."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: Any) -> DataFrame:
        folder = ScratchFolder(rows.sparkSession, "table")
        with temporary_tables(), short_lived_shuffles(rows.sparkSession):
            return write_and_read(step(rows, *args), folder)

    return wrapper


class IterationCheckpoint:
    """A checkpoint for iterative jobs that retains only the latest iteration's result."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which they may derive from."""
        folder = ScratchFolder(rows.sparkSession, "loop")
        materialized = write_and_read(rows, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized

    def replace_measured(
        self, rows: DataFrame, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like :meth:`replace`, but also evaluate the aggregate ``metric`` in the same pass."""
        observation = Observation()
        materialized = self.replace(rows.observe(observation, metric.alias("measure")))
        return materialized, observation.get["measure"]
