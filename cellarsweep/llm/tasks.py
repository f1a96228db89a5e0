"""Helpers for running NumPy and Arrow code inside Spark tasks, on blocks of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.workspace import get_checkpoint_folder

# Approximate amount of text a task processes at a time. A longer text is never split.
BLOCK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "cellarsweep-tasks.zip"
_ship_package_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and limit the Arrow batch size, unless already configured.

    With Spark's 64 MB default, every running task holds several times that much off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Add this package to the path of the executors' Python workers, once per application."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            get_checkpoint_folder(spark) / f"code-{uuid.uuid4().hex}" / _ARCHIVE
        )
        archive_path.create(zip_buffer.getvalue())
        context.addPyFile(archive_path.full_uri())


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the workers.

    Unused Arrow memory is released after each partition so that idle workers do not retain it.
    """
    prepare_workers(rows.sparkSession)

    def compute_and_release_memory(batches: Batches) -> Batches:
        yield from compute(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(compute_and_release_memory, schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
) -> Column:
    """Apply ``compute`` as an Arrow UDF to each block of ``text``, which must not be null."""
    prepare_workers(spark)

    def compute_by_block(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [compute(texts[block]) for block in split_text_blocks(texts)]
        )
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(compute_by_block, returns)(text)


def split_text_blocks(*columns: pa.Array) -> list[slice]:
    """Split text columns with equal row counts into row slices of about ``BLOCK_BYTES``."""
    row_sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(row_sizes)[:-1] // BLOCK_BYTES)) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(row_sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
