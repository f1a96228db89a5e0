"""Binary token files with Elias-Fano encoded document boundaries.

A dataset is a folder of parts plus a Parquet table, ``manifest``, that lists them in order:

* ``<part>.ids`` holds the concatenated token ids of its documents, as little-endian unsigned
  integers of two bytes, or four if the vocabulary requires it. It has no header, so a trainer can
  memory-map it directly.
* ``<part>.index`` holds a header and two Elias-Fano sequences: the documents' offsets into the
  ids, and their keys. Together they take about two bytes per document, compared with sixteen for
  64-bit tables.

Every task attempt writes to unique file names and the manifest is written last, so parts orphaned
by a failed or retried task are never read.
"""

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.filesystem import Location
from cellarsweep.llm.columns import text_or_empty
from cellarsweep.llm.elias_fano import EliasFano
from cellarsweep.llm.tasks import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    split_text_blocks,
)
from cellarsweep.llm.tokenizing import (
    ID_TYPE,
    load_tokenizer,
    read_tokenizer_definition,
    worker_encoder,
)
from cellarsweep.operators.ordered import split_into_chunks, with_preceding_totals
from cellarsweep.workspace import materialize, temporary_tables, write_and_read

TOKENS_PER_PART = 1 << 27

_TOKENS_PER_READ = 1 << 21
_MAGIC = b"EFTOKEN1"
# Header fields: magic bytes, bytes per id, and the number of leading documents with a null key.
_HEADER = struct.Struct("<8sBI")

# A block of encoded documents: keys, concatenated token ids, and document offsets into the ids.
_Encoded = tuple[pa.Array, np.ndarray, np.ndarray]


def _open_filesystem(uri: str) -> fs.FileSystem:
    """Return a filesystem rooted at a Hadoop-style URI, for use in a task or a training loop."""
    if uri.startswith(("file:", "/")):
        return fs.SubTreeFileSystem(uri.removeprefix("file:"), fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, file_system)


class TokenPart:
    """Random-access reader for the documents in one part."""

    def __init__(self, folder_uri: str, part: str):
        self._folder = _open_filesystem(folder_uri)
        self._part = part
        with self._folder.open_input_file(f"{part}.index") as index_file:
            magic, id_bytes, self._keyless = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{part}.index is not a token index")
            self.offsets = EliasFano.read(index_file)
            self._keys = EliasFano.read(index_file)
        self._id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position`` in this part."""
        return self.read_ids(*self.offsets.select(position, position + 2))

    def positions_of(self, key: int) -> range:
        """Return the positions of the documents with this key, or an empty range if none match."""
        start = bisect_left(self._keys, key)
        stop = bisect_right(self._keys, key)
        return range(self._keyless + start, self._keyless + stop)

    def keys(self) -> pa.Array:
        non_null_keys = pa.array(self._keys.select(0, len(self._keys)))
        return pa.concat_arrays([pa.nulls(self._keyless, pa.int64()), non_null_keys])

    def read_ids(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        with self._folder.open_input_file(f"{self._part}.ids") as file:
            ids = np.frombuffer(
                file.read_at((stop - start) * width, start * width), self._id_type
            )
        if len(ids) != stop - start:
            raise OSError(f"{self._part}.ids is shorter than its index says")
        return ids


def _write_part(
    file_system: fs.FileSystem,
    part: str,
    blocks: Iterator[_Encoded],
    id_bytes: int,
    tokens_per_part: int,
) -> dict:
    """Write blocks until the part is full or the input is exhausted; return its manifest entry."""
    keys, lengths, n_tokens = [], [], 0
    with file_system.open_output_stream(f"{part}.ids") as file:
        for block_keys, ids, offsets in blocks:
            file.write(ids.astype(f"<u{id_bytes}"))
            # Copy the keys, since a slice would keep its whole batch of texts in memory.
            keys.append(pa.concat_arrays([block_keys]))
            lengths.append(np.diff(offsets))
            n_tokens += len(ids)
            if n_tokens >= tokens_per_part:
                break
    keys = pa.concat_arrays(keys)
    with file_system.open_output_stream(f"{part}.index") as file:
        file.write(_HEADER.pack(_MAGIC, id_bytes, keys.null_count))
        file.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
        file.write(EliasFano.encode(keys.drop_null().to_numpy()).to_bytes())
    return {
        "part": part,
        "n_docs": len(keys),
        "n_tokens": n_tokens,
        "last_key": keys[-1].as_py(),
    }


def _sort_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    # The two tiebreakers spread a hot key across partitions and keep the order stable on retry.
    sort_cols = ["key", "text_hash", "origin"]
    return (
        docs.select(
            F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text")
        )
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", "text")
    )


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    tokens_per_part: int = TOKENS_PER_PART,
) -> DataFrame:
    """Encode each full text, append ``end_id``, and write the ids in ascending ``key`` order.

    Returns the manifest: ``part, start, n_docs, n_tokens, last_key``, where ``start`` is the number
    of ids in all earlier parts. A part is closed once it reaches ``tokens_per_part`` ids; documents
    are never split. A null text is treated as empty and encodes to just ``end_id``. Null keys sort
    first. Rows with duplicate keys are all written, ordered by text hash. Other columns are
    ignored, and empty input gives an empty manifest. Raises ``FileExistsError`` if the folder
    already has a manifest.
    """
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder.uri} already holds token files")
    definition = read_tokenizer_definition(tokenizer_path)
    max_id = max(end_id, *load_tokenizer(definition).get_vocab().values())
    id_bytes = 2 if max_id < 1 << 16 else 4
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(definition)
    folder.make_folder()
    folder_uri = folder.full_uri()

    def write_partition(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_bc.value)
        partition_id = TaskContext.get().partitionId()
        blocks = (
            (batch["key"][block], *encoder.encode(batch["text"][block], end_id))
            for batch in batches
            for block in split_text_blocks(batch["text"])
        )
        long_fields = [
            (name, pa.int64()) for name in ("n_docs", "n_tokens", "last_key")
        ]
        for part_index, first_block in enumerate(blocks):
            part = f"{partition_id:08d}-{part_index:06d}-{uuid.uuid4().hex[:12]}"
            entry = _write_part(
                _open_filesystem(folder_uri),
                part,
                chain([first_block], blocks),
                id_bytes,
                tokens_per_part,
            )
            yield pa.RecordBatch.from_pylist(
                [entry], pa.schema([("part", pa.string()), *long_fields])
            )

    entry_schema = "part string, n_docs long, n_tokens long, last_key long"
    with temporary_tables():
        parts_df = materialize(
            map_batches(_sort_by_key(docs, key, text), write_partition, entry_schema)
        )
        offsets_df = with_preceding_totals(
            split_into_chunks(parts_df, [], ["part"]),
            [],
            ["part"],
            start=(F.sum, F.col("n_tokens")),
        )
        manifest_df = offsets_df.fillna(0, "start").select(
            "part", "start", *parts_df.columns[1:]
        )
        return write_and_read(manifest_df, folder / "manifest")


def read_token_files(folder: Location, key: str = "doc_id") -> DataFrame:
    """Return each stored document's ``key``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary of little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    spark = folder.spark
    folder_uri = folder.full_uri()

    def read_part(name: str, part_offset: int) -> Batches:
        part = TokenPart(folder_uri, name)
        keys = part.keys()
        offsets = part.offsets.select(0, len(part) + 1)
        split_points = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_READ)) + 1
        for start, stop in pairwise([0, *split_points.tolist(), len(part)]):
            bounds = offsets[start : stop + 1]
            ids = to_binary_array(
                part.read_ids(bounds[0], bounds[-1]).astype(ID_TYPE), bounds - bounds[0]
            )
            columns = [
                keys[start:stop],
                part_offset + bounds[:-1],
                np.diff(bounds),
                ids.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, names=["key", "start", "n_tokens", "ids"])

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_part(entry["part"], entry["start"])

    manifest_df = spark.read.schema("part string, start long").parquet(
        (folder / "manifest").uri
    )
    # Each manifest row is tiny but expands to a whole part, so use one partition per row.
    repartitioned_df = manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "part"
    )
    documents_df = map_batches(
        repartitioned_df,
        read_partition,
        "key long, start long, n_tokens long, ids binary",
    )
    return documents_df.withColumnRenamed("key", key)
