"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Queries and candidates are partitioned into blocks of bounded size. Each candidate block is indexed
once as sorted lists (see :mod:`cellarsweep.llm.sorted_lists`) and searched with every query block,
keeping the top k per query. The search terminates early for sparse or heavy-tailed vectors. Dense,
uniform vectors require scanning most of the lists before the bounds prune any candidates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cellarsweep.llm.sorted_lists import SortedLists, find_top_k
from cellarsweep.llm.tasks import prepare_workers
from cellarsweep.workspace import materialize_with_metric

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048

_QUERIES_PER_STEP = 32
_LONG = np.iinfo(np.int64)
_HITS = pa.schema(
    [(name, pa.int64()) for name in ("query_row", "query_id", "id", "score")]
)


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    width = lengths.max(initial=min_width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _sort_block(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("id")
    lists = SortedLists.of(
        candidates["id"].to_numpy(), _to_matrix(candidates["vector"])
    )
    return pa.table({"block": [key[0]], "lists": [lists.to_bytes()]})


def _search_block(
    queries: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not queries.num_rows or not block.num_rows:
        return _HITS.empty_table()
    lists = SortedLists.from_bytes(block["lists"][0].as_py())
    query_matrix = _to_matrix(queries["vector"], lists.width)[:, : lists.width]
    # Doubles are fast, and exact below 2 ** 53. Fall back to Python integers for larger values.
    max_abs_value = np.abs(lists.values, dtype=float).max(initial=1)
    score_bound = np.abs(query_matrix, dtype=float).sum(axis=1).max() * max_abs_value
    query_matrix = query_matrix.astype(
        float if (score_bound + 1) * len(lists.ids) < 2**52 else object
    )

    row_ids = queries["row"].to_numpy()
    query_ids = queries["id"].to_numpy()
    pages, hits = lists.pages(query_matrix.dtype), []
    for start in range(0, len(query_matrix), _QUERIES_PER_STEP):
        batch = slice(start, start + _QUERIES_PER_STEP)
        excluded = (query_ids[batch, None] == lists.ids) & exclude_self
        query_idx, hit_idx, scores, _ = find_top_k(
            pages, query_matrix[batch], excluded, k
        )
        scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        columns = [
            row_ids[batch][query_idx],
            query_ids[batch][query_idx],
            lists.ids[hit_idx],
            scores,
        ]
        hits.append(pa.record_batch(columns, schema=_HITS))
    return pa.Table.from_batches(hits)


def quantize(vector_col: str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to 64 bits, or to null if not finite."""

    def quantize_component(component: Column) -> Column:
        component = component.cast("double")
        return F.when(
            F.abs(component) < float("inf"), F.floor(component * float(scale))
        )

    return F.transform(vector_col, quantize_component)


def _assign_blocks(
    rows: DataFrame, key: str, vector_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a unique ``row`` id and a ``block``, and the number of blocks."""
    valid_df, row_count = materialize_with_metric(
        rows.select(F.col(key).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .filter(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .withColumn("row", F.monotonically_increasing_id()),
        F.count("*"),
    )
    num_blocks = max(1, -(-row_count // block_size))
    return (
        valid_df.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(num_blocks))),
        num_blocks,
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, <key>, score``.

    Vectors are integer arrays; see :func:`quantize`. Ties are broken by the smaller key, and a
    query with fewer than ``k`` candidates returns all of them. With ``exclude_self``, candidates
    that share the query's key are skipped. Rows with a null key, vector or component are dropped.
    Neither queries nor candidates are deduplicated. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. Other columns are ignored, and the result is empty if either input
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    query_df, num_query_blocks = _assign_blocks(
        queries, key, vector_col, QUERIES_PER_BLOCK
    )
    candidate_df, num_candidate_blocks = _assign_blocks(
        candidates, key, vector_col, CANDIDATES_PER_BLOCK
    )
    index_df = candidate_df.groupBy("block").applyInArrow(
        _sort_block, "block long, lists binary"
    )
    # A tile (query block x candidate block) is small but CPU-heavy, so assign tiles to tasks
    # round-robin rather than by size.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tiles = num_query_blocks * num_candidate_blocks
    num_tasks = min(num_tiles, max(4 * parallelism, shuffle_partitions))

    def group_by_tile(
        rows: DataFrame, first_tile: Column, count: int, step: int
    ) -> GroupedData:
        tile = F.explode(
            F.sequence(first_tile, first_tile + (count - 1) * step, F.lit(step))
        )
        task = (F.col("tile") % num_tasks).cast("int")
        tiled_df = rows.withColumn("tile", tile).withColumn("task", task)
        return tiled_df.repartitionById(num_tasks, "task").groupBy("task", "tile")

    hits = (
        group_by_tile(
            query_df, F.col("block") * num_candidate_blocks, num_candidate_blocks, 1
        )
        .cogroup(
            group_by_tile(
                index_df, F.col("block"), num_query_blocks, num_candidate_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k, exclude_self),
            ", ".join(f"{name} long" for name in _HITS.names),
        )
    )
    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (
        hits.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
