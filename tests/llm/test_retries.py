"""Results must be unchanged when tasks fail once after completing their work and are retried."""

import uuid

import pytest
from pyspark import TaskContext

from cellarsweep.llm import queries
from tests.support import to_multiset

# Queries that write files or derive row IDs from the position in the input.
QUERIES = [
    queries.token_file_round_trip,
    queries.packed_pieces,
    queries.document_shards,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.embedding_duplicates,
    queries.tokenizer_alignments,
]


def fail_first_attempts(spark, monkeypatch, marker_dir) -> None:
    """Fail the first attempt of each input read or mapInArrow task, writing a marker file for each."""
    dataframe_class = type(spark.range(0))
    read_input = queries.read_input
    map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_then_fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / uuid.uuid4().hex).touch()
                raise OSError("a failure that is made up for the test")

        return map_in_arrow(df, run_then_fail_once, schema)

    def flaky_read_input(*args):
        df = read_input(*args)
        return flaky_map_in_arrow(df, iter, df.schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)
    monkeypatch.setattr(queries, "read_input", flaky_read_input)


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_are_idempotent(
    spark, sample_tables, monkeypatch, tmp_path, query
):
    expected = to_multiset(query(spark, sample_tables))
    fail_first_attempts(spark, monkeypatch, tmp_path)
    assert to_multiset(query(spark, sample_tables)) == expected
    assert any(tmp_path.iterdir())
