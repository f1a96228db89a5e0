import io
import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarsweep.llm.elias_fano import EliasFano
from cellarsweep.llm.token_files import TokenPart, read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    generate_fuzz_texts,
    make_edge_case_rows,
    unpack,
)
from tests.support import simulate_cluster, to_multiset, session_settings


def stored(values) -> EliasFano:
    return EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_any_sorted_sequence(values):
    sequence = stored(values)
    assert sequence.select(0, len(values)).tolist() == list(sequence) == values


def test_elias_fano_selects_ranges_and_uses_near_minimal_space():
    rng = random.Random(3)
    offsets = np.cumsum([int(rng.lognormvariate(6, 1.5)) for _ in range(20_000)])
    sequence = stored(offsets)
    for start, stop in [
        (0, 256),
        (255, 257),
        (256, 512),
        (700, 700),
        (19_999, 20_000),
        (3, 9_000),
    ]:
        assert sequence.select(start, stop).tolist() == offsets[start:stop].tolist()
    assert 8 * len(sequence.to_bytes()) / 20_000 < 2.2 + math.log2(offsets[-1] / 20_000)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))


def test_part_files_concatenate_in_key_order(spark, folder, tokenizer_path, encode):
    texts = generate_fuzz_texts(600)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    docs_df = documents(spark, [(3 * n, text) for n, text in enumerate(texts)])
    with simulate_cluster(spark), session_settings(spark, small_batch_conf):
        manifest_df = write_token_files(
            docs_df, folder, tokenizer_path, 0, tokens_per_part=700
        )
    parts = [row.part for row in manifest_df.orderBy("start").collect()]
    assert len(parts) > 4

    expected = [[*encode(text), 0] for text in texts]
    all_ids = np.concatenate(
        [np.fromfile(f"{folder.uri}/{part}.ids", "<u2") for part in parts]
    )
    assert all_ids.tolist() == sum(expected, [])
    rows = sorted(read_token_files(folder).collect())
    assert [unpack(row.ids) for row in rows] == expected
    assert [all_ids[row.start :][: row.n_tokens].tolist() for row in rows] == expected

    first_part = TokenPart(folder.uri, parts[0])
    assert [first_part[i].tolist() for i in first_part.positions_of(3 * 17)] == [
        expected[17]
    ]
    assert not first_part.positions_of(3 * 17 + 1)


def test_writes_all_edge_case_rows(odd_docs, folder, tokenizer_path, encode):
    write_token_files(odd_docs, folder / "with space", tokenizer_path, end_id=70_000)
    rows = read_token_files(folder / "with space").orderBy("start").collect()
    expected = [
        (key, [*encode(text), 70_000]) for key, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset((row.doc_id, unpack(row.ids)) for row in rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        5,
        5,
        5,
        7,
        8,
        9,
        10,
        2**63 - 1,
    ]
    assert [row.start + row.n_tokens for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]


def test_empty_dataset_is_readable_and_not_overwritten(no_docs, folder, tokenizer_path):
    assert write_token_files(no_docs, folder, tokenizer_path, 0).count() == 0
    assert read_token_files(folder).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, folder, tokenizer_path, 0)


def test_ignores_orphan_files_and_detects_truncated_files(
    spark, folder, tokenizer_path
):
    part = (
        write_token_files(documents(spark, [(1, "a b")]), folder, tokenizer_path, 0)
        .first()
        .part
    )
    Path(folder.uri, "00000000-000000-lost.ids").write_bytes(b"\1")
    assert read_token_files(folder).count() == 1
    Path(folder.uri, f"{part}.ids").write_bytes(b"\0\0")
    with pytest.raises(OSError, match="shorter"):
        TokenPart(folder.uri, part)[0]
