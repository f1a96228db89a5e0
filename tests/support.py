"""Shared test data, DataFrame builders and comparison helpers."""

from collections import Counter
from contextlib import contextmanager, nullcontext, suppress
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cellarsweep import workspace
from tests.invented_tables import SCHEMAS, arrow_schema

DELETED_AT = datetime(2024, 1, 1, tzinfo=UTC)

_COLUMNS = (
    "id",
    "winery_name",
    "name",
    "ws_name",
    "ws_url",
    "deleted_at",
    "text_search",
)
SMALL_CATALOG = [
    dict(zip(_COLUMNS, row))
    for row in [
        (0, "Zero", "Red", "Shared Zero", "u0", None, None),
        (1, "Alder", "Brut", "  Alder   Brut NV ", "u1", None, None),
        (2, "Birch", "Reserve 2018", "Birch Reserve", "u2", None, "Birch Reserve"),
        (3, "Birch", "BIRCH  Reserve 2019", "Birch Reserve", "u2", DELETED_AT, None),
        (4, "Cedar", "Rouge", "Cedar Cuvée", "u3", None, None),
        (5, "Cedar", "Blanc", "Cedar Cuvée", "u3", None, "Cedar Blanc"),
        (6, "Cedar", "", "Cedar Cuvée", "u3", None, ""),
        (7, "Cedar", "Rosé", "Cedar Cuvée", None, None, None),
        (8, "Dune", "Syrah", None, None, None, None),
        (9, " ", "", "", "u4", None, "old"),
        (10, " ", "Merlot", "", "u4", None, None),
        (11, None, "Brut", "\t", "u5", None, None),
        (12, "Elm", "One", "Elm  Estate", "u6", None, None),
        (13, "Elm", "Two", "Elm Estate", "u6", None, None),
        (14, "Fir", "White", "Shared Zero", "u7", None, None),
    ]
]


def table(spark, schema: str, records):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    pa_schema = arrow_schema(schema)
    dicts = [
        row if isinstance(row, dict) else dict(zip(pa_schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(dicts, pa_schema))


def make_catalog_df(spark, records):
    return table(spark, SCHEMAS["wine"], records)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(records) -> Counter:
    """Convert a DataFrame, Arrow table or list of tuples to an unordered multiset of rows."""
    if hasattr(records, "toArrow"):
        records = records.toArrow()
    if isinstance(records, pa.Table):
        records = zip(*(column.to_pylist() for column in records.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in records)


def collect_by_key(df, key: str, value: str) -> dict:
    pairs = df.select(key, value).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.select("id").collect())


def evaluate(spark, expression, *columns) -> list:
    """Evaluate ``expression`` on string columns ``a``, ``b``, etc., preserving input row order."""
    names = "abc"[: len(columns)]
    schema = "n BIGINT, " + ", ".join(f"{name} STRING" for name in names)
    df = table(spark, schema, zip(range(len(columns[0])), *columns)).repartition(2)
    return [value for _, value in sorted(df.select("n", expression(*names)).collect())]


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    for actual_type, expected_type in zip(result.schema.types, expected.schema.types):
        assert actual_type.id == expected_type.id
    assert to_multiset(result) == to_multiset(expected)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def simulate_cluster(spark):
    """Disable partition coalescing and auto-broadcast joins so small data stays distributed."""
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def measure_shuffle_bytes(spark, job) -> tuple[list, int]:
    """Run ``job()`` on a simulated cluster and return its rows and the shuffle bytes written."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/*.data")
        }

    existing_files = list_shuffle_files()
    with simulate_cluster(spark), patch.object(
        workspace, "short_lived_shuffles", nullcontext
    ):
        result_df = job()
        rows = result_df.collect()
    shuffle_bytes = 0
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up the shuffle files of a completed stage at any time.
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes
