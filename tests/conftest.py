import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cellarsweep.filesystem import Location
from cellarsweep.operators import joins
from cellarsweep.queries.registry import discover_queries
from cellarsweep.session import build_session
from cellarsweep.sources.store import TableStore
from tests import invented_tables
from tests.support import SMALL_CATALOG, make_catalog_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def eager_splitting():
    """Lower the hot-key threshold and disable broadcasting so that small tables use salted joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SLICE", 3)
        patch.setattr(joins, "fits_broadcast", lambda table: False)
        yield


@pytest.fixture(scope="session")
def finished_queries() -> dict:
    return {}


@pytest.fixture(scope="module")
def results(request, spark, eager_splitting, finished_queries):
    """Query result futures for the module's test cases, keyed by ``(name, tables)``.

    The queries are small, so they run concurrently. Results are cached for the session.
    """

    def run_query(name: str, data_dir: str):
        return discover_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        for item in request.session.items:
            if item.module is request.module and "results" in item.fixturenames:
                name, tables = (
                    item.callspec.params[param] for param in ("name", "tables")
                )
                if (name, tables) not in finished_queries:
                    data_dir = request.getfixturevalue(tables)
                    finished_queries[name, tables] = pool.submit(
                        run_query, name, data_dir
                    )
        yield finished_queries
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return invented_tables.write(
        tmp_path_factory.mktemp("awkward"), invented_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return invented_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request) -> str:
    """The data folder from the fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def store(folder) -> TableStore:
    return TableStore(folder / "store")


@pytest.fixture
def catalog(spark):
    return make_catalog_df(spark, SMALL_CATALOG)
