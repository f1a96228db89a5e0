"""Check that every query with DuckDB reference SQL returns exactly the same rows as that SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cellarsweep.queries.registry import discover_queries
from tests.support import assert_matches_sql

QUERIES = discover_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    result = results[name, tables].result()
    assert_matches_sql(result, get_reference_sql(name), request.getfixturevalue(tables))
