import re
from dataclasses import replace

import pytest

from cellarsweep.operators.changes import split_rejects, write_updates
from cellarsweep.plans.runs import run_key_job
from cellarsweep.plans.search_keys import rebuild_search_keys, repair_duplicate_keys
from cellarsweep.sources.jdbc import MYSQL, ColumnType, Database, Transaction
from tests.support import ids, table

CHANGES = "id BIGINT, after STRING"


def test_url_selects_dialect_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    database = Database(
        spark, "jdbc:mysql://db.example/cellar", {"password": "not-a-secret"}
    )
    assert database.dialect is MYSQL
    assert database.dialect.quoted("odd`name") == "`odd``name`"
    assert "not-a-secret" not in repr(database)


def test_mysql_defaults_to_timeouts_and_utf8mb4_unless_overridden(spark):
    # The URL is a dummy test value.
    settings = Database(
        spark, "jdbc:mysql://db.example/cellar", {"socketTimeout": "0"}
    ).settings()
    assert "utf8mb4" in settings["createTableOptions"]
    timeout_options = (
        "connectTimeout",
        "sessionVariables",
        "queryTimeout",
        "socketTimeout",
    )
    assert [settings[name] for name in timeout_options] == [
        "10000",
        "net_read_timeout=30",
        "120",
        "0",
    ]


@pytest.fixture
def updates(monkeypatch) -> list[tuple[int, int]]:
    """Record the Derby transaction id and affected row count of each UPDATE statement."""

    def execute_and_record(transaction, statement):
        row_count = original_execute(transaction, statement)
        if statement.startswith("UPDATE"):
            xid_query = "SELECT XID FROM SYSCS_DIAG.TRANSACTION_TABLE WHERE SQL_TEXT IS NOT NULL"
            recorded_updates.append((*transaction.numbers(xid_query), row_count))
        return row_count

    recorded_updates = []
    original_execute = Transaction.execute
    monkeypatch.setattr(Transaction, "execute", execute_and_record)
    return recorded_updates


@pytest.mark.parametrize(
    "type_name, size, refused",
    [
        ("VARCHAR", 86, [3]),
        ("TINYTEXT", 63, [1, 2]),
        ("LONGTEXT", 2**29, []),
        ("JSON", 9, []),
    ],
)
def test_mysql_length_limit_uses_characters_or_bytes_by_column_type(
    spark, type_name, size, refused
):
    changes_df = table(
        spark, CHANGES, enumerate(["한" * 85, "한" * 86, "😀" * 86, "x" * 87, None])
    )
    assert (
        ids(
            split_rejects(changes_df, MYSQL.rules(ColumnType(type_name, size, True)))[1]
        )
        == refused
    )
