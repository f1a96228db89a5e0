"""Parallel reads and batched updates of a database table over JDBC."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarsweep.functions.text import utf16_length
from cellarsweep.operators.changes import Rules, exceeds_max_length
from cellarsweep.operators.selection import filter_id_range, filter_pending

# ``start_id < id <= end_id``, where None leaves that side unbounded.
IdRange = tuple[int | None, int | None]

_TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
# Column sizes that JDBC reports for text columns with no length limit.
_UNLIMITED_TIMEOUTS = (0, 2**31 - 1)


class Timeouts(NamedTuple):
    """Timeouts in seconds for connecting, sending data, and waiting for a statement's result."""

    connect: int = 10
    send: int = 30
    answer: int = 120


class ColumnType(NamedTuple):
    """A column's type, size and nullability, as declared in the table schema."""

    type_name: str
    size: int
    is_nullable: bool


class Dialect(NamedTuple):
    """Database-specific identifier quoting, offset and update syntax, and connection options.

    A retried task may stage its rows twice, so the update must tolerate exact duplicates. Text
    size is measured with ``length``, unless the column type has a fixed limit in ``byte_limits``.
    """

    quote: str
    row_after: str
    update: str
    options: Callable[[Timeouts], dict[str, str]]
    length: Callable[[Column], Column] = F.length
    byte_limits: Mapping[str, int] = {}

    def quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote

    def rules(self, column: ColumnType) -> Rules:
        """Return validation rules for the column's length and NOT NULL constraints."""
        rules, sql_type = {}, column.type_name.upper()
        if sql_type in self.byte_limits:
            rules["too_long_for_column"] = exceeds_max_length(
                self.byte_limits[sql_type], F.octet_length
            )
        elif (
            "CHAR" in sql_type or "CLOB" in sql_type
        ) and column.size not in _UNLIMITED_TIMEOUTS:
            rules["too_long_for_column"] = exceeds_max_length(column.size, self.length)
        if not column.is_nullable:
            rules["null_in_required_column"] = F.isnull
        return rules


MYSQL = Dialect(
    "`",
    "LIMIT 1 OFFSET {skipped:d}",
    "UPDATE {table} t JOIN {staging} s ON s.{key} = t.{key} SET t.{target} = s.{after}"
    " WHERE s.{key} {in_batch} AND s.{rejected} = 0",
    lambda timeouts: {
        "connectTimeout": str(1000 * timeouts.connect),
        "socketTimeout": str(1000 * timeouts.answer),
        "sessionVariables": f"net_read_timeout={timeouts.send}",
        # The server's default character set may not support Hangul or emoji.
        "characterEncoding": "UTF-8",
        "createTableOptions": "DEFAULT CHARACTER SET utf8mb4",
    },
    byte_limits={"TINYTEXT": 2**8 - 1, "TEXT": 2**16 - 1, "MEDIUMTEXT": 2**24 - 1},
)
STANDARD = Dialect(
    '"',
    "OFFSET {skipped:d} ROWS FETCH FIRST 1 ROW ONLY",
    "UPDATE {table} t SET {target} ="
    " (SELECT s.{after} FROM {staging} s WHERE s.{key} = t.{key} FETCH FIRST 1 ROW ONLY)"
    " WHERE t.{key} {in_batch}"
    " AND EXISTS (SELECT 1 FROM {staging} s WHERE s.{key} = t.{key} AND s.{rejected} = 0)",
    lambda timeouts: {},
)
DERBY = STANDARD._replace(length=utf16_length)
_DIALECTS = {"mysql": MYSQL, "mariadb": MYSQL, "derby": DERBY}


@dataclass(frozen=True)
class Transaction:
    """A ``java.sql.Connection`` and its ``Statement`` (``runner``), which has the query timeout."""

    connection: Any
    runner: Any

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self.runner.executeUpdate(statement)

    def numbers(self, query: str) -> list[int | None]:
        """Return the first result row as integers, or an empty list if there are no rows."""
        with closing(self.runner.executeQuery(query)) as result:
            columns = (
                range(1, result.getMetaData().getColumnCount() + 1)
                if result.next()
                else ()
            )
            return [
                None if text is None else int(text)
                for text in map(result.getString, columns)
            ]

    def commit(self) -> None:
        """Commit the current transaction and continue in a new one."""
        self.connection.commit()


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` takes ``user``, ``password`` and Spark's JDBC options."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    limits: Timeouts = Timeouts()

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.removeprefix("jdbc:").partition(":")[0], STANDARD)

    def settings(self) -> dict[str, str]:
        """Return the effective options. The caller's override defaults and derived timeouts."""
        timeout = {"queryTimeout": str(self.limits.answer)}
        return {
            **_TRANSFER_OPTIONS,
            **timeout,
            **self.dialect.options(self.limits),
            **self.options,
        }

    def read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.settings()
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in parallel, creating the table if needed. Each task commits separately."""
        df.write.jdbc(self.url, table, mode="append", properties=self.settings())

    def execute(self, *statements: str) -> None:
        """Execute statements atomically in a single transaction."""
        with self.transaction() as transaction:
            for statement in statements:
                transaction.execute(statement)

    def numbers(self, query: str) -> list[int | None]:
        with self.transaction() as transaction:
            return transaction.numbers(query)

    def has_table(self, name: str) -> bool:
        """Return whether the current schema has a table created with this unquoted name."""
        with closing(self.connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            namespace = connection.getCatalog(), connection.getSchema()
            with closing(metadata.getTables(*namespace, stored_name, None)) as tables:
                return tables.next()

    def column_type(self, table: str, column: str) -> ColumnType:
        query = f"SELECT {self.dialect.quoted(column)} FROM {table} WHERE 1 = 0"
        with self.transaction() as txn, closing(
            txn.runner.executeQuery(query)
        ) as result:
            metadata = result.getMetaData()
            is_nullable = metadata.isNullable(1) != 0
            return ColumnType(
                metadata.getColumnTypeName(1), metadata.getPrecision(1), is_nullable
            )

    def connect(self) -> Any:
        """Open a raw ``java.sql.Connection``, since Spark's JDBC source cannot update rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.settings().items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction on a new connection; commit on success and roll back on error."""
        with closing(self.connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    statement.setQueryTimeout(int(self.settings()["queryTimeout"]))
                    yield Transaction(connection, statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class JdbcTable:
    """A table with an integer primary key, accessed over at most ``connections`` at a time.

    Each statement updates at most ``batch_size`` rows, to stay within the query timeout.
    """

    database: Database
    name: str
    key: str = "id"
    connections: int = 8
    batch_size: int = 1_000

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be at least 1, but is {self.batch_size}")

    def read(
        self, id_range: IdRange = (None, None), null_col: str | None = None
    ) -> DataFrame:
        """Read ``id_range`` in balanced partitions, optionally only where ``null_col`` is null.

        Both filters are pushed down to the database, and unused columns are pruned.
        """
        df = self.read_id_ranges(self.balanced_ranges(id_range, null_col))
        return filter_id_range(
            filter_pending(df, null_col) if null_col else df, self.key, *id_range
        )

    def read_id_ranges(self, ranges: Sequence[IdRange]) -> DataFrame:
        """Read disjoint id ranges, given in ascending order, with one partition per range."""
        bounds = [
            unbounded if bound is None else bound
            for id_range in ranges
            for bound, unbounded in zip(id_range, (-math.inf, math.inf))
        ]
        if not bounds or bounds != sorted(bounds):
            raise ValueError("give one or more id ranges that ascend without overlap")
        return self.database.read(
            self.name, [self._predicate(*id_range) for id_range in ranges]
        )

    def balanced_ranges(
        self, id_range: IdRange = (None, None), null_col: str | None = None
    ) -> list[IdRange]:
        """Split ``id_range`` into ranges with equal row counts, since ids may have large gaps.

        The database finds the split points in one pass over the key and returns no other ids.
        """
        start_id, end_id = id_range
        if None not in id_range and start_id >= end_id:
            return [(start_id, start_id)]
        (row_count,) = self.database.numbers(
            f"SELECT COUNT(*) {self.rows_in(id_range, null_col)}"
        )
        step = max(1, math.ceil(row_count / self.connections))
        bounds = [start_id]
        for _ in range(step, row_count, step):
            if (bound := self.nth_id(step, (bounds[-1], end_id), null_col)) is not None:
                bounds.append(bound)
        return list(pairwise([*bounds, end_id]))

    def nth_id(
        self, n: int, id_range: IdRange, null_col: str | None = None
    ) -> int | None:
        """Return the ``n``-th smallest id :meth:`read` selects, or None if there are too few."""
        return next(
            iter(self.database.numbers(self.nth_id_query(n, id_range, null_col))), None
        )

    def nth_id_query(
        self, n: int, id_range: IdRange, null_col: str | None = None
    ) -> str:
        dialect = self.database.dialect
        key = dialect.quoted(self.key)
        offset_clause = dialect.row_after.format(skipped=n - 1)
        return f"SELECT {key} {self.rows_in(id_range, null_col)} ORDER BY {key} {offset_clause}"

    def rules(self, target: str) -> Rules:
        """Return the validation rules that the table schema imposes on the ``target`` column."""
        return self.database.dialect.rules(self.database.column_type(self.name, target))

    def update(self, changes: DataFrame, key: str, target: str) -> None:
        """Set ``target`` to ``after`` by key, leaving all other data unchanged.

        Executors load a staging table, which is then applied in a single transaction with one
        statement per batch of ascending keys. Concurrent edits made to the same value since the
        table was read are overwritten.
        """
        keyed_table = replace(self, key=key)
        df = changes.withColumn("rejected", F.lit(False))
        with keyed_table.staged(
            df, target
        ) as staged, self.database.transaction() as transaction:
            for batch in staged.batches(transaction):
                transaction.execute(staged.update(batch))

    @contextmanager
    def staged(self, df: DataFrame, target: str) -> Iterator["StagedChanges"]:
        """Load the key, ``after`` and ``rejected`` into a staging table that is dropped on exit."""
        database = self.database
        staging = f"staged_changes_{uuid.uuid4().hex[:12]}"
        df = df.select(self.key, "after", F.col("rejected").cast("int"))
        database.append(staging, df.limit(0))
        try:
            # Index first: indexing after the load is one statement that grows with the change set.
            key = database.dialect.quoted(self.key)
            database.execute(f"CREATE INDEX {staging}_key ON {staging} ({key})")
            database.append(staging, df.coalesce(self.connections))
            yield StagedChanges(self, replace(self, name=staging), target)
        finally:
            database.execute(f"DROP TABLE {staging}")

    def rows_in(self, id_range: IdRange, null_col: str | None = None) -> str:
        """Build the FROM and WHERE clauses for the rows that :meth:`read` selects."""
        null_filter = (
            f" AND {self.database.dialect.quoted(null_col)} IS NULL" if null_col else ""
        )
        return f"FROM {self.name} WHERE {self._predicate(*id_range)}{null_filter}"

    def _predicate(self, start_id: int | None, end_id: int | None) -> str:
        key = self.database.dialect.quoted(self.key)
        bounds = {">": start_id, "<=": end_id}
        conditions = [
            f"{key} {op} {bound:d}" for op, bound in bounds.items() if bound is not None
        ]
        return " AND ".join(conditions) or "1 = 1"


class StagedBatch(NamedTuple):
    """The id bounds, row count and rejected count of a batch of consecutive staged rows."""

    first_id: int
    last_id: int
    rows: int
    rejected: int


@dataclass(frozen=True)
class StagedChanges:
    """Pending updates to the ``target`` column of ``table``, stored in the ``staging`` table."""

    table: JdbcTable
    staging: JdbcTable
    target: str

    def batches(self, transaction: Transaction) -> Iterator[StagedBatch]:
        """Yield batches of ``batch_size`` ascending keys, without fetching the staged values.

        The last batch may be smaller. A retried task can stage duplicate keys, in which case the
        batch is extended until it has enough distinct ones.
        """
        batch_size, start_id = self.table.batch_size, None
        while True:
            batch = StagedBatch(0, start_id, 0, 0)
            while batch.rows < batch_size:
                query = self.staging.nth_id_query(
                    batch_size - batch.rows, (batch.last_id, None)
                )
                end_id = next(iter(transaction.numbers(query)), None)
                batch = StagedBatch(
                    *transaction.numbers(self._summary((start_id, end_id)))
                )
                if end_id is None:
                    yield from [batch] if batch.rows else []
                    return
            yield batch
            start_id = batch.last_id

    def update(self, batch: StagedBatch) -> str:
        """Build the UPDATE statement for one batch, excluding rejected rows."""
        dialect = self.table.database.dialect
        columns = {"key": self.table.key, "target": self.target, "after": "after"}
        return dialect.update.format(
            table=self.table.name,
            staging=self.staging.name,
            in_batch=f"BETWEEN {batch.first_id:d} AND {batch.last_id:d}",
            rejected=dialect.quoted("rejected"),
            **{
                placeholder: dialect.quoted(name)
                for placeholder, name in columns.items()
            },
        )

    def _summary(self, id_range: IdRange) -> str:
        key, rejected = map(
            self.table.database.dialect.quoted, (self.table.key, "rejected")
        )
        subquery = f"SELECT DISTINCT {key}, {rejected} {self.staging.rows_in(id_range)}"
        return f"SELECT MIN({key}), MAX({key}), COUNT(*), SUM({rejected}) FROM ({subquery}) batch"
