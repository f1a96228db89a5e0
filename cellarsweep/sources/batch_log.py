"""Commit a change set to a database in batches, so that a failure rolls back only one batch.

Each batch runs in its own transaction, which also inserts a row into a log table. The log therefore
records exactly which batches were committed, no matter when the job fails, and its primary key
prevents a second job from committing the same batch.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.selection import filter_id_range
from cellarsweep.sources.jdbc import Database, JdbcTable

log = logging.getLogger(__name__)

LOG_TABLE = "cellarsweep_batches"


class BatchProgress(NamedTuple):
    """Checkpoint for a committed batch: its 1-based number, last id and cumulative run totals."""

    batch_no: int = 0
    last_id: int | None = None
    scanned: int = 0
    updated: int = 0
    failed: int = 0


def create_log_table(database: Database) -> None:
    """Create the batch log table if it does not exist."""
    if not database.has_table(LOG_TABLE):
        progress_ddl = ", ".join(
            f"{name} BIGINT NOT NULL" for name in BatchProgress._fields
        )
        table_ddl = (
            f"run VARCHAR(64) NOT NULL, {progress_ddl}, PRIMARY KEY (run, batch_no)"
        )
        database.execute(f"CREATE TABLE {LOG_TABLE} ({table_ddl})")


@dataclass(frozen=True)
class BatchLog:
    """Log of the batches that one ``run`` has committed to ``table``."""

    table: JdbcTable
    run: str

    def latest(self) -> BatchProgress:
        database = self.table.database
        limit_clause = database.dialect.row_after.format(skipped=0)
        return BatchProgress(
            *database.numbers(
                f"{self._entries()} ORDER BY batch_no DESC {limit_clause}"
            )
        )

    def read(self) -> DataFrame:
        """Return one row per committed batch, with the fields of :class:`BatchProgress`."""
        return self.table.database.read(f"({self._entries()}) batches").toDF(
            *BatchProgress._fields
        )

    def commit(
        self, changes: DataFrame, rejects: DataFrame | None, target_col: str
    ) -> BatchProgress:
        """Write ``after`` to ``target_col`` in id order, resuming after the last committed id.

        Rows in ``rejects`` are included in the batches and counted as failed, but are not
        written. On error, the current batch is rolled back and the exception propagates.
        """
        table, key = self.table, self.table.key
        create_log_table(table.database)
        progress = self.latest()
        df = changes.select(key, "after", F.lit(False).alias("rejected"))
        if rejects is not None:
            df = df.union(rejects.select(key, F.lit(None), F.lit(True)))
        pending_df = filter_id_range(df, key, progress.last_id)
        with table.staged(
            pending_df, target_col
        ) as staged, table.database.transaction() as transaction:
            for batch in staged.batches(transaction):
                progress = BatchProgress(
                    progress.batch_no + 1,
                    batch.last_id,
                    progress.scanned + batch.rows,
                    progress.updated + batch.rows - batch.rejected,
                    progress.failed + batch.rejected,
                )
                transaction.execute(staged.update(batch))
                values = ", ".join([self._quoted_run(), *map(str, progress)])
                transaction.execute(f"INSERT INTO {LOG_TABLE} VALUES ({values})")
                transaction.commit()
                log.debug("committed %s", progress)
        return progress

    def _quoted_run(self) -> str:
        return "'" + self.run.replace("'", "''") + "'"

    def _entries(self) -> str:
        columns = ", ".join(BatchProgress._fields)
        return f"SELECT {columns} FROM {LOG_TABLE} WHERE run = {self._quoted_run()}"
