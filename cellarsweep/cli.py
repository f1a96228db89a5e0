"""Command-line interface for ``python -m cellarsweep`` and spark-submit."""

import argparse
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellarsweep.filesystem import Location
from cellarsweep.operators.changes import exceeds_max_length
from cellarsweep.plans import runs
from cellarsweep.plans.versions import diff_active_products
from cellarsweep.queries.registry import discover_queries
from cellarsweep.session import build_session
from cellarsweep.sources.catalogs import Catalog, DatabaseCatalog, FileCatalog
from cellarsweep.sources.jdbc import Database, JdbcTable, Timeouts
from cellarsweep.sources.store import TableStore
from cellarsweep.workspace import temporary_tables

# Read credentials from the environment, since command-line arguments are visible to other users.
CREDENTIAL_VARIABLES = {"user": "DB_USER", "password": "DB_PASSWORD"}


def build_parser() -> argparse.ArgumentParser:
    storage_args = argparse.ArgumentParser(add_help=False)
    source_group = storage_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--catalog", help="Parquet catalog to start from while the store is empty"
    )
    source_group.add_argument(
        "--jdbc-url", help="database whose table is updated in place"
    )
    storage_args.add_argument(
        "--store", required=True, help="folder for catalogs and run records"
    )
    storage_args.add_argument(
        "--table", default="wine", help="table in that database (default: wine)"
    )
    storage_args.add_argument(
        "--jdbc-class", help="JDBC class to load, if its jar came with --jars"
    )
    storage_args.add_argument(
        "--connections", type=int, default=8, help="most at a time (default: 8)"
    )
    storage_args.add_argument(
        "--batch-size", type=int, default=1000, help="rows per UPDATE statement"
    )
    storage_args.add_argument(
        "--commit-each-batch", action="store_true", help="keep progress on failure"
    )
    for name, seconds in Timeouts()._asdict().items():
        help_text = f"seconds that the database may take (default: {seconds})"
        storage_args.add_argument(
            f"--{name}-timeout", type=int, default=seconds, help=help_text
        )

    job_args = argparse.ArgumentParser(add_help=False, parents=[storage_args])
    job_args.add_argument(
        "--mode", choices=runs.MODES, required=True, help="test writes nothing"
    )
    job_args.add_argument(
        "--limit", type=int, help="rows to handle (default: 1 in test, all in run)"
    )
    job_args.add_argument(
        "--start-id", type=int, default=0, help="handle ids above this (default: 0)"
    )
    job_args.add_argument(
        "--end-id", type=int, help="handle ids up to and including this"
    )
    job_args.add_argument(
        "--max-length", type=int, help="set aside rows whose new value is longer"
    )

    key_job_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    key_job_args.add_argument(
        "--null-as", default="", help="text to put in place of a missing name"
    )

    parser = argparse.ArgumentParser(
        prog="cellarsweep", description="Clean a wine catalog."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    keys_parser = subparsers.add_parser(
        "keys", parents=[key_job_args], help="repair or rebuild search keys"
    )
    keys_parser.add_argument(
        "--all", action="store_true", help="rebuild all keys, not only duplicates'"
    )
    keys_parser.add_argument(
        "--min-count", type=int, help="repair only groups of at least this size"
    )
    keys_parser.add_argument(
        "--max-count", type=int, help="repair only groups of at most this size"
    )
    subparsers.add_parser(
        "backfill-keys", parents=[key_job_args], help="fill in missing search keys"
    )
    subparsers.add_parser(
        "backfill-tags", parents=[job_args], help="fill in missing tag lists"
    )
    recovery_args = argparse.ArgumentParser(add_help=False, parents=[storage_args])
    recovery_args.add_argument("job", choices=[job.name for job in runs.JOBS])
    subparsers.add_parser(
        "undo", parents=[recovery_args], help="take back a job's latest run"
    )
    subparsers.add_parser(
        "finish", parents=[recovery_args], help="complete a failed run on a database"
    )

    diff_parser = subparsers.add_parser(
        "diff", help="compare the live products of two stored versions"
    )
    diff_parser.add_argument(
        "--catalog", required=True, help="Parquet catalog that the store began with"
    )
    diff_parser.add_argument(
        "--store", required=True, help="folder of the catalog's versions"
    )
    diff_parser.add_argument(
        "--old", type=int, help="version to compare from (default: --catalog)"
    )
    diff_parser.add_argument(
        "--new", type=int, help="version to compare to (default: the current one)"
    )
    diff_parser.add_argument(
        "--output", required=True, help="store in which to publish the difference"
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument("--tables", required=True, help="folder of Parquet input tables")
    query.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "finish" and options.catalog:
        parser.error("a failed run on files leaves nothing behind; start it again")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellarsweep").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    elif options.command == "query":
        with temporary_tables():
            result_df = discover_queries()[options.name](
                build_session(), options.tables
            )
            if options.output:
                result_df.write.parquet(options.output)
            else:
                result_df.show(truncate=60)
    elif options.command == "diff":
        _publish_difference(_open_catalog(build_session(), options), options)
    else:
        with temporary_tables():
            _print_outcome(_run(_open_catalog(build_session(), options), options))


def _open_catalog(spark: SparkSession, options: argparse.Namespace) -> Catalog:
    store = TableStore(Location(spark, options.store))
    if options.catalog:
        return FileCatalog(spark.read.parquet(options.catalog), store)
    settings = {
        name: os.environ.get(env_var) for name, env_var in CREDENTIAL_VARIABLES.items()
    }
    settings["driver"] = options.jdbc_class
    jdbc_properties = {
        name: value for name, value in settings.items() if value is not None
    }
    timeouts = Timeouts(
        options.connect_timeout, options.send_timeout, options.answer_timeout
    )
    database = Database(spark, options.jdbc_url, jdbc_properties, timeouts)
    table = JdbcTable(
        database, options.table, "id", options.connections, options.batch_size
    )
    return DatabaseCatalog(table, store, options.commit_each_batch)


def _publish_difference(catalog: FileCatalog, options: argparse.Namespace) -> None:
    """Publish the ``difference`` table and print the row count for each action."""
    output_store = TableStore(Location(catalog.store.root.spark, options.output))
    published = output_store.publish(
        difference=diff_active_products(catalog, options.old, options.new)
    )
    print(
        json.dumps(
            dict(
                sorted(published.read("difference").groupBy("action").count().collect())
            )
        )
    )


def _run(catalog: Catalog, options: argparse.Namespace) -> runs.Outcome:
    if options.command == "undo":
        return runs.roll_back_last_run(catalog, options.job)
    if options.command == "finish":
        return runs.resume_last_run(catalog, options.job)
    rules = (
        {}
        if options.max_length is None
        else {"too_long": exceeds_max_length(options.max_length)}
    )
    run_kwargs = {"mode": options.mode, "limit": options.limit, "rules": rules}
    id_range = {"start_id": options.start_id, "end_id": options.end_id}
    if options.command == "backfill-tags":
        return runs.run_job(catalog, runs.TAG_BACKFILL, **run_kwargs, **id_range)
    key_kwargs = {**id_range, "null_as": options.null_as}
    if options.command == "backfill-keys":
        return runs.run_job(catalog, runs.KEY_BACKFILL, **run_kwargs, **key_kwargs)
    size_limits = {"min_count": options.min_count, "max_count": options.max_count}
    return runs.run_key_job(
        catalog, all_rows=options.all, **run_kwargs, **key_kwargs, **size_limits
    )


def _print_outcome(result: runs.Outcome) -> None:
    """Print a run's totals, or the rows of a dry run, as JSON lines."""
    if result.totals:
        print(json.dumps(result.totals._asdict()))
        return
    for change in result.changes.orderBy("id").toLocalIterator():
        print(json.dumps(change.asDict(), ensure_ascii=False))
