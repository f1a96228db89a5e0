"""Helpers that create output locations for queries in the shared workspace."""

from pyspark.sql import SparkSession

from cellarsweep.sources.catalogs import FileCatalog
from cellarsweep.sources.store import TableStore
from cellarsweep.sources.tables import Tables
from cellarsweep.workspace import new_folder


def create_store(spark: SparkSession, prefix: str) -> TableStore:
    """Create an empty table store in a directory whose name starts with ``prefix``."""
    return TableStore(new_folder(spark, prefix))


def open_catalog(spark: SparkSession, data_dir: str, prefix: str) -> FileCatalog:
    """Open the catalog in ``data_dir``, configured to write its changes to a new store."""
    return FileCatalog(Tables(spark, data_dir).catalog(), create_store(spark, prefix))
