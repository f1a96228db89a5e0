"""Comparing stored versions of the catalog, to check a run or to feed a downstream copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsweep.operators.differences import table_difference
from cellarsweep.sources.catalogs import FileCatalog


def live_difference(
    catalog: FileCatalog, old: int | None, new: int | None = None
) -> DataFrame:
    """How the live products differ between two versions, given by their numbers.

    An ``old`` of None is the catalog that the store started from, and a ``new`` of None the current
    one. A soft deletion counts as a removal and a restoration as an addition. Files that both
    versions list are not read, so the difference that a patch made costs as little as the patch.
    """
    after = catalog.files(new)
    if old is None:
        sides = catalog.initial, after.read()
    else:
        before = catalog.files(old)
        sides = before.without(after).read(), after.without(before).read()
    return table_difference(*(rows.filter(F.isnull("deleted_at")) for rows in sides))
