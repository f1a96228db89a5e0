"""Lossless CSV export for database bulk loaders.

The files follow RFC 4180, in UTF-8 with LF line endings and a header. As in PostgreSQL's ``COPY``,
an empty field is null and ``""`` is an empty string, so no string can be mistaken for null.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cellarsweep.filesystem import Location

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, folder: Location) -> Location:
    """Replace the contents of ``<folder>/current`` with ``df`` and return that path for the loader.

    The files are written to a staging folder and then moved into place, so a failed export leaves
    the previous one intact. The replaced export is archived under ``<folder>/earlier``.
    """
    export_id = uuid.uuid4().hex
    staging = folder / "drafts" / export_id
    current = folder / "current"
    archive = folder / "earlier"
    df.write.options(**_CSV_OPTIONS).csv(staging.uri)
    if current.exists():
        archive.make_folder()
        current.move_to(archive / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{export_id}")
    staging.move_to(current)
    return current


def read_csv_export(folder: Location, schema: StructType | str) -> DataFrame:
    """Read an export back exactly as it was written."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a random sentinel.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return folder.spark.read.schema(schema).options(**options).csv(folder.uri)
