"""Read and write tickets as a four-column CSV dataset for consumers outside Spark.

The current export is always in `<folder>/tickets`. A new export is written to a staging directory and then
renamed into place, so a failed write leaves the previous export intact. Previous exports are never deleted, so a
mistyped path causes no data loss. They are renamed with a leading underscore, which dataset readers ignore.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import Refused
from ticketmill.sources.files import Location, ManagedFolder
from ticketmill.sources.tables import CONTENT_COLUMNS, Table

TICKET_CSV = Table("ticket_csv", CONTENT_COLUMNS)

_CURRENT_EXPORT_NAME = "tickets"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without charToEscapeQuoteEscaping, Spark's reader treats NUL as an escape character and drops it.
_CSV_READ_OPTIONS = {"multiLine": True, "charToEscapeQuoteEscaping": '"'}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 250_000


def write_ticket_csv(tickets_df: DataFrame, folder: str) -> str:
    """Publish the tickets, replacing the previous export, and return the directory containing the CSV files."""
    root = Location(tickets_df.sparkSession, folder)
    staging_dir = ManagedFolder(root, "_draft")
    export_dir = root / _CURRENT_EXPORT_NAME
    writer = TICKET_CSV.conform(tickets_df).write
    writer.options(**_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        staging_dir.path
    )
    if export_dir.exists():
        export_dir.move_to(root / f"_superseded-{uuid.uuid4().hex}")
    staging_dir.move_to(export_dir)
    return export_dir.path


def read_ticket_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published tickets. Empty fields are read as null."""
    export_dir = Location(spark, folder) / _CURRENT_EXPORT_NAME
    if not export_dir.exists():
        raise Refused(f"No ticket CSV has been published in {folder}.")
    return (
        spark.read.schema(TICKET_CSV.schema)
        .options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS)
        .csv(export_dir.pattern)
    )
