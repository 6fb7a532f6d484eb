"""Ticket ingestion queries: reading, cleaning, sampling and loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.errors import refusal_logged
from ticketmill.operators import cleaning, sampling
from ticketmill.plans import load
from ticketmill.sources import scratch
from ticketmill.sources.exports import (
    WHOLE_FILE_BYTES,
    Exports,
    parse_archive_file_id,
    scan_files,
    unpack_archive,
)
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import EXPORT_FILES, EXPORT_ROWS, TICKET_FEED, TICKETS
from ticketmill.sources.ticket_csv import read_ticket_csv, write_ticket_csv


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the five required fields of every record in the CSV exports, regardless of file layout."""
    return csv_scan(spark, folder, WHOLE_FILE_BYTES)


def csv_scan(
    spark: SparkSession, folder: str, whole_file_bytes: int = 2**16
) -> DataFrame:
    """Read the export records, splitting files over `whole_file_bytes` across tasks as for a large export."""
    exports = Exports.from_scan(
        scan_files(
            spark.read, _restore_exports(Snapshot(spark, folder)), whole_file_bytes
        )
    )
    return exports.records().withColumn("file_id", parse_archive_file_id("file_id"))


def check_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing required columns and the actual columns of each CSV export."""
    return Exports.from_contents(
        Snapshot(spark, folder).read(EXPORT_FILES)
    ).check_headers()


def clean_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize export records to ticket content, with a `verdict` column identifying blank records."""
    cleaned = cleaning.clean_records(
        Snapshot(spark, folder).read(EXPORT_ROWS), "row_id"
    )
    return cleaned.withColumn("verdict", cleaning.verdict())


def placeholder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each export for product placeholders that would remain after cleaning."""
    return cleaning.audit_placeholders(
        Snapshot(spark, folder).read(EXPORT_ROWS), "export_id"
    )


def dedup_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the cleaned export records, returning each with its first row id and occurrence count."""
    cleaned = cleaning.clean_records(
        Snapshot(spark, folder).read(EXPORT_ROWS), "row_id"
    )
    return cleaning.deduplicate_content(cleaning.drop_blank(cleaned), "row_id")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored tickets per category and in total."""
    return sampling.class_counts(Snapshot(spark, folder).tickets)


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the largest reproducible sample with an equal number of tickets per category."""
    return sampling.balanced_sample(Snapshot(spark, folder).tickets)


def stratified_sample(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """Sample exactly `size` stored tickets, split evenly across categories; return no rows if that is impossible."""
    tickets = Snapshot(spark, folder).tickets
    with refusal_logged():
        return sampling.stratified_sample(tickets, size, identity=["id"])
    return TICKETS.empty(spark)


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each stored ticket a reproducible random `position`, for review in an unbiased order."""
    return sampling.number_rows_randomly(
        Snapshot(spark, folder).tickets.select("id", "true_category"),
        "position",
        ["id"],
    )


def write_tickets_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tickets to CSV and return the rows read back from those files."""
    output_path = scratch.new_scratch_location(spark, "ticket-csv").path
    write_ticket_csv(Snapshot(spark, folder).tickets, output_path)
    return read_ticket_csv(spark, output_path)


def load_ticket_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Load a stratified sample of 200 export records and return the tickets, or no rows if the load is rejected."""
    options = load.LoadOptions(
        csv_folder=scratch.new_scratch_location(spark, "sample-csv").path
    )
    return _load_exports(Snapshot(spark, folder), options)


def load_all_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the tickets table with all cleaned, deduplicated export records and return it."""
    return _load_exports(Snapshot(spark, folder), load.LoadOptions(sample_size=0))


def append_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Append the cleaned export records and return all tickets; `is_new` flags the appended rows."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(TICKETS)
    validated = load.screen_rows(snapshot.read(EXPORT_ROWS))
    report = load.load_tickets(
        store, validated, load.LoadOptions(sample_size=0, append=True)
    )
    return store.read(TICKETS).withColumn("is_new", F.col("id") >= report.first_id)


def load_mapped_source(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the tickets table from `documents`, mapping language to category, and return it."""
    snapshot = Snapshot(spark, folder)
    documents = spark.read.parquet(snapshot.path_of("documents"))
    column_mapping = {"text": "text", "true_category": "lang", "source": "source"}
    store = snapshot.trial_store()
    with refusal_logged():
        load.load_mapped(store, documents, column_mapping, order_by="doc_id")
    return store.read(TICKETS)


def insert_feed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Insert feed messages subject to the tickets table's constraints and return each message's outcome."""
    snapshot = Snapshot(spark, folder)
    return load.insert_messages(
        snapshot.trial_store(TICKETS), snapshot.read(TICKET_FEED)
    )


def _load_exports(snapshot: Snapshot, options: load.LoadOptions) -> DataFrame:
    store = snapshot.trial_store()
    exports = Exports.from_path(snapshot.spark, _restore_exports(snapshot))
    with refusal_logged():
        load.load_tickets(store, load.validate_export_files(exports), options)
    return store.read(TICKETS)


def _restore_exports(snapshot: Snapshot) -> str:
    """Restore the archived exports byte for byte as CSV files in a scratch folder and return its path pattern."""
    export_folder = scratch.new_scratch_location(snapshot.spark, "exports")
    export_folder.make_folder()
    unpack_archive(
        snapshot.read(EXPORT_FILES).withColumn(
            "name", F.format_string("%d.csv", "file_id")
        ),
        export_folder,
    )
    return export_folder.pattern
