"""Streaming jobs that ingest tickets into a store."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.hashing import digest
from ticketmill.operators import cleaning, feed
from ticketmill.operators.constraints import first_ticket_violation
from ticketmill.operators.numbering import number_rows
from ticketmill.plans.load import (
    REFUSED_EXPORTS,
    REJECTED_MESSAGES,
    append_pending,
    validate_export_files,
)
from ticketmill.sizing import KeySet, ensure_min_parallelism
from ticketmill.sources.exports import Exports, scan_files, find_skipped_files
from ticketmill.sources.files import Location, escape_wildcards
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import (
    CONTENT_COLUMNS,
    EXPORT_ROWS,
    TICKET_FEED,
    TICKETS,
    Table,
)
from ticketmill.streaming.runner import Inbox, start_exactly_once
from ticketmill.vocabulary import TICKET_CONTENT

# The source export file of each ticket.
TICKET_ORIGINS = Table(
    "ticket_origins", {"id": "bigint", "export": "string"}, key=("id",)
)

# Content hashes of all tickets ingested from a record stream, used for deduplication.
SEEN_CONTENT_HASHES = Table(
    "seen_content", {"digest": "binary"}, key=("digest",), sort_by=("digest",)
)

# Records that still contain the product placeholder after cleaning.
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    {"row_id": "bigint", "export_id": "bigint", **CONTENT_COLUMNS},
)

# The latest feed message applied to each ticket.
TICKET_VERSIONS = Table(
    "ticket_versions",
    {"id": "bigint", "sent_at": "timestamp", "message_id": "bigint"},
    key=("id",),
)


def ingest_exports(store: Store, inbox: Inbox) -> StreamingQuery:
    """Append the cleaned, deduplicated records of each incoming CSV export. Record and skip rejected files."""
    pattern = escape_wildcards(inbox.folder)
    checked_paths = set()

    def apply_batch(txn: Transaction, files_df: DataFrame) -> None:
        exports = Exports.from_scan(
            materialize(ensure_min_parallelism(files_df, "file_id"), "exports")
        )
        skipped_files = find_skipped_files(
            Location(store.spark, pattern), checked_paths
        )
        validated = validate_export_files(replace(exports, unread=skipped_files))
        new_tickets_df = _assign_ticket_ids(txn, validated.kept.distinct())
        append_pending(txn, new_tickets_df)
        txn.append(TICKET_ORIGINS, new_tickets_df)
        # After a restart, files skipped in earlier batches are rediscovered, so avoid recording them twice.
        rejected_df = (
            validated.refused.subtract(txn.read(REFUSED_EXPORTS))
            if skipped_files
            else validated.refused
        )
        txn.append(REFUSED_EXPORTS, rejected_df)

    files_df = scan_files(inbox.reader(store.spark), pattern)
    return start_exactly_once(store, "export_ingest", inbox, files_df, apply_batch)


def ingest_distinct_records(store: Store, inbox: Inbox) -> StreamingQuery:
    """Ingest export records as tickets, deduplicating by content regardless of how late a duplicate arrives.

    Deduplication state must never expire, so it is kept in a table of content hashes instead of streaming state.
    That table's files are sorted, so a small batch reads only the Parquet pages that may contain its hashes.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        cleaned_df = materialize(batch_df, "cleaned")
        has_placeholder = cleaning.has_placeholder("text")
        distinct_df = (
            cleaned_df.filter(~has_placeholder)
            .select("digest", *TICKET_CONTENT)
            .distinct()
        )
        seen_hashes_df = KeySet(cleaned_df, "digest").find(
            txn.read(SEEN_CONTENT_HASHES), "digest"
        )
        new_tickets_df = _assign_ticket_ids(
            txn, distinct_df.join(seen_hashes_df, "digest", "left_anti")
        )
        append_pending(txn, new_tickets_df)
        txn.append(SEEN_CONTENT_HASHES, new_tickets_df)
        txn.append(QUARANTINED_RECORDS, cleaned_df.filter(has_placeholder))

    records_df = cleaning.clean_records(
        inbox.watch(store.spark, EXPORT_ROWS), "row_id", "export_id"
    )
    hashed_df = cleaning.drop_blank(records_df).withColumn(
        "digest", digest(*TICKET_CONTENT)
    )
    return start_exactly_once(store, "distinct_tickets", inbox, hashed_df, apply_batch)


def follow_feed(store: Store, inbox: Inbox) -> StreamingQuery:
    """Upsert tickets from feed messages, keeping the latest version of each regardless of arrival order."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(F.col("reason").isNull())
        latest_df = feed.get_latest_per_ticket(
            valid_df, *TICKET_CONTENT, "status", "sent_at", "message_id"
        )
        versions_df = KeySet(valid_df, "ticket_id").find(
            txn.read(TICKET_VERSIONS), "id"
        )
        applied_df = versions_df.select("id", feed.message_order().alias("applied"))
        updates_df = (
            latest_df.withColumnRenamed("ticket_id", "id")
            .join(applied_df, "id", "left")
            .filter(
                F.col("applied").isNull() | (feed.message_order() > F.col("applied"))
            )
            .withColumn("status", feed.status_or_pending())
        )
        updates_df = materialize(updates_df, "winners")
        txn.upsert(TICKETS, updates_df)
        txn.upsert(TICKET_VERSIONS, updates_df)
        txn.append(REJECTED_MESSAGES, batch_df.filter(F.col("reason").isNotNull()))

    reason = F.when(F.col("ticket_id").isNull(), "null_ticket_id").otherwise(
        first_ticket_violation()
    )
    messages_df = inbox.watch(store.spark, TICKET_FEED).withColumn("reason", reason)
    return start_exactly_once(store, "ticket_feed", inbox, messages_df, apply_batch)


def _assign_ticket_ids(txn: Transaction, df: DataFrame) -> DataFrame:
    return number_rows(df, "id", start=txn.highest_id(TICKETS) + 1)
