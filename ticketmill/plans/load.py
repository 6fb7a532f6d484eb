"""Load tickets into a store from exports, any labelled table, or a live feed."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import nested_literal
from ticketmill.functions.hashing import digest
from ticketmill.operators import cleaning, feed, sampling
from ticketmill.operators.numbering import number_rows
from ticketmill.sizing import coalesce_if_small
from ticketmill.sources.exports import Exports
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import TICKET_FEED, TICKETS, Table
from ticketmill.sources.ticket_csv import write_ticket_csv
from ticketmill.vocabulary import DEFAULT_SEED, PENDING, TICKET_CONTENT

log = logging.getLogger(__name__)

REFUSED_EXPORTS = Table("refused_exports", {"export": "string", "reason": "string"})
LOAD_COUNTS = Table(
    "load_counts",
    {
        "first_id": "bigint",
        "is_total": "boolean",
        "true_category": "string",
        "tickets": "bigint",
    },
)
REJECTED_MESSAGES = Table(
    "rejected_messages", {**TICKET_FEED.columns, "reason": "string"}
)


@dataclass(frozen=True)
class LoadOptions:
    """Options for a ticket load.

    A `sample_size` of 0 loads every ticket. The store is cleared first unless `append` is set.
    If `csv_folder` is set, the loaded tickets are also written there as CSV.
    """

    sample_size: int = 200
    seed: int = DEFAULT_SEED
    append: bool = False
    csv_folder: str | None = None


@dataclass(frozen=True)
class ValidatedExports:
    """The result of validating exports.

    `accepted` holds the `export` and cleaned content of each record in the valid exports; `refused` lists
    the rejected exports. An accepted file with no records is represented by one blank row.
    """

    accepted: DataFrame
    refused: DataFrame

    @property
    def kept(self) -> DataFrame:
        return cleaning.drop_blank(self.accepted)


@dataclass(frozen=True)
class LoadReport:
    first_id: int
    loaded: DataFrame
    refused: DataFrame
    class_counts: DataFrame


def validate_export_files(exports: Exports) -> ValidatedExports:
    """Clean and validate CSV exports in a single scan.

    An entire file is rejected if it is missing a column, has an unresolved placeholder, or is not read by Spark.
    """
    records = exports.records_and_faults().withColumnRenamed("file_id", "export")
    return _split_valid_exports(
        materialize(cleaning.clean_records(records, "export", "fault"), "cleaned"),
        exports.unread,
    )


def screen_rows(records: DataFrame) -> ValidatedExports:
    """Clean and validate parsed records. An entire `export_id` is rejected if it has an unresolved placeholder."""
    cleaned_df = cleaning.clean_records(
        records.withColumnRenamed("export_id", "export"), "export"
    )
    return _split_valid_exports(
        cleaned_df.withColumn("fault", F.lit(None).cast("string"))
    )


def _split_valid_exports(
    cleaned_df: DataFrame, unread_files: Sequence[tuple[str, str]] = ()
) -> ValidatedExports:
    placeholder_reason = F.format_string(
        "records with a product placeholder left: %d", F.count("*")
    )
    invalid_df = cleaned_df.filter(
        F.col("fault").isNotNull() | cleaning.has_placeholder("text")
    )
    rejected_df = invalid_df.groupBy("export").agg(
        F.coalesce(F.max("fault"), placeholder_reason).alias("reason")
    )
    if unread_files:
        rejected_df = rejected_df.union(
            cleaned_df.sparkSession.tvf.explode(
                nested_literal(dict(unread_files), "map<string, string>")
            )
        )
    rejected_df = materialize(rejected_df, "refused")
    return ValidatedExports(
        cleaned_df.drop("fault").join(rejected_df, "export", "left_anti"), rejected_df
    )


def load_tickets(
    store: Store, exports: ValidatedExports, options: LoadOptions
) -> LoadReport:
    """Store the deduplicated valid records, or an exact stratified sample of them, as pending tickets.

    Ids are assigned in random order so that any contiguous id range mixes categories. Rejected exports and
    per-category counts are written in the same transaction. Raises `Refused` and leaves the store unchanged
    if the sample can't be drawn or if an overwrite load has no accepted export.
    """
    if not options.append and exports.accepted.isEmpty():
        example = exports.refused.first()
        reason = (
            "All exports were refused, such as {} ({})".format(*example)
            if example
            else "No export was found"
        )
        raise Refused(f"{reason}, so the stored tickets were kept.")
    tickets = exports.kept.select(*TICKET_CONTENT)
    if options.sample_size > 0:
        tickets = _sample_tickets(tickets, options)

    with store.transaction() as txn:
        first_id = _prepare_load(txn, options.append)
        numbered_df = sampling.number_rows_randomly(
            tickets.distinct(), "id", seed=options.seed, start=first_id
        )
        loaded_df = append_pending(txn, numbered_df)
        rejected_df = txn.append(REFUSED_EXPORTS, exports.refused)
        counts = sampling.class_counts(coalesce_if_small(loaded_df))
        counts = txn.append(LOAD_COUNTS, counts.withColumn("first_id", F.lit(first_id)))
    if options.csv_folder is not None:
        log.info(
            "Wrote the loaded tickets to %s",
            write_ticket_csv(loaded_df, options.csv_folder),
        )
    return LoadReport(first_id, loaded_df, rejected_df, counts.drop("first_id"))


def _sample_tickets(tickets: DataFrame, options: LoadOptions) -> DataFrame:
    """Return the sampled rows, including duplicates. Samples content hashes to avoid shuffling unsampled text."""
    hashed_df = tickets.withColumn("digest", digest(*TICKET_CONTENT))
    deduped_df = coalesce_if_small(
        materialize(hashed_df.select("digest", "true_category").distinct(), "digests")
    )
    sampled_df = sampling.stratified_sample(
        deduped_df, options.sample_size, ["digest"], options.seed
    )
    return hashed_df.join(
        materialize(sampled_df.select("digest"), "drawn"), "digest", "left_semi"
    ).drop("digest")


def load_mapped(
    store: Store,
    source_df: DataFrame,
    mapping: Mapping[str, str],
    order_by: str,
    append: bool = False,
) -> DataFrame:
    """Load any labelled table, ordered by its unique column `order_by`, and return the new tickets.

    `mapping` maps each ticket column to its source column; unmapped columns are null. Deduplication keeps
    the first occurrence.
    """
    cleaning.require_columns(source_df, order_by)
    mapped_df = cleaning.map_columns(
        source_df, mapping, F.col(order_by).alias("row_id")
    )
    deduped_df = cleaning.deduplicate_content(cleaning.drop_blank(mapped_df), "row_id")
    with store.transaction() as txn:
        numbered_df = number_rows(
            deduped_df, "id", ["first_row_id"], start=_prepare_load(txn, append)
        )
        loaded_df = append_pending(txn, numbered_df)
        if not append and loaded_df.isEmpty():
            raise Refused("No ticket can be loaded, so the stored ones were kept.")
    return loaded_df


def insert_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Insert feed messages as tickets, quarantine the rejected ones, and return each message's outcome."""
    is_inserted = F.col("outcome") == feed.INSERTED
    with store.transaction() as txn:
        outcomes = materialize(
            feed.resolve_insert_outcomes(messages, txn.read(TICKETS)), "judged"
        )
        ticket_cols = {"id": F.col("stored_id"), "status": feed.status_or_pending()}
        txn.append(TICKETS, outcomes.filter(is_inserted).withColumns(ticket_cols))
        txn.append(
            REJECTED_MESSAGES,
            outcomes.filter(~is_inserted).withColumnRenamed("outcome", "reason"),
        )
    stored_status = F.when(is_inserted, feed.status_or_pending()).alias("stored_status")
    return outcomes.select("message_id", "outcome", "stored_id", stored_status)


def append_pending(txn: Transaction, numbered_df: DataFrame) -> DataFrame:
    return txn.append(TICKETS, numbered_df.withColumn("status", F.lit(PENDING)))


def _prepare_load(txn: Transaction, append: bool) -> int:
    """Return the first id for new tickets. An overwrite reuses ids, so it clears the store to avoid stale references."""
    if append:
        return txn.highest_id(TICKETS) + 1
    txn.clear_all()
    return 1
