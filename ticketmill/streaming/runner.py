"""Shared streaming helpers for reading a file source and applying each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ticketmill.sources import scratch
from ticketmill.sources.files import escape_wildcards
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import Table

type BatchChange = Callable[[Transaction, DataFrame], None]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory. Files must appear atomically, so write them elsewhere and move them in.

    If `poll_seconds` is None, the job processes the available files and then stops.
    """

    folder: str
    poll_seconds: float | None = 30
    bytes_per_batch: int = 8 * 2**30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark lists a batch's files with one task per file, which is slow for many small files.
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
            )
        # By default Spark ignores files over a week older than the newest, which would skip old files moved in.
        return spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )

    def watch(self, spark: SparkSession, table: Table) -> DataFrame:
        return (
            self.reader(spark)
            .schema(table.schema)
            .parquet(escape_wildcards(self.folder))
        )


def start(
    store: Store,
    name: str,
    inbox: Inbox,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing in the store. A crash may replay the last batch."""

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            process_batch(batch_df, batch_id)

    writer = df.writeStream.foreachBatch(process_batch_in_scope)
    if inbox.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{inbox.poll_seconds} seconds")
    return writer.start(checkpointLocation=(store.root / f"streams/{name}").path)


def claim_batch(txn: Transaction, name: str, batch_id: int) -> bool:
    """Record the batch ID in the transaction. Return False if the batch was already committed."""
    marker_key = f"streams/{name}"
    if txn.mark(marker_key) == batch_id:
        return False
    txn.marks[marker_key] = batch_id
    return True


def start_exactly_once(
    store: Store, name: str, inbox: Inbox, df: DataFrame, apply_fn: BatchChange
) -> StreamingQuery:
    """Start a query that commits the writes of `apply_fn` atomically with the batch ID and skips replayed batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if claim_batch(txn, name, batch_id):
                apply_fn(txn, batch_df)

    return start(store, name, inbox, df, process_batch)
