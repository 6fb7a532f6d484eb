"""Create a store and migrate legacy results into it. Both operations are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.store import Store
from ticketmill.sources.tables import RESULTS, TICKETS


def set_up_store(
    spark: SparkSession,
    location: str,
    legacy_results: DataFrame | None = None,
    start_from: Snapshot | None = None,
) -> Store:
    """Create the ticket and result tables if they don't exist, and migrate `legacy_results` if given.

    A new table is either empty or a shallow clone from the `start_from` snapshot. The snapshot's files are
    referenced rather than copied, so they must remain unchanged.
    """
    store = Store(spark, location)
    with store.transaction() as txn:
        for table in (TICKETS, RESULTS):
            if table.name in txn.base.paths:
                continue
            if start_from is None:
                txn.replace(table, table.empty(spark))
            else:
                txn.adopt(table, start_from.uris_of(table))
    if legacy_results is not None:
        migrate_results(store, legacy_results)
    return store


def align_to_current_schema(results: DataFrame) -> DataFrame:
    """Conform results to the current schema, filling missing columns such as the provider with null."""
    return RESULTS.conform(
        results.unionByName(
            RESULTS.empty(results.sparkSession), allowMissingColumns=True
        )
    )


def migrate_results(store: Store, legacy_results: DataFrame) -> None:
    """Append the legacy results whose ids are not already stored."""
    with store.transaction() as txn:
        missing_results = legacy_results.join(txn.read(RESULTS), "id", "left_anti")
        txn.append(RESULTS, align_to_current_schema(missing_results))
