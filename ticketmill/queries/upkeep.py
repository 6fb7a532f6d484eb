"""Store initialization and table maintenance queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.columns import is_true, zero_if_null
from ticketmill.operators import backlog, constraints
from ticketmill.plans import upkeep
from ticketmill.plans.setup import set_up_store
from ticketmill.sources import scratch
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import LEGACY_RESULTS, RESULTS, TICKET_FEED, TICKETS


def setup_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the store, migrate results from the legacy schema and return the results table."""
    snapshot = Snapshot(spark, folder)
    store_path = scratch.new_scratch_location(spark, "store").path
    return set_up_store(
        spark, store_path, snapshot.read(LEGACY_RESULTS), start_from=snapshot
    ).read(RESULTS)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each constraint in the tickets, results and, if present, ticket feed tables."""
    snapshot = Snapshot(spark, folder)
    violations = constraints.ticket_violations(snapshot.tickets, TICKETS.name).union(
        constraints.result_violations(snapshot.results, snapshot.tickets, RESULTS.name)
    )
    if not snapshot.has(TICKET_FEED):
        return violations
    return violations.union(
        constraints.ticket_violations(
            snapshot.read(TICKET_FEED), TICKET_FEED.name, "ticket_id"
        )
    )


def completed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of tickets with results for both variants, regardless of model."""
    return backlog.completed_tickets(Snapshot(spark, folder).results)


def update_ticket_status(spark: SparkSession, folder: str) -> DataFrame:
    """Mark tickets with results for both variants as processed and return every ticket's status."""
    store = Snapshot(spark, folder).trial_store(TICKETS, RESULTS)
    updated_df = upkeep.mark_processed(store).withColumn("changed", F.lit(True))
    return (
        store.read(TICKETS)
        .join(backlog.count_answered_variants(store.read(RESULTS)), "id", "left")
        .join(updated_df, "id", "left")
        .select(
            "id",
            zero_if_null("variants").alias("variants"),
            "status",
            is_true("changed").alias("changed"),
        )
    )


def reapply_escalation_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute escalation flags with the current threshold and return the results that changed."""
    return upkeep.reapply_threshold(Snapshot(spark, folder).trial_store(RESULTS))


def upsert_latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert legacy and current results, keeping the latest record per ticket and experiment."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    upkeep.merge_latest_results(store, snapshot.read(LEGACY_RESULTS), is_legacy=True)
    upkeep.merge_latest_results(store, snapshot.results)
    return store.read(upkeep.LATEST_RESULTS).drop("is_legacy")


def refresh_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily token usage and cost after refreshing with about half of the results, then with all of them."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    cutoff_id = snapshot.results.agg(F.floor(zero_if_null(F.avg("id")))).first()[0]
    upkeep.refresh_daily_spend(store, snapshot.results.filter(F.col("id") <= cutoff_id))
    upkeep.refresh_daily_spend(store, snapshot.results)
    return upkeep.daily_spend(store, snapshot.settings.cost_profile())
