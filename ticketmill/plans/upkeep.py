"""Idempotent maintenance jobs that update stored rows and derived tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.evaluation.scoring import fill_unknown_models
from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.dates import utc_date
from ticketmill.inference.answers import escalation_flag
from ticketmill.monitoring import usage
from ticketmill.operators.backlog import completed_tickets
from ticketmill.plans.setup import align_to_current_schema
from ticketmill.settings import CostProfile
from ticketmill.sizing import KeySet
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store, Transaction, Transform
from ticketmill.sources.tables import (
    MODEL_COLUMNS,
    RESULTS,
    RUN_KEY_COLUMNS,
    TICKETS,
    Table,
)
from ticketmill.vocabulary import ESCALATION_THRESHOLD, MODEL_KEY, PROCESSED, RUN_KEY

_LATEST_VALUE_COLUMNS = (
    "id",
    "pred_category",
    "pred_priority",
    "pred_sentiment",
    "confidence",
    "created_at",
)

LATEST_RESULTS = Table(
    "latest_results",
    {
        **RUN_KEY_COLUMNS,
        **{name: RESULTS.columns[name] for name in _LATEST_VALUE_COLUMNS},
        "is_legacy": "boolean",
    },
    key=RUN_KEY,
)

DAILY_SPEND = Table(
    "daily_spend",
    {
        **MODEL_COLUMNS,
        "spend_date": "date",
        "results": "bigint",
        "prompt_tokens": "bigint",
        "completion_tokens": "bigint",
    },
    key=(*MODEL_KEY, "spend_date"),
)


def mark_processed(store: Store) -> DataFrame:
    """Mark tickets with results for both variants as processed, and return the `id` of each updated ticket."""
    with store.transaction() as txn:
        unprocessed = (
            txn.read(TICKETS)
            .filter(~F.col("status").eqNullSafe(PROCESSED))
            .select("id")
        )
        ticket_ids = materialize(
            unprocessed.join(completed_tickets(txn.read(RESULTS)), "id", "left_semi"),
            "completed",
        )
        set_processed(txn, ticket_ids)
    return ticket_ids


def set_processed(txn: Transaction, ticket_ids: DataFrame) -> None:
    """Mark stored tickets as processed if their `id` is in `ticket_ids`, which is evaluated more than once."""

    def update_status(tickets: DataFrame) -> DataFrame:
        joined = tickets.join(
            ticket_ids.withColumn("new_status", F.lit(PROCESSED)), "id", "left"
        )
        return joined.withColumn("status", F.coalesce("new_status", "status"))

    if not ticket_ids.isEmpty():
        txn.update(
            TICKETS,
            find=lambda tickets: KeySet(ticket_ids, "id").find(tickets, "id"),
            edit=update_status,
        )


def reapply_threshold(
    store: Store, threshold: float = ESCALATION_THRESHOLD
) -> DataFrame:
    """Recompute the stored escalation flags using `threshold`, and return the results whose flag changed."""
    flag = escalation_flag("confidence", threshold)

    def filter_stale(results: DataFrame) -> DataFrame:
        return results.filter(~F.col("escalated").eqNullSafe(flag))

    with store.transaction() as txn:
        changed = filter_stale(txn.read(RESULTS))
        txn.update(
            RESULTS,
            find=filter_stale,
            edit=lambda results: results.withColumn("escalated", flag),
        )
    return changed.select(
        "id",
        "ticket_id",
        "confidence",
        F.col("escalated").alias("old_escalated"),
        flag.alias("new_escalated"),
    )


def merge_latest_results(
    store: Store, results: DataFrame, is_legacy: bool = False
) -> None:
    """Upsert the latest result per run key by `created_at`, breaking ties by highest id, then non-legacy first."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        recency = F.struct("created_at", "id", ~F.col("is_legacy"))
        latest = F.max_by(F.struct(*_LATEST_VALUE_COLUMNS, "is_legacy"), recency).alias(
            "winner"
        )
        return df.groupBy(*RUN_KEY).agg(latest).select(*RUN_KEY, "winner.*")

    updates = fill_unknown_models(align_to_current_schema(results)).withColumn(
        "is_legacy", F.lit(is_legacy)
    )
    with store.transaction() as txn:
        txn.accumulate(LATEST_RESULTS, updates, get_latest_records)


def refresh_daily_spend(store: Store, results: DataFrame) -> None:
    """Incrementally merge new results into the token totals per model and day."""

    def aggregate_daily_tokens(new_results: DataFrame) -> DataFrame:
        by_day = fill_unknown_models(new_results).groupBy(
            *MODEL_KEY, utc_date("created_at").alias("spend_date")
        )
        token_sums = (
            F.sum(zero_if_null(name)).alias(name)
            for name in ("prompt_tokens", "completion_tokens")
        )
        return by_day.agg(F.count("*").alias("results"), *token_sums).filter(
            F.col("spend_date").isNotNull()
        )

    _merge_incremental_results(
        store, DAILY_SPEND, results, aggregate_daily_tokens, DAILY_SPEND.sum_by_key
    )


def daily_spend(store: Store, profile: CostProfile) -> DataFrame:
    """Return daily spend at the profile's prices. The table stores token counts, so price changes need no rebuild."""
    cumulative_window = Window.partitionBy(*MODEL_KEY).orderBy("spend_date")
    return store.read(DAILY_SPEND).select(
        *DAILY_SPEND.key,
        "results",
        (F.col("prompt_tokens") + F.col("completion_tokens")).alias("tokens"),
        profile.cost().alias("cost_usd"),
        F.sum(profile.cost()).over(cumulative_window).alias("running_cost_usd"),
    )


def refresh_weekly_coverage(store: Store, results: DataFrame) -> None:
    """Incrementally merge new results into the weekly sketches of answered tickets."""
    _merge_incremental_results(
        store, usage.WEEKLY_COVERAGE, results, usage.sketch_weeks, usage.combine_weeks
    )


def compact(store: Store, table: Table) -> None:
    """Compact a table's small files, sorting rows by the columns used for lookups."""
    with store.transaction() as txn:
        df = txn.read(table)
        sort_columns = table.partition_by + (table.sort_by or table.key)
        txn.replace(
            table, df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance")
        )


def _merge_incremental_results(
    store: Store,
    table: Table,
    results: DataFrame,
    aggregate: Transform,
    combine: Transform,
) -> None:
    """Aggregate the results with ids above the table's high-water mark and merge them into `table`.

    Ids increase in insertion order, so a late-arriving result is still picked up and updates its original date.
    """
    watermark_key = f"{table.name}/last_result_id"
    with store.transaction() as txn:
        watermark = txn.mark(watermark_key)
        new_results = (
            results if watermark is None else results.filter(F.col("id") > watermark)
        )
        max_id = new_results.agg(F.max("id")).first()[0]
        if max_id is not None:
            txn.accumulate(table, aggregate(new_results), combine)
            txn.marks[watermark_key] = max_id
