"""Streaming jobs that maintain monitoring tables for triage results and model calls.

Arbitrarily late data must still be counted, so these queries use no watermarks. All state is kept in the
store's tables, so it is committed with each micro-batch and cleared by any load that replaces the tickets.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketmill.evaluation.metrics import (
    METRIC_AGGREGATES,
    aggregate_results,
    variant_metrics,
)
from ticketmill.evaluation.scoring import fill_unknown_models
from ticketmill.functions.columns import is_true, zero_if_null
from ticketmill.functions.dates import HOUR, floor_time
from ticketmill.functions.text import casefold
from ticketmill.inference.policy import FIRST_ERROR_STATUS, TOO_MANY_REQUESTS
from ticketmill.settings import CostProfile
from ticketmill.sizing import KeySet
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import (
    EXPERIMENT_COLUMNS,
    MODEL_CALLS,
    MODEL_COLUMNS,
    RESULTS,
    TICKETS,
    Table,
)
from ticketmill.streaming.runner import Inbox, start_exactly_once
from ticketmill.vocabulary import (
    EXPERIMENT_KEY,
    MODEL_KEY,
    PENDING,
    PROCESSED,
    VARIANTS,
)

VARIANT_METRICS = Table(
    "variant_metrics",
    {
        **EXPERIMENT_COLUMNS,
        "tickets": "bigint",
        "category_accuracy": "double",
        "priority_accuracy": "double",
        "avg_confidence": "double",
        "escalation_rate": "double",
        "avg_latency_ms": "double",
        "avg_tokens": "double",
        "total_estimated_cost_usd": "double",
    },
    key=EXPERIMENT_KEY,
)

TICKET_COMPLETION = Table(
    "ticket_completion",
    {
        "ticket_id": "bigint",
        "results": "bigint",
        "status": "string",
        "completed_at": "timestamp",
        **{f"{variant}_results": "bigint" for variant in VARIANTS},
        **{f"{variant}_since": "timestamp" for variant in VARIANTS},
    },
    key=("ticket_id",),
)

CALL_HEALTH = Table(
    "call_health",
    {
        **MODEL_COLUMNS,
        "hour_start": "timestamp",
        "calls": "bigint",
        "attempts": "bigint",
        "throttled_attempts": "bigint",
        "failed_calls": "bigint",
        "elapsed_ms": "bigint",
    },
    key=(*MODEL_KEY, "hour_start"),
)

COUNTED_CALLS = Table("counted_calls", {"call_id": "bigint"}, key=("call_id",))

DISAGREEMENTS = Table(
    "variant_disagreements",
    {
        "ticket_id": "bigint",
        **MODEL_COLUMNS,
        **{f"{variant}_id": "bigint" for variant in VARIANTS},
        **{f"{variant}_category": "string" for variant in VARIANTS},
    },
    key=("ticket_id", *MODEL_KEY),
)

# The latest prediction of each variant per ticket and model, whether or not they disagree.
CURRENT_PAIRS = replace(DISAGREEMENTS, name="current_pairs")

ESCALATION_WINDOWS = Table(
    "escalation_windows",
    {
        **EXPERIMENT_COLUMNS,
        "window_start": "timestamp",
        "results": "bigint",
        "escalations": "bigint",
        "escalation_rate": "double",
        "alert": "boolean",
    },
    key=(*EXPERIMENT_KEY, "window_start"),
)


def track_variant_metrics(
    store: Store, inbox: Inbox, profile: CostProfile
) -> StreamingQuery:
    """Maintain per-experiment metrics by scoring incoming results against the stored tickets."""

    def apply_batch(txn: Transaction, results_df: DataFrame) -> None:
        delta_df = aggregate_results(
            results_df, KeySet(results_df, "ticket_id").find(store.read(TICKETS), "id")
        )
        totals_df = txn.replace(
            METRIC_AGGREGATES,
            METRIC_AGGREGATES.sum_by_key(
                txn.read(METRIC_AGGREGATES).unionByName(delta_df)
            ),
        )
        txn.replace(VARIANT_METRICS, variant_metrics(totals_df, profile))

    results_df = inbox.watch(store.spark, RESULTS).drop(
        "draft_response", "pred_sentiment", "created_at"
    )
    return start_exactly_once(
        store, VARIANT_METRICS.name, inbox, results_df, apply_batch
    )


def track_completion(store: Store, inbox: Inbox) -> StreamingQuery:
    """Track whether each ticket has results for both variants, and when it was completed."""
    count_cols = [f"{variant}_results" for variant in VARIANTS]
    time_cols = [f"{variant}_since" for variant in VARIANTS]

    def aggregate_by_ticket(df: DataFrame) -> DataFrame:
        tickets_df = df.groupBy("ticket_id").agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(F.min(name).alias(name) for name in time_cols),
        )
        has_all_timestamps = F.least(*(F.col(name).isNotNull() for name in time_cols))
        return tickets_df.withColumns(
            {
                "results": sum(map(F.col, count_cols)),
                "status": F.when(F.least(*count_cols) > 0, PROCESSED).otherwise(
                    PENDING
                ),
                "completed_at": F.when(has_all_timestamps, F.greatest(*time_cols)),
            }
        )

    def apply_batch(txn: Transaction, results_df: DataFrame) -> None:
        txn.accumulate(
            TICKET_COMPLETION, aggregate_by_ticket(results_df), aggregate_by_ticket
        )

    variant_conditions = [F.col("variant") == variant for variant in VARIANTS]
    results_df = inbox.watch(store.spark, RESULTS).select(
        "ticket_id",
        *(
            condition.cast("int").alias(name)
            for condition, name in zip(variant_conditions, count_cols)
        ),
        *(
            F.when(condition, F.col("created_at")).alias(name)
            for condition, name in zip(variant_conditions, time_cols)
        ),
    )
    return start_exactly_once(
        store, TICKET_COMPLETION.name, inbox, results_df, apply_batch
    )


def track_call_health(store: Store, inbox: Inbox) -> StreamingQuery:
    """Maintain hourly counts of calls, attempts, throttled attempts and failures, deduplicating redelivered calls."""

    def apply_batch(txn: Transaction, calls_df: DataFrame) -> None:
        distinct_df = materialize(calls_df.distinct(), "calls")
        counted_df = KeySet(distinct_df, "call_id").find(
            txn.read(COUNTED_CALLS), "call_id"
        )
        new_calls_df = distinct_df.join(counted_df, "call_id", "left_anti")
        txn.accumulate(
            CALL_HEALTH, CALL_HEALTH.sum_by_key(new_calls_df), CALL_HEALTH.sum_by_key
        )
        txn.append(COUNTED_CALLS, new_calls_df)

    statuses = F.coalesce("replies.status", F.array())
    elapsed_ms = F.aggregate(
        "replies.elapsed_ms",
        F.lit(0).cast("bigint"),
        lambda acc, ms: acc + zero_if_null(ms),
    )
    calls_df = (
        inbox.watch(store.spark, MODEL_CALLS)
        .filter(F.col("started_at").isNotNull())
        .select(
            "call_id",
            *MODEL_KEY,
            floor_time("started_at", HOUR).alias("hour_start"),
            F.lit(1).alias("calls"),
            F.size(statuses).alias("attempts"),
            F.size(
                F.filter(statuses, lambda status: status == TOO_MANY_REQUESTS)
            ).alias("throttled_attempts"),
            (~is_true(F.try_element_at(statuses, F.lit(-1)) < FIRST_ERROR_STATUS))
            .cast("int")
            .alias("failed_calls"),
            zero_if_null(elapsed_ms).alias("elapsed_ms"),
        )
    )
    return start_exactly_once(store, CALL_HEALTH.name, inbox, calls_df, apply_batch)


def track_disagreements(store: Store, inbox: Inbox) -> StreamingQuery:
    """Track the tickets for which a model's latest zero-shot and few-shot category predictions differ."""
    key_cols = list(DISAGREEMENTS.key)

    def get_latest_predictions(df: DataFrame) -> DataFrame:
        ids = (F.max(f"{variant}_id").alias(f"{variant}_id") for variant in VARIANTS)
        categories = (
            F.max_by(f"{name}_category", f"{name}_id").alias(f"{name}_category")
            for name in VARIANTS
        )
        return df.groupBy(*key_cols).agg(*ids, *categories)

    def merge_disagreements(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        has_both = F.col("zero_shot_id").isNotNull() & F.col("few_shot_id").isNotNull()
        is_mismatch = ~casefold("zero_shot_category").eqNullSafe(
            casefold("few_shot_category")
        )
        return target_df.join(updates_df, key_cols, "left_anti").unionByName(
            updates_df.filter(has_both & is_mismatch)
        )

    def apply_batch(txn: Transaction, results_df: DataFrame) -> None:
        existing_df = KeySet(results_df, "ticket_id").find(
            txn.read(CURRENT_PAIRS), "ticket_id"
        )
        updates_df = materialize(
            get_latest_predictions(existing_df.unionByName(results_df)), "pairs"
        )
        txn.upsert(CURRENT_PAIRS, updates_df)
        txn.merge(DISAGREEMENTS, updates_df, merge_disagreements)

    results_df = fill_unknown_models(inbox.watch(store.spark, RESULTS)).select(
        *key_cols,
        *(
            F.when(F.col("variant") == variant, F.col(source_col)).alias(
                f"{variant}_{suffix}"
            )
            for suffix, source_col in (("id", "id"), ("category", "pred_category"))
            for variant in VARIANTS
        ),
    )
    return start_exactly_once(store, CURRENT_PAIRS.name, inbox, results_df, apply_batch)


def track_escalations(
    store: Store, inbox: Inbox, alert_rate: float = 0.25, min_results: int = 10
) -> StreamingQuery:
    """Track each experiment's escalation rate over 24-hour windows sliding every 6 hours, and flag high rates."""

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("results", "escalations"))
        rate = F.col("escalations") / F.col("results")
        alert = (F.col("results") >= min_results) & (rate > alert_rate)
        return (
            df.groupBy(*ESCALATION_WINDOWS.key)
            .agg(*sums)
            .withColumns({"escalation_rate": rate, "alert": alert})
        )

    def apply_batch(txn: Transaction, results_df: DataFrame) -> None:
        txn.accumulate(
            ESCALATION_WINDOWS, aggregate_by_window(results_df), aggregate_by_window
        )

    results_df = (
        fill_unknown_models(inbox.watch(store.spark, RESULTS))
        .filter(F.col("escalated").isNotNull())
        .select(
            *EXPERIMENT_KEY,
            F.window("created_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("results"),
            (F.col("escalated") == 1).cast("int").alias("escalations"),
        )
    )
    return start_exactly_once(
        store, "escalation_counts", inbox, results_df, apply_batch
    )
