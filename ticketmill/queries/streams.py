"""Queries that replay a snapshot table through a streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.columns import is_true, zero_if_null
from ticketmill.inference.answers import ANSWER_COLUMNS, TOKEN_COLUMNS
from ticketmill.inference.recorded import RecordedEndpoint
from ticketmill.operators.numbering import highest_id
from ticketmill.plans.experiment import CALL_LOG
from ticketmill.settings import Settings, in_experiments
from ticketmill.sources import scratch
from ticketmill.sources.exports import parse_archive_file_id
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.store import Store
from ticketmill.sources.tables import (
    EXPORT_FILES,
    EXPORT_ROWS,
    RESULTS,
    TICKET_FEED,
    TICKETS,
)
from ticketmill.streaming import monitors, tickets
from ticketmill.streaming.polling import PollRequest, poll_backlog
from ticketmill.streaming.replay import replay_exports, replay_rows
from ticketmill.streaming.triage import start_triage_stream
from ticketmill.vocabulary import DEFAULT_PROVIDER, TICKET_CONTENT, ZERO_SHOT


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV exports as a file stream and return the stored tickets with their source file IDs."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_exports(
        snapshot.read(EXPORT_FILES),
        lambda source: tickets.ingest_exports(store, source),
    )
    with_origins_df = store.read(TICKETS).join(store.read(tickets.TICKET_ORIGINS), "id")
    return with_origins_df.select(
        "id",
        parse_archive_file_id("export").alias("file_id"),
        *TICKET_CONTENT,
        "status",
    )


def stream_distinct_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of export records and return the deduplicated tickets."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_rows(
        snapshot.read(EXPORT_ROWS),
        lambda source: tickets.ingest_distinct_records(store, source),
    )
    return store.read(TICKETS).drop("id")


def stream_ticket_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert tickets from the feed and return each with the ID of its last applied message."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(TICKETS)
    replay_rows(
        snapshot.read(TICKET_FEED), lambda source: tickets.follow_feed(store, source)
    )
    return store.read(TICKETS).join(
        store.read(tickets.TICKET_VERSIONS).drop("sent_at"), "id", "left"
    )


def triage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Triage a stream of tickets with the zero-shot prompt and return the new results."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(RESULTS)
    endpoint = RecordedEndpoint(snapshot.calls)
    experiments = snapshot.settings.experiments(DEFAULT_PROVIDER, ZERO_SHOT)
    replay_rows(
        snapshot.tickets,
        lambda source: start_triage_stream(store, source, endpoint, experiments),
    )
    new_results_df = store.read(RESULTS).filter(
        F.col("id") > highest_id(snapshot.results)
    )
    return new_results_df.select(
        "ticket_id", *ANSWER_COLUMNS, "latency_ms", *TOKEN_COLUMNS
    )


def poll_stored_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Poll the store's backlog as a separate writer loads tickets, and return each ticket's final state.

    Tickets are loaded in two batches. The job polls once after the first, then restarts and drains the backlog
    after the second. Each retry of a failed ticket replays its next recorded call. Prompts are read from text files.
    """
    snapshot = Snapshot(spark, folder)
    writer_store = snapshot.trial_store(RESULTS)
    prompts_dir = scratch.new_scratch_location(spark, "prompts")
    for variant, template in snapshot.settings.templates.items():
        (prompts_dir / f"{variant}.txt").create_text(template)
    endpoint = RecordedEndpoint(
        snapshot.calls, call_log=partial(writer_store.read, CALL_LOG)
    )
    read_settings = partial(Settings, spark, folder, prompts_dir.path)

    in_first_batch = F.hash("id") < 0
    for batch_filter, request in (
        (in_first_batch, PollRequest()),
        (~in_first_batch, PollRequest(until_drained=True)),
    ):
        with writer_store.transaction() as txn:
            txn.append(TICKETS, snapshot.tickets.filter(batch_filter))
        (run,) = poll_backlog(
            Store(spark, writer_store.root.path), endpoint, read_settings, [request]
        )

    is_new = F.col("id") > highest_id(snapshot.results)
    new_answer = F.first(
        F.when(is_new, F.struct("pred_category", "confidence", "escalated")),
        ignorenulls=True,
    )
    results_df = writer_store.read(RESULTS).filter(in_experiments(run.experiments))
    answers_df = results_df.groupBy("ticket_id").agg(
        F.bool_or(~is_new).alias("earlier"), new_answer.alias("answer")
    )
    call_counts_df = (
        writer_store.read(CALL_LOG)
        .groupBy("ticket_id")
        .agg(F.count("call_id").alias("calls"))
    )
    state = (
        F.when(is_true("earlier"), "earlier")
        .when(F.col("answer").isNotNull(), "answered")
        .otherwise("pending")
    )
    return (
        writer_store.read(TICKETS)
        .withColumnRenamed("id", "ticket_id")
        .join(answers_df, "ticket_id", "left")
        .join(call_counts_df, "ticket_id", "left")
        .select(
            "ticket_id",
            state.alias("state"),
            zero_if_null("calls").alias("calls_used"),
            "answer.*",
            "status",
        )
    )


def stream_variant_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-experiment metrics incrementally from a stream of results."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(TICKETS)
    cost_profile = snapshot.settings.cost_profile()
    replay_rows(
        snapshot.results,
        lambda source: monitors.track_variant_metrics(store, source, cost_profile),
    )
    return store.read(monitors.VARIANT_METRICS)


def stream_ticket_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track which tickets have streamed results for both variants, and when each was completed."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_rows(
        snapshot.results, lambda source: monitors.track_completion(store, source)
    )
    return store.read(monitors.TICKET_COMPLETION).select(
        "ticket_id", "results", "status", "completed_at"
    )


def stream_call_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls, attempts, throttled attempts and failures per model and hour from a stream of calls."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_rows(
        snapshot.calls, lambda source: monitors.track_call_health(store, source)
    )
    return store.read(monitors.CALL_HEALTH)


def stream_variant_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Track tickets on which a model's two variants disagree in a stream of results."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_rows(
        snapshot.results, lambda source: monitors.track_disagreements(store, source)
    )
    return store.read(monitors.DISAGREEMENTS)


def stream_escalation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each experiment's escalation rate over one-day sliding windows and flag rates above the threshold."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    replay_rows(
        snapshot.results, lambda source: monitors.track_escalations(store, source)
    )
    return store.read(monitors.ESCALATION_WINDOWS)
