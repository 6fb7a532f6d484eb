"""Streaming job that triages tickets as they arrive."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketmill.functions.columns import is_true
from ticketmill.inference.endpoint import Endpoint
from ticketmill.operators.backlog import explode_by_experiment
from ticketmill.operators.constraints import first_ticket_violation
from ticketmill.plans.experiment import Run, RunOptions
from ticketmill.plans.upkeep import set_processed
from ticketmill.settings import Experiment
from ticketmill.sizing import KeySet, coalesce_if_small
from ticketmill.sources.files import observe_metrics
from ticketmill.sources.scratch import materialize
from ticketmill.sources.store import Store, Transaction
from ticketmill.sources.tables import RESULTS, TICKETS, Table
from ticketmill.streaming.runner import Inbox, claim_batch, start
from ticketmill.vocabulary import EXPERIMENT_KEY, PROCESSED, VARIANTS

REJECTED_TICKETS = Table("rejected_tickets", {**TICKETS.columns, "reason": "string"})

_QUERY_NAME = "triage"


def start_triage_stream(
    store: Store,
    inbox: Inbox,
    endpoint: Endpoint,
    experiments: Sequence[Experiment],
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Insert new tickets and run inference for each incoming ticket and experiment that has no result yet.

    If an ID already exists, inference uses the stored ticket. Tickets that violate table constraints are
    quarantined, and failed calls are logged and remain pending for a poll or batch run. Each micro-batch is
    checked against the store once, so a batch replayed after a crash does only the remaining work. Tickets,
    results, log entries and statuses are then committed atomically per chunk.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, violation_metrics = observe_metrics(batch_df, count=F.count("reason"))
        batch_df = coalesce_if_small(materialize(batch_df, "arrivals"))
        if violation_metrics.get["count"]:
            with store.transaction() as txn:
                if claim_batch(txn, _QUERY_NAME, batch_id):
                    txn.append(
                        REJECTED_TICKETS, batch_df.filter(F.col("reason").isNotNull())
                    )
        valid_df = batch_df.filter(F.col("reason").isNull())
        ticket_ids = KeySet(valid_df, "id")
        _triage_batch(
            Run(store, endpoint.for_tickets(ticket_ids), experiments, options),
            valid_df,
            ticket_ids,
        )

    reason = F.when(F.col("id").isNull(), "null_id").otherwise(first_ticket_violation())
    return start(
        store,
        _QUERY_NAME,
        inbox,
        inbox.watch(store.spark, TICKETS).withColumn("reason", reason),
        process_batch,
    )


def _triage_batch(run: Run, batch_df: DataFrame, ticket_ids: KeySet) -> None:
    snapshot_paths = set(run.store.latest().paths.get(TICKETS.name, []))
    state_df, metrics = observe_metrics(
        _look_up_ticket_state(run, batch_df, ticket_ids), stored=F.count_if("is_stored")
    )
    state_df = materialize(state_df, "known")
    requested_variants = {experiment.variant for experiment in run.experiments}

    def write_tickets(
        chunk_df: DataFrame, txn: Transaction, results_df: DataFrame
    ) -> None:
        has_variant = {variant: is_true(variant) for variant in VARIANTS}
        for variant in requested_variants:
            has_variant[variant] |= F.col("id").isin(
                results_df.filter(F.col("variant") == variant).select("ticket_id")
            )
        newly_done = reduce(and_, has_variant.values()) & ~F.col("status").eqNullSafe(
            PROCESSED
        )
        new_df = chunk_df.filter("NOT is_stored").join(
            txn.read(TICKETS, snapshot_paths), "id", "left_anti"
        )
        if metrics.get["stored"]:
            set_processed(
                txn,
                materialize(
                    chunk_df.filter(F.col("is_stored") & newly_done).select("id"),
                    "completed",
                ),
            )
        txn.append(
            TICKETS,
            new_df.withColumn(
                "status", F.when(newly_done, PROCESSED).otherwise(F.col("status"))
            ),
        )

    for chunk_df in run.in_chunks(state_df, len(run.experiments)):
        pending_df = explode_by_experiment(
            chunk_df, run.experiments, per_experiment=["answered"]
        ).filter(~is_true("answered"))
        run.answer_chunk(pending_df, partial(write_tickets, chunk_df))


def _look_up_ticket_state(
    run: Run, batch_df: DataFrame, ticket_ids: KeySet
) -> DataFrame:
    """Return one row per incoming ticket, with `is_stored`, `answered` per experiment and a result flag per variant.

    Incoming tickets, stored tickets and results are unioned and aggregated once, so skewed ticket IDs stay cheap.
    """
    content = F.struct(*(name for name in TICKETS.columns if name != "id"))
    tickets_df = run.store.read(TICKETS).select("id", content.alias("stored"))
    results_df = run.store.read(RESULTS).select(
        F.col("ticket_id").alias("id"), *EXPERIMENT_KEY
    )
    matched_df = ticket_ids.find(
        tickets_df.unionByName(results_df, allowMissingColumns=True), "id"
    )
    combined_df = batch_df.select("id", content.alias("arrived")).unionByName(
        matched_df, allowMissingColumns=True
    )
    summary_df = combined_df.groupBy("id").agg(
        F.coalesce(
            F.first("stored", ignorenulls=True), F.first("arrived", ignorenulls=True)
        ).alias("ticket"),
        (F.count("stored") > 0).alias("is_stored"),
        F.array(
            *(F.bool_or(experiment.owns_row()) for experiment in run.experiments)
        ).alias("answered"),
        *(
            F.bool_or(F.col("variant") == variant).alias(variant)
            for variant in VARIANTS
        ),
    )
    return summary_df.select("id", "ticket.*", "is_stored", "answered", *VARIANTS)
