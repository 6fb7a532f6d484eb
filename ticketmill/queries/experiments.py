"""End-to-end experiment runs. All except `live_model_inference` replay the snapshot's recorded calls."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.evaluation.metrics import variant_metrics
from ticketmill.functions.columns import zero_if_null
from ticketmill.inference.answers import ANSWER_COLUMNS, ANSWERED, TOKEN_COLUMNS
from ticketmill.inference.endpoint import Endpoint
from ticketmill.inference.http import HttpEndpoint
from ticketmill.inference.policy import CallPolicy
from ticketmill.inference.recorded import RecordedEndpoint
from ticketmill.operators.backlog import pending_work
from ticketmill.operators.numbering import highest_id
from ticketmill.plans import experiment
from ticketmill.plans.experiment import Run, RunOptions
from ticketmill.plans.setup import set_up_store
from ticketmill.plans.study import run_study
from ticketmill.settings import in_experiments
from ticketmill.sources.scratch import get_checkpoint_folder
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tables import BATCH_REQUESTS, LEGACY_RESULTS, RESULTS, TICKETS
from ticketmill.vocabulary import DEFAULT_PROVIDER, EXPERIMENT_KEY, RUN_KEY, VARIANTS

log = logging.getLogger(__name__)

SMOKE_TICKETS = 5


def run_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default provider with both variants and return the new results."""
    run = _create_trial_run(Snapshot(spark, folder), DEFAULT_PROVIDER)
    experiment.run_experiment(run)
    return run.results.drop("created_at")


def run_smoke_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Smoke-test the default provider on the five lowest pending ticket ids per variant and return the outcomes."""
    run = _create_trial_run(Snapshot(spark, folder), DEFAULT_PROVIDER)
    experiment.run_experiment(run, limit=SMOKE_TICKETS)
    outcomes = _join_stored_results(run.calls, run)
    return outcomes.select(
        "variant", "ticket_id", "stored", "pred_category", "confidence", "escalated"
    )


def resume_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a run midway, resume it, and return each ticket's result counts and status."""
    snapshot = Snapshot(spark, folder)
    resumed_run = _create_trial_run(snapshot, DEFAULT_PROVIDER)
    store = resumed_run.store
    previous_max_id = highest_id(snapshot.results)

    half_backlog_options = RunOptions(
        chunk_size=max(1, resumed_run.pending().count() // 2)
    )
    interrupted_run = Run(
        store, resumed_run.endpoint, resumed_run.experiments, half_backlog_options
    )
    experiment.run_experiment(interrupted_run, should_stop=lambda: True)
    experiment.run_experiment(resumed_run)

    counts = (
        store.read(RESULTS)
        .filter(in_experiments(resumed_run.experiments))
        .groupBy("ticket_id")
        .agg(
            *(
                F.count_if(F.col("variant") == variant).alias(f"{variant}_results")
                for variant in VARIANTS
            ),
            F.count_if(F.col("id") > previous_max_id).alias("new_results"),
        )
    )
    tickets = store.read(TICKETS).withColumnRenamed("id", "ticket_id")
    return (
        tickets.join(counts, "ticket_id", "left")
        .select(*counts.columns, "status")
        .fillna(0)
    )


def drain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the backlog for all providers and return each item's call count and whether it was answered."""
    run = _create_trial_run(Snapshot(spark, folder))
    pending = run.pending()
    experiment.drain_backlog(run)
    call_stats = run.calls.groupBy(*RUN_KEY).agg(
        F.count("*").alias("calls_used"),
        F.max(F.when(F.col("outcome") == ANSWERED, F.col("call_id"))).alias("call_id"),
    )
    return _join_stored_results(
        pending.join(call_stats, list(RUN_KEY), "left"), run
    ).select(
        "ticket_id",
        "provider",
        "variant",
        zero_if_null("calls_used").alias("calls_used"),
        F.col("stored").alias("answered"),
        "call_id",
        "pred_category",
        "confidence",
    )


def serve_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets each batch request claimed from the queue, and whether they were answered."""
    snapshot = Snapshot(spark, folder)
    run = _create_trial_run(snapshot)
    claimed = experiment.serve_requests(run, snapshot.read(BATCH_REQUESTS))
    return _join_stored_results(claimed, run).select(
        "request_id", "provider", "variant", "ticket_id", "stored", "pred_category"
    )


def paced_inference(
    spark: SparkSession, folder: str, pause: float = 0.00002
) -> DataFrame:
    """Return each pending item's send time and outcome under a cluster-wide rate limit of one call per `pause`.

    Recorded responses are replayed through the same workers that call a live endpoint, with real delays.
    Replay has no provider rate limit, so the default pause is short.
    """
    policy = CallPolicy(pause=pause, concurrency=spark.sparkContext.defaultParallelism)
    run = _create_trial_run(Snapshot(spark, folder), options=RunOptions(policy))
    experiment.run_experiment(run)
    return run.calls.select(*RUN_KEY, "sent_at", "outcome", "attempts", "latency_ms")


def live_model_inference(
    spark: SparkSession,
    folder: str,
    store_location: str | None = None,
    endpoint: Endpoint = HttpEndpoint(),
) -> DataFrame:
    """Send every pending item to its provider over HTTP, and return each outcome with its answer.

    These calls cost money, so answers are written chunk by chunk to a persistent store: at `store_location`,
    from which a later run can resume, or else in a new folder under the shared checkpoint folder. Items whose
    provider has no API key are neither rendered nor sent, and their outcome is 'missing_key'.
    """
    snapshot = Snapshot(spark, folder)
    experiments = snapshot.settings.experiments()
    missing_keys = endpoint.missing_keys(spark, experiments)
    runnable = [exp for exp in experiments if exp.provider.key_env not in missing_keys]
    pending = pending_work(snapshot.tickets, snapshot.results, experiments)
    skipped = pending.filter(
        ~F.col("provider").isin([exp.provider.name for exp in runnable])
    )
    calls = skipped.select(
        *RUN_KEY, F.lit("missing_key").alias("outcome"), F.lit(0).alias("attempts")
    )
    results = RESULTS.empty(spark)
    if runnable:
        location = (
            store_location
            or f"{get_checkpoint_folder(spark)}/ticketmill-answers-{uuid.uuid4().hex}"
        )
        log.warning("Making paid calls. The answers are stored in %s", location)
        run = Run(
            set_up_store(spark, location, start_from=snapshot), endpoint, runnable
        )
        experiment.run_experiment(run)
        calls = calls.union(run.calls.select(*calls.columns))
        results = run.results
    outcomes = calls.join(results, list(RUN_KEY), "left")
    return outcomes.select(
        *calls.columns, *ANSWER_COLUMNS, "latency_ms", *TOKEN_COLUMNS
    )


def experiment_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, run both providers and publish the report; return each experiment's metrics and new result count."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store(TICKETS, RESULTS)
    study = run_study(
        spark,
        store.root.path,
        settings=snapshot.settings,
        endpoint=RecordedEndpoint(snapshot.calls),
        providers=["groq", "OpenAI"],
        output=(store.root / "report.md").path,
        legacy_results=snapshot.read(LEGACY_RESULTS),
    )
    new_result_counts = study.new_results.groupBy(*EXPERIMENT_KEY).agg(
        F.count("*").alias("new_results")
    )
    metrics = variant_metrics(study.tally, snapshot.settings.cost_profile())
    return new_result_counts.join(metrics, list(EXPERIMENT_KEY), "right").fillna(
        0, subset=["new_results"]
    )


def _create_trial_run(
    snapshot: Snapshot, provider: str | None = None, options: RunOptions = RunOptions()
) -> Run:
    store = snapshot.trial_store(TICKETS, RESULTS)
    return Run(
        store,
        RecordedEndpoint(snapshot.calls),
        snapshot.settings.experiments(provider),
        options,
    )


def _join_stored_results(items: DataFrame, run: Run) -> DataFrame:
    """Left-join `items` to the run's results, with a `stored` flag for the items that have one."""
    return items.join(run.results, list(RUN_KEY), "left").withColumn(
        "stored", F.col("id").isNotNull()
    )
