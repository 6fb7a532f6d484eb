"""CLI command handlers. Each handler uses its docstring as help text and may return an exit status."""

import argparse
import logging
import math
import os
import time
from dataclasses import replace
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from ticketmill import queries
from ticketmill.errors import Refused
from ticketmill.inference.endpoint import Endpoint
from ticketmill.inference.http import HttpEndpoint
from ticketmill.inference.policy import CallPolicy
from ticketmill.inference.recorded import RecordedEndpoint
from ticketmill.learning import baselines
from ticketmill.monitoring import usage
from ticketmill.operators.cleaning import require_columns
from ticketmill.plans import experiment, load, upkeep
from ticketmill.plans.publish import publish_report, aggregate_stored_results
from ticketmill.plans.setup import set_up_store
from ticketmill.plans.study import run_study
from ticketmill.settings import Settings
from ticketmill.sources import tables
from ticketmill.sources.exports import Exports
from ticketmill.sources.files import uri_pattern
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.store import Store
from ticketmill.streaming import monitors, tickets
from ticketmill.streaming.polling import PollRequest, poll_backlog
from ticketmill.streaming.runner import Inbox
from ticketmill.streaming.triage import start_triage_stream
from ticketmill.vocabulary import EXPERIMENT_KEY

log = logging.getLogger(__name__)

EXIT_NO_ANSWERS = 3

STREAMING_JOBS = {
    "exports": tickets.ingest_exports,
    "records": tickets.ingest_distinct_records,
    "feed": tickets.follow_feed,
    "completion": monitors.track_completion,
    "call-health": monitors.track_call_health,
    "disagreements": monitors.track_disagreements,
    "escalations": monitors.track_escalations,
}


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's tables if they don't exist, and migrate results from the legacy schema."""
    initial_snapshot = Snapshot(spark, args.start_from) if args.start_from else None
    set_up_store(
        spark,
        args.store,
        _read_optional_table(spark, tables.LEGACY_RESULTS, args.legacy_results),
        initial_snapshot,
    )


def load_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV exports and load all their tickets or an exact stratified sample."""
    options = load.LoadOptions(
        args.sample_size, args.seed, args.append, args.sample_csv
    )
    store = _open_store(spark, args)
    validated_exports = load.validate_export_files(Exports.from_path(spark, args.csv))
    _show("Refused exports", validated_exports.refused)
    _show(
        "Loaded tickets",
        load.load_tickets(store, validated_exports, options).class_counts,
    )


def load_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load tickets from any labelled Parquet table using a column mapping."""
    source_df = spark.read.parquet(args.source)
    loaded_df = load.load_mapped(
        _open_store(spark, args), source_df, dict(args.map), args.order_by, args.append
    )
    log.info("Loaded %d tickets", loaded_df.count())


def insert_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert feed messages as tickets and quarantine rejected messages."""
    outcomes_df = load.insert_messages(
        _open_store(spark, args),
        _read_optional_table(spark, tables.TICKET_FEED, args.messages),
    )
    _show("Messages", outcomes_df.groupBy("outcome").count())


def run_provider(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run inference with a provider's model on its pending tickets."""
    experiments = _load_settings(spark, args).experiments(args.provider, args.variant)
    run = experiment.Run(
        _open_store(spark, args),
        _build_endpoint(spark, args),
        experiments,
        _build_run_options(args),
    )
    deadline = time.monotonic() + 60 * args.stop_after
    if args.drain and (args.limit or math.isfinite(deadline)):
        raise Refused(
            "--drain works through everything, so it can't go with --limit or --stop-after."
        )
    if args.drain:
        experiment.drain_backlog(run)
    elif not experiment.run_experiment(
        run, args.limit, should_stop=lambda: time.monotonic() > deadline
    ):
        log.info("Stopped at the time limit; start the run again to go on.")
    return _summarize_run(run)


def serve_requests(spark: SparkSession, args: argparse.Namespace) -> int:
    """Triage the next pending tickets for each batch request in a table."""
    experiments = _load_settings(spark, args).experiments()
    run = experiment.Run(
        _open_store(spark, args),
        _build_endpoint(spark, args),
        experiments,
        _build_run_options(args),
    )
    experiment.serve_requests(
        run, _read_optional_table(spark, tables.BATCH_REQUESTS, args.requests)
    )
    return _summarize_run(run)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the stored results and write the Markdown report."""
    profile = _load_settings(spark, args).cost_profile(args.cost_profile)
    publish_report(
        aggregate_stored_results(_open_store(spark, args)), args.output, profile
    )
    log.info("Published %s", args.output)


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set up the store, run multiple providers with both prompt variants, and write the report."""
    settings = _load_settings(spark, args)
    run_study(
        spark,
        args.store,
        settings=settings,
        endpoint=_build_endpoint(spark, args),
        providers=args.providers or list(settings.providers),
        output=args.output,
        cost_profile=args.cost_profile,
        legacy_results=_read_optional_table(
            spark, tables.LEGACY_RESULTS, args.legacy_results
        ),
        options=_build_run_options(args),
    )


def triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming inference on tickets as they arrive in a folder."""
    experiments = _load_settings(spark, args).experiments(args.provider, args.variant)
    store = _open_store(spark, args)
    start_triage_stream(
        store,
        _build_inbox(args),
        _build_endpoint(spark, args),
        experiments,
        _build_run_options(args),
    ).awaitTermination()


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the store and run inference on pending tickets, both newly loaded and previously failed."""
    store = _open_store(spark, args)
    endpoint = _build_endpoint(spark, args)
    if args.recorded:
        endpoint = replace(endpoint, call_log=lambda: store.read(experiment.CALL_LOG))
    request = PollRequest(
        args.provider, args.variant, args.limit, args.drain, _build_run_options(args)
    )
    requests = [request] if args.drain else repeat(request)
    for run in poll_backlog(
        store, endpoint, lambda: _load_settings(spark, args), requests, args.poll
    ):
        log.info("The poll stored %d answers", run.results.count())


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates the tickets or a monitoring table as files arrive in a folder."""
    store = _open_store(spark, args)
    if args.job == "metrics":
        profile = _load_settings(spark, args).cost_profile(args.cost_profile)
        monitors.track_variant_metrics(
            store, _build_inbox(args), profile
        ).awaitTermination()
    else:
        STREAMING_JOBS[args.job](store, _build_inbox(args)).awaitTermination()


def do_upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a maintenance task, such as updating stored rows or refreshing a derived table."""
    store = _open_store(spark, args)
    results_df = store.read(tables.RESULTS)
    match args.task:
        case "status":
            log.info(
                "Marked %d tickets as processed", upkeep.mark_processed(store).count()
            )
        case "threshold":
            log.info(
                "Changed %d escalation flags",
                upkeep.reapply_threshold(store, args.threshold).count(),
            )
        case "latest":
            upkeep.merge_latest_results(store, results_df)
        case "spend":
            profile = _load_settings(spark, args).cost_profile(args.cost_profile)
            upkeep.refresh_daily_spend(store, results_df)
            _show(
                "Daily spend",
                upkeep.daily_spend(store, profile).orderBy(
                    "spend_date", ascending=False
                ),
            )
        case "coverage":
            upkeep.refresh_weekly_coverage(store, results_df)
            coverage_df = usage.ticket_coverage(store.read(usage.WEEKLY_COVERAGE))
            _show("Weekly coverage", coverage_df.orderBy("week_start", ascending=False))
        case "baseline":
            baselines.store_category_baseline(store, store.read(tables.TICKETS))
            _show("Category baseline", store.read(baselines.BASELINE_SCORE))
        case "compact":
            upkeep.compact(store, tables.TICKETS)
            upkeep.compact(store, tables.RESULTS)
        case "list-obsolete":
            print(*store.obsolete_folders(), sep="\n")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a store or snapshot without modifying it."""
    _write_or_show(queries.find(args.name)(spark, args.store), args)


def show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export one of the store's tables."""
    paths_by_table = {
        name: paths
        for name, paths in _open_store(spark, args).latest().paths.items()
        if paths
    }
    if args.name not in paths_by_table:
        raise Refused(
            f"The store has no table {args.name!r}; it has {', '.join(sorted(paths_by_table))}."
        )
    if args.name == tables.RESULTS.name:
        _write_or_show(tables.RESULTS.read(spark, paths_by_table[args.name]), args)
    else:
        _write_or_show(
            spark.read.parquet(*map(uri_pattern, paths_by_table[args.name])), args
        )


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.store)
    if store.latest().version == 0:
        raise Refused(
            f"There is no store in {args.store}; create one with the setup command."
        )
    return store


def _read_optional_table(
    spark: SparkSession, table: tables.Table, path: str | None
) -> DataFrame | None:
    """Read the Parquet table at `path`, if given. Validate columns first, since Spark reads missing ones as null."""
    if path is None:
        return None
    require_columns(spark.read.parquet(path), *table.columns)
    return spark.read.schema(table.schema).parquet(path)


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    """Load settings and apply the `<PROVIDER>_MODEL` and `<PROVIDER>_BASE_URL` environment overrides."""
    settings = Settings(spark, args.settings)
    for name, provider in settings.providers.items():
        settings.providers[name] = replace(
            provider,
            model=os.getenv(f"{name.upper()}_MODEL", provider.model),
            base_url=os.getenv(f"{name.upper()}_BASE_URL", provider.base_url),
        )
    return settings


def _build_endpoint(spark: SparkSession, args: argparse.Namespace) -> Endpoint:
    return (
        RecordedEndpoint(_read_optional_table(spark, tables.MODEL_CALLS, args.recorded))
        if args.recorded
        else HttpEndpoint()
    )


def _build_run_options(args: argparse.Namespace) -> experiment.RunOptions:
    policy = CallPolicy(
        args.timeout,
        args.max_retries,
        args.max_retry_wait,
        args.pause,
        args.concurrency,
    )
    return experiment.RunOptions(policy, args.threshold, args.chunk_size)


def _build_inbox(args: argparse.Namespace) -> Inbox:
    return Inbox(args.inbox, None if args.once else args.poll, args.bytes_per_batch)


def _show(title: str, df: DataFrame) -> None:
    print(f"{title}:")
    df.show(50, truncate=120)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(args.name, df)


def _summarize_run(run: experiment.Run) -> int:
    _show(
        "Calls",
        run.calls.groupBy(*EXPERIMENT_KEY, "outcome")
        .count()
        .orderBy(*EXPERIMENT_KEY, "outcome"),
    )
    if run.results.isEmpty() and not run.calls.isEmpty():
        log.error("No request was answered.")
        return EXIT_NO_ANSWERS
    return 0
