"""Data quality audits, help desk views and usage metrics."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.inference.policy import CallPolicy
from ticketmill.monitoring import audits, desk, usage
from ticketmill.plans.upkeep import refresh_weekly_coverage
from ticketmill.sources.snapshot import Snapshot


def vocabulary_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted labels that are outside the prompt's allowed values."""
    return audits.vocabulary_violations(Snapshot(spark, folder).results)


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticket texts labeled with multiple categories, which cap the accuracy of any text classifier."""
    return audits.conflicting_labels(Snapshot(spark, folder).tickets)


def repeat_answer_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Measure prediction consistency and wasted tokens for tickets an experiment answered more than once."""
    return audits.repeat_stability(Snapshot(spark, folder).results)


def draft_reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize missing drafts, unresolved placeholders and draft length per experiment."""
    return audits.audit_drafts(Snapshot(spark, folder).results)


def frequent_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Find canned replies that account for at least 1% of an experiment's drafts."""
    return audits.frequent_drafts(Snapshot(spark, folder).results)


def escalation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return escalated tickets with their draft replies, ranked in the order agents should handle them."""
    snapshot = Snapshot(spark, folder)
    return desk.escalation_queue(snapshot.results, snapshot.tickets)


def sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer sentiment distribution per category and channel."""
    snapshot = Snapshot(spark, folder)
    return desk.sentiment_mix(snapshot.results, snapshot.tickets)


def run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each experiment's results into runs by timestamp and compute throughput per run."""
    return usage.run_sessions(Snapshot(spark, folder).results)


def peak_call_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's daily peak call count in a sliding 60-second window, to compare with rate limits."""
    return usage.peak_call_rate(Snapshot(spark, folder).calls)


def call_outcome_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recorded calls, token usage and latency by experiment and outcome (success or failure type)."""
    return usage.call_outcomes(Snapshot(spark, folder).calls, CallPolicy())


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per experiment, which the mean alone does not show."""
    return usage.latency_percentiles(Snapshot(spark, folder).results)


def approx_ticket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and cumulative distinct ticket counts per model from stored weekly sketches."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.trial_store()
    refresh_weekly_coverage(store, snapshot.results)
    return usage.ticket_coverage(store.read(usage.WEEKLY_COVERAGE))
