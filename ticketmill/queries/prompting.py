"""Standalone queries for each inference stage, from pending ticket to parsed answer."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.inference import answers
from ticketmill.inference.policy import CallPolicy, resolve_call_outcomes
from ticketmill.operators import backlog, prompts
from ticketmill.operators.batch_requests import DEFAULT_TICKET_LIMIT
from ticketmill.sources.snapshot import Snapshot
from ticketmill.vocabulary import ZERO_SHOT


def pending_work(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending tickets for each configured experiment with their queue positions."""
    snapshot = Snapshot(spark, folder)
    pending_df = backlog.pending_work(
        snapshot.tickets, snapshot.results, snapshot.settings.experiments()
    )
    return backlog.queue_positions(pending_df)


def next_batch(
    spark: SparkSession, folder: str, limit: int = DEFAULT_TICKET_LIMIT
) -> DataFrame:
    """Return the next batch of pending tickets, up to `limit` per variant."""
    snapshot = Snapshot(spark, folder)
    pending_df = backlog.pending_work(
        snapshot.tickets, snapshot.results, snapshot.settings.experiments()
    )
    return backlog.next_batch(pending_df, limit)


def experiment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each configured experiment's progress by category."""
    snapshot = Snapshot(spark, folder)
    return backlog.summarize_progress(
        snapshot.tickets,
        snapshot.results,
        snapshot.calls,
        snapshot.settings.experiments(),
    )


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Render the zero-shot and few-shot prompts for every ticket."""
    snapshot = Snapshot(spark, folder)
    return prompts.render_prompts(snapshot.tickets, snapshot.settings.templates)


def mined_few_shot_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build few-shot prompts using the highest-confidence correctly classified tickets as examples."""
    snapshot = Snapshot(spark, folder)
    examples = prompts.select_best_examples(snapshot.tickets, snapshot.results)
    return prompts.build_few_shot_prompts(
        snapshot.tickets, examples, snapshot.settings.templates[ZERO_SHOT]
    )


def build_chat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the chat request URL and body for every pending work item."""
    snapshot = Snapshot(spark, folder)
    experiments = snapshot.settings.experiments()
    requests = prompts.chat_requests(
        backlog.pending_work(snapshot.tickets, snapshot.results, experiments),
        experiments,
    )
    return requests.select(
        "ticket_id", "provider", "variant", "url", "key_env", "prompt_chars", "body"
    )


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome and latency of each recorded call under the default retry policy."""
    outcomes_df = resolve_call_outcomes(Snapshot(spark, folder).calls, CallPolicy())
    return outcomes_df.select(
        "call_id", "outcome", "attempts", "waited_seconds", "latency_ms"
    ).distinct()


def unpack_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the answer text and token usage from each successful recorded response."""
    return _deduplicate_attempts(
        _unpack_accepted_responses(spark, folder),
        "readable",
        "content",
        *answers.TOKEN_COLUMNS
    )


def parse_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the labels, draft, confidence and escalation flag from each successful recorded response."""
    return _deduplicate_attempts(
        answers.parse_contents(_unpack_accepted_responses(spark, folder)),
        "valid",
        *answers.ANSWER_COLUMNS
    )


def _unpack_accepted_responses(spark: SparkSession, folder: str) -> DataFrame:
    return answers.parse_response_bodies(
        answers.get_successful_replies(Snapshot(spark, folder).calls)
    )


def _deduplicate_attempts(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered calls by call ID and attempt. Runs after parsing to avoid shuffling raw bodies."""
    return parsed_df.select("call_id", "attempt", *columns).dropDuplicates(
        ["call_id", "attempt"]
    )
