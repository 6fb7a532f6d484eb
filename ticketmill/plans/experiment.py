"""Run experiments: find pending tickets, call the model, store the results and update ticket status."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused, TicketsReloadedError, WriteConflictError
from ticketmill.inference.answers import ANSWERED, parse_exchanges
from ticketmill.inference.endpoint import Endpoint
from ticketmill.inference.policy import CallPolicy
from ticketmill.inference.recorded import RecordedEndpoint
from ticketmill.operators import backlog, batch_requests
from ticketmill.operators.numbering import add_unique_ids
from ticketmill.operators.prompts import chat_requests
from ticketmill.plans.upkeep import mark_processed
from ticketmill.settings import Experiment
from ticketmill.sizing import join_ticket_texts, salted_join
from ticketmill.sources import scratch
from ticketmill.sources.store import GENERATION, Store, Transaction
from ticketmill.sources.tables import (
    BATCH_REQUESTS,
    RESULTS,
    RUN_KEY_COLUMNS,
    TICKETS,
    Table,
)
from ticketmill.vocabulary import ESCALATION_THRESHOLD, RUN_KEY

log = logging.getLogger(__name__)

# One row per request. `outcome` is 'answered' or the failure reason; failed calls also retain their `body`.
# `request_hash` shows whether two attempts sent the same prompt.
CALL_LOG = Table(
    "call_log",
    {
        "run_id": "string",
        **RUN_KEY_COLUMNS,
        "call_id": "bigint",
        "request_hash": "bigint",
        "sent_at": "timestamp",
        "outcome": "string",
        "attempts": "int",
        "latency_ms": "bigint",
        "body": "string",
    },
)

REQUEST_LOG = Table(
    "request_log",
    {**BATCH_REQUESTS.columns, "rejection": "string"},
    key=("request_id",),
)

_COMMIT_RETRIES = 4

# Pre-commit hook that receives a chunk's results and adds further writes to the same transaction.
type Rider = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class RunOptions:
    """Options for a run. Results are committed every `chunk_size` requests; None uses the endpoint's default."""

    policy: CallPolicy = CallPolicy()
    threshold: float = ESCALATION_THRESHOLD
    chunk_size: int | None = None

    def __post_init__(self) -> None:
        if self.chunk_size is not None and self.chunk_size < 1:
            raise Refused("The chunk size must be at least 1.")


class Run:
    """A single execution of `experiments` against an endpoint, with the results written to a store.

    A work item stays pending until it has a result. Failed requests are therefore retried by the next run,
    and a stopped or crashed run is resumed by starting a new one. If the endpoint is missing an API key,
    the constructor fails fast with `Refused`, before any prompt is rendered.
    """

    def __init__(
        self,
        store: Store,
        endpoint: Endpoint,
        experiments: Sequence[Experiment],
        options: RunOptions = RunOptions(),
    ):
        if missing := endpoint.missing_keys(store.spark, experiments):
            raise Refused(
                f"The executors have no API key in {', '.join(sorted(missing))}."
            )
        self.store = store
        self.endpoint = endpoint
        self.experiments = experiments
        self.options = options
        self.id = uuid.uuid4().hex
        self._start = store.latest()
        self._written: dict[str, list[str]] = {RESULTS.name: [], CALL_LOG.name: []}

    @property
    def results(self) -> DataFrame:
        """The results written by this run."""
        return RESULTS.read(self.store.spark, self._written[RESULTS.name])

    @property
    def calls(self) -> DataFrame:
        """The call log rows written by this run."""
        return CALL_LOG.read(self.store.spark, self._written[CALL_LOG.name])

    def pending(self) -> DataFrame:
        return backlog.pending_work(
            self.store.read(TICKETS), self.store.read(RESULTS), self.experiments
        )

    def requests_for(self, work_items: DataFrame) -> DataFrame:
        requests = chat_requests(work_items.select(*RUN_KEY, "text"), self.experiments)
        return requests.withColumn("request_hash", F.xxhash64("body"))

    def answer(
        self, work_items: DataFrame, should_stop: Callable[[], bool] = lambda: False
    ) -> bool:
        """Send requests and commit results one chunk at a time. Returns False if stopped early by `should_stop`."""
        for chunk_index, chunk in enumerate(self.in_chunks(work_items)):
            if chunk_index and should_stop():
                return False
            self.answer_chunk(chunk)
            log.info("Run %s stored chunk %d", self.id, chunk_index + 1)
        return True

    def in_chunks(
        self, df: DataFrame, requests_per_row: int = 1
    ) -> Iterable[DataFrame]:
        chunk_size = self.options.chunk_size or self.endpoint.chunk_size
        return (
            scratch.materialize_in_chunks(
                df, "work", max(1, chunk_size // requests_per_row)
            )
            if chunk_size
            else [df]
        )

    def answer_chunk(
        self, work_items: DataFrame, pre_commit_hook: Rider | None = None
    ) -> None:
        with scratch.scope():
            exchanges = self.endpoint.send(
                self.requests_for(work_items), self.experiments, self.options.policy
            )
            self.record(self.read(exchanges), pre_commit_hook)

    def read(self, exchanges: DataFrame) -> DataFrame:
        parsed_df = parse_exchanges(
            exchanges, self.options.policy, self.options.threshold
        )
        return parsed_df.drop("url", "key_env", "prompt_chars")

    def record(self, attempts: DataFrame, pre_commit_hook: Rider | None = None) -> None:
        """Log every attempt and store a result for each successful one, in a single commit.

        Assigning ids materializes the attempts, so they are evaluated only once. Endpoint calls are therefore
        not repeated for the second table or when retrying after a write conflict. Results that a concurrent
        job has committed in the meantime are not duplicated.
        """
        numbered_df = add_unique_ids(attempts, "number").withColumn(
            "run_id", F.lit(self.id)
        )
        for _ in range(_COMMIT_RETRIES):
            with suppress(WriteConflictError):
                return self._commit(numbered_df, pre_commit_hook)
        return self._commit(numbered_df, pre_commit_hook)

    def _commit(self, numbered_df: DataFrame, pre_commit_hook: Rider | None) -> None:
        with self.store.transaction() as txn:
            if txn.mark(GENERATION) != self._start.marks.get(GENERATION):
                raise TicketsReloadedError(
                    "The tickets were replaced during this run, so its answers no longer fit their ids."
                )
            known_paths = {
                *self._start.paths.get(RESULTS.name, []),
                *self._written[RESULTS.name],
            }
            new_results = (
                numbered_df.filter(F.col("outcome") == ANSWERED)
                .join(
                    txn.read(RESULTS, known_paths).select(*RUN_KEY).distinct(),
                    list(RUN_KEY),
                    "left_anti",
                )
                .withColumns(
                    {
                        "id": F.col("number") + txn.highest_id(RESULTS),
                        "created_at": F.current_timestamp(),
                    }
                )
            )
            written_results = txn.append(RESULTS, new_results)
            txn.append(CALL_LOG, numbered_df)
            if pre_commit_hook is not None:
                pre_commit_hook(txn, written_results)
        for table_name, written_paths in self._written.items():
            written_paths += txn.paths.get(table_name, [])[
                len(txn.base.paths.get(table_name, [])) :
            ]


def run_experiment(
    run: Run, limit: int | None = None, should_stop: Callable[[], bool] = lambda: False
) -> bool:
    """Process all pending tickets, or the `limit` lowest pending ids per experiment, and update ticket status.

    `should_stop` is checked between chunks. Returns whether the run completed.
    """
    if limit is not None and limit < 0:
        raise Refused("The limit can't be negative.")
    work_items = run.pending()
    if limit:
        work_items = join_ticket_texts(
            backlog.next_batch(work_items, limit), run.store.read(TICKETS), "ticket_id"
        )
    finished = run.answer(work_items, should_stop)
    if finished:
        mark_processed(run.store)
    return finished


def drain_backlog(run: Run) -> None:
    """Retry pending work items until no new results are produced."""
    if isinstance(run.endpoint, RecordedEndpoint):
        _drain_recorded(run, run.endpoint)
    else:
        _drain_live(run)
    mark_processed(run.store)


def _drain_live(run: Run) -> None:
    while True:
        previous_count = run.results.count()
        run.answer(run.pending())
        if run.results.count() == previous_count:
            return


def _drain_recorded(run: Run, endpoint: RecordedEndpoint) -> None:
    """Replay all retries in one pass, using each work item's recorded calls in order up to its first success."""
    exchanges = endpoint.every_call(
        run.requests_for(run.pending()), run.experiments, run.options.policy
    )
    attempts = scratch.materialize(run.read(exchanges), "attempts")
    first_success_df = (
        attempts.filter(F.col("outcome") == ANSWERED)
        .groupBy(*RUN_KEY)
        .agg(F.min("call_id").alias("last_call"))
    )
    joined_df = salted_join(
        attempts, first_success_df, RUN_KEY, spread_by="call_id", how="left"
    )
    run.record(joined_df.filter(F.col("call_id") <= F.coalesce("last_call", "call_id")))


def serve_requests(run: Run, requests: DataFrame) -> DataFrame:
    """Assign the next pending tickets to each new batch request, triage them, and return the assignments.

    Processed requests are logged, with the reason if they were rejected, and are not processed again.
    """
    providers = {experiment.provider.name for experiment in run.experiments}
    new_requests = requests.join(run.store.read(REQUEST_LOG), "request_id", "left_anti")
    validated_df = batch_requests.validate_requests(new_requests, providers)
    assignments = batch_requests.assign_tickets(
        validated_df.filter(F.col("rejection").isNull()),
        backlog.queue_positions(run.pending()),
    )
    assignments = scratch.materialize(assignments, "taken")
    run.answer(join_ticket_texts(assignments, run.store.read(TICKETS), "ticket_id"))
    with run.store.transaction() as txn:
        txn.append(REQUEST_LOG, validated_df)
    mark_processed(run.store)
    return assignments
