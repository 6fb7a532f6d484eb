"""An endpoint that replays responses from a table of recorded calls.

Use it to repeat a run with a different retry policy or threshold at no extra API cost, or to ingest
answers fetched elsewhere, such as through a provider's batch API.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from requests import Timeout

from ticketmill.inference.endpoint import EXCHANGE_COLUMNS
from ticketmill.inference.http import HttpWorker
from ticketmill.inference.pacing import Caller, RateLimiter, dispatch_requests
from ticketmill.inference.policy import CallPolicy
from ticketmill.settings import Experiment, in_experiments
from ticketmill.sizing import KeySet, salted_join
from ticketmill.vocabulary import RUN_KEY


@dataclass(frozen=True)
class RecordedEndpoint:
    """Replays recorded calls, skipping any in the optional `call_log` so that each rerun gets the next call."""

    calls: DataFrame
    chunk_size: int | None = None
    call_log: Callable[[], DataFrame] | None = None

    def send(
        self, requests: DataFrame, experiments: Sequence[Experiment], policy: CallPolicy
    ) -> DataFrame:
        """Left join each request to the replies of the first recorded call with the same run key."""
        first_call = F.min_by(F.struct("call_id", "replies"), "call_id").alias("call")
        first_calls = (
            self._calls_of(experiments)
            .groupBy(*RUN_KEY)
            .agg(first_call)
            .select(*RUN_KEY, "call.*")
        )
        return _replay_exchanges(
            requests.join(first_calls.hint("shuffle_merge"), list(RUN_KEY), "left"),
            policy,
        )

    def every_call(
        self, requests: DataFrame, experiments: Sequence[Experiment], policy: CallPolicy
    ) -> DataFrame:
        """Like `send`, but return one row per distinct call that matches a request's run key."""
        matched = salted_join(
            self._calls_of(experiments), requests, RUN_KEY, spread_by="call_id"
        )
        return _replay_exchanges(matched.dropDuplicates(["call_id"]), policy)

    def missing_keys(
        self, spark: SparkSession, experiments: Sequence[Experiment]
    ) -> set[str]:
        return set()

    def for_tickets(self, ticket_ids: KeySet) -> "RecordedEndpoint":
        return replace(self, calls=ticket_ids.find(self.calls, "ticket_id"))

    def _calls_of(self, experiments: Sequence[Experiment]) -> DataFrame:
        calls = self.calls.filter(in_experiments(experiments)).select(
            *RUN_KEY, "call_id", "replies"
        )
        return (
            calls.join(self.call_log().select("call_id"), "call_id", "left_anti")
            if self.call_log
            else calls
        )


def _replay_exchanges(matched: DataFrame, policy: CallPolicy) -> DataFrame:
    """Return the recorded replies unchanged, or replay them through rate-limited workers if `policy.pause` is set."""
    if not policy.pause:
        metadata_columns = {
            "sent_at": F.current_timestamp(),
            "withheld": F.lit(None).cast("string"),
        }
        return matched.drop("body").withColumns(metadata_columns)

    def create_worker(rate_limiter: RateLimiter) -> Caller:
        def replay(request: dict) -> dict:
            recorded_replies = request["replies"] or []
            session = _ReplaySession(recorded_replies)
            exchange = HttpWorker(
                session, lambda name: name, policy, rate_limiter, clock=session
            )(request)
            # Drop attempts past the end of the recording so they resolve to no_reply rather than timeout.
            return exchange | {
                "call_id": request["call_id"],
                "replies": exchange["replies"][: len(recorded_replies)],
            }

        return replay

    return dispatch_requests(matched, policy, create_worker, EXCHANGE_COLUMNS)


class _ReplaySession:
    """Fake HTTP session and clock for one recorded call. Latency and retry delays are simulated."""

    def __init__(self, replies: list[dict | None]):
        self._replies = iter(replies)
        self._now = Fraction(0)

    def post(self, url: str, **kwargs) -> SimpleNamespace:
        reply = next(self._replies, None) or {}
        self._now += Fraction(reply.get("elapsed_ms") or 0, 1000)
        if reply.get("status") is None:
            raise Timeout
        headers = {"Retry-After": reply["retry_after"]}
        return SimpleNamespace(
            status_code=reply["status"],
            headers=headers,
            content=(reply["body"] or "").encode(),
        )

    def monotonic(self) -> Fraction:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += Fraction(seconds)
