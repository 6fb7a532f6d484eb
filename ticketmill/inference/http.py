"""A live chat completion endpoint, called from the executors."""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from requests import RequestException, Session

from ticketmill.inference.endpoint import EXCHANGE_COLUMNS
from ticketmill.inference.pacing import RateLimiter, dispatch_requests
from ticketmill.inference.policy import TOO_MANY_REQUESTS, CallPolicy, get_retry_delay
from ticketmill.session import register_pickle_by_value
from ticketmill.settings import Experiment
from ticketmill.sizing import KeySet


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts each request to its `url`.

    Delivery is at-least-once: a retried task resends its partition of the current chunk. Answers are still
    stored only once. `find_key` looks up the API key named by `key_env` on the executor. `connect`
    creates each task's HTTP session and can be used to configure proxies and certificates.
    """

    chunk_size: int | None = 10_000
    connect: Callable[[], Session] = Session
    find_key: Callable[[str], str | None] = os.getenv

    def send(
        self, requests: DataFrame, experiments: Sequence[Experiment], policy: CallPolicy
    ) -> DataFrame:
        connect, find_key = self.connect, self.find_key

        def create_worker(rate_limiter: RateLimiter) -> HttpWorker:
            return HttpWorker(connect(), find_key, policy, rate_limiter)

        return dispatch_requests(requests, policy, create_worker, EXCHANGE_COLUMNS)

    def missing_keys(
        self, spark: SparkSession, experiments: Sequence[Experiment]
    ) -> set[str]:
        """Check for missing API keys on an executor, since that is where they are configured."""
        key_names = {experiment.provider.key_env for experiment in experiments}
        find_key = self.find_key

        def check_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                yield pa.record_batch(
                    {
                        "name": pa.array(
                            [name for name in key_names if not find_key(name)],
                            pa.string(),
                        )
                    }
                )

        register_pickle_by_value()
        return {
            row.name
            for row in spark.range(1, numPartitions=1)
            .mapInArrow(check_keys, "name string")
            .collect()
        }

    def for_tickets(self, ticket_ids: KeySet) -> "HttpEndpoint":
        return self


class HttpWorker:
    """Sends one task's requests and records every reply. Outcomes are resolved downstream in Spark.

    `clock` times requests and retry delays, and defaults to the rate limiter's clock.
    """

    def __init__(
        self,
        session: Session,
        find_key: Callable[[str], str | None],
        policy: CallPolicy,
        rate_limiter: RateLimiter,
        clock=None,
    ):
        self._session = session
        self._find_key = find_key
        self._policy = policy
        self._pacer = rate_limiter
        self._clock = clock or rate_limiter.clock
        self._closed_until: dict[str, float] = {}

    def __call__(self, request: dict) -> dict:
        clock = self._clock
        api_key = self._find_key(request["key_env"])
        if not api_key:
            return {"withheld": "missing_key"}
        if clock.monotonic() < self._closed_until.get(request["url"], float("-inf")):
            return {"withheld": "provider_busy"}

        sent_at = self._pacer.take_turn()
        replies = [self._post(request, api_key)]
        while (
            replies[-1]["status"] == TOO_MANY_REQUESTS
            and len(replies) <= self._policy.max_retries
        ):
            delay = get_retry_delay(replies[-1]["retry_after"], len(replies) - 1)
            if delay > self._policy.max_retry_wait:
                self._closed_until[request["url"]] = clock.monotonic() + delay
                break
            clock.sleep(delay)
            replies.append(self._post(request, api_key))
        return {"sent_at": sent_at, "replies": replies}

    def _post(self, request: dict, api_key: str) -> dict:
        clock = self._clock
        start_time = clock.monotonic()
        try:
            response = self._session.post(
                request["url"],
                data=request["body"].encode(),
                headers={
                    "Authorization": f"Bearer {api_key}",
                    "Content-Type": "application/json",
                },
                timeout=self._policy.timeout,
            )
        except RequestException as error:
            # Record only the exception type, since the message may contain the API key.
            reply = {"status": None, "body": type(error).__name__}
        else:
            reply = {
                "status": response.status_code,
                "retry_after": response.headers.get("Retry-After"),
                "body": response.content.decode(errors="replace"),
            }
        return reply | {"elapsed_ms": int(1000 * (clock.monotonic() - start_time))}
