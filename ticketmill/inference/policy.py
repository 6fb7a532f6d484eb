"""Timeout, retry and rate limit policy for endpoint calls."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.errors import Refused
from ticketmill.functions.columns import zero_if_null

TOO_MANY_REQUESTS = 429
FIRST_ERROR_STATUS = 400
OK = "ok"

_WHOLE_SECONDS = "[0-9]+"
_MAX_BACKOFF_SECONDS = 60


@dataclass(frozen=True)
class CallPolicy:
    """Timeout, retry and rate limit settings. Only HTTP 429 is retried. Durations are in seconds.

    `pause` is the average interval between calls across the cluster, and `concurrency` is the maximum
    number of in-flight calls.
    """

    timeout: float = 60
    max_retries: int = 4
    max_retry_wait: int = 120
    pause: float = 0
    concurrency: int = 8

    def __post_init__(self) -> None:
        if self.timeout <= 0 or self.concurrency < 1:
            raise Refused("The timeout and the concurrency must be positive.")
        if min(self.max_retries, self.max_retry_wait, self.pause) < 0:
            raise Refused("Retries, the longest wait and the pause can't be negative.")


def get_retry_delay(retry_after: str | None, retry_count: int) -> float:
    """Return the seconds to wait after a 429: Retry-After if it is a whole number, otherwise exponential backoff."""
    if re.fullmatch(_WHOLE_SECONDS, retry_after or ""):
        return float(retry_after)
    return min(2**retry_count, _MAX_BACKOFF_SECONDS)


def resolve_call_outcomes(calls: DataFrame, policy: CallPolicy) -> DataFrame:
    """Determine each call's outcome by applying the retry policy to its `replies`.

    Adds `outcome`, `attempts`, `waited_seconds` and `latency_ms`, which includes retry delays. The outcome is
    ok, timeout, http_error, rate_limited, wait_too_long or, if the replies are exhausted, no_reply.
    """

    def build_state(
        outcome: Column, attempts: Column, waited_seconds: Column, elapsed_ms: Column
    ) -> Column:
        return F.struct(
            outcome.cast("string").alias("outcome"),
            attempts.alias("attempts"),
            waited_seconds.cast("bigint").alias("waited"),
            elapsed_ms.cast("bigint").alias("elapsed"),
        )

    def update_state(state: Column, reply: Column) -> Column:
        backoff = F.least(F.pow(2, state.attempts), F.lit(_MAX_BACKOFF_SECONDS))
        has_retry_after = reply.retry_after.rlike(rf"\A{_WHOLE_SECONDS}\z")
        delay = F.when(has_retry_after, reply.retry_after.try_cast("double")).otherwise(
            backoff
        )
        outcome = (
            F.when(reply.status.isNull(), "timeout")
            .when(reply.status < FIRST_ERROR_STATUS, OK)
            .when(reply.status != TOO_MANY_REQUESTS, "http_error")
            .when(state.attempts >= policy.max_retries, "rate_limited")
            .when(delay > policy.max_retry_wait, "wait_too_long")
        )
        waited_seconds = state.waited + F.when(outcome.isNull(), delay).otherwise(0)
        next_state = build_state(
            outcome,
            state.attempts + 1,
            waited_seconds,
            state.elapsed + zero_if_null(reply.elapsed_ms),
        )
        return F.when(state.outcome.isNull(), next_state).otherwise(state)

    initial_state = build_state(F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    resolved = calls.withColumn(
        "_call",
        F.coalesce(F.aggregate("replies", initial_state, update_state), initial_state),
    )
    return resolved.withColumns(
        {
            "outcome": F.coalesce("_call.outcome", F.lit("no_reply")),
            "attempts": F.col("_call.attempts"),
            "waited_seconds": F.col("_call.waited"),
            "latency_ms": F.col("_call.elapsed") + 1000 * F.col("_call.waited"),
        }
    ).drop("_call")
