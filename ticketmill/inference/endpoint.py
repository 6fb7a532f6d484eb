"""The interface that jobs use to call an inference endpoint."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ticketmill.inference.policy import CallPolicy
from ticketmill.settings import Experiment
from ticketmill.sizing import KeySet
from ticketmill.sources.tables import REPLIES_TYPE

# If a request was never sent, `withheld` holds the reason.
EXCHANGE_COLUMNS = (
    f"call_id bigint, sent_at timestamp, replies {REPLIES_TYPE}, withheld string"
)


class Endpoint(Protocol):
    # Number of requests a run should send before persisting their answers; None disables chunking.
    chunk_size: int | None

    def send(
        self, requests: DataFrame, experiments: Sequence[Experiment], policy: CallPolicy
    ) -> DataFrame:
        """Send the requests for `experiments`. Return one row each, replacing `body` with the exchange columns."""

    def missing_keys(
        self, spark: SparkSession, experiments: Sequence[Experiment]
    ) -> set[str]:
        """Return the `key_env` of each provider whose required API key is missing."""

    def for_tickets(self, ticket_ids: KeySet) -> "Endpoint":
        """Return an endpoint for use with the given tickets only."""
