"""Validation of batch triage requests and assignment of queued tickets to them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.numbering import add_running_total
from ticketmill.sizing import broadcast_if_small
from ticketmill.vocabulary import (
    BOTH_VARIANTS,
    DEFAULT_PROVIDER,
    EXPERIMENT_KEY,
    VARIANTS,
    ZERO_SHOT,
)

DEFAULT_TICKET_LIMIT = 5

_QUEUE_KEY = ["provider", "variant"]

# A request's queue positions are exploded in blocks of this size, so a large request is distributed across tasks.
_BLOCK_SIZE = 50_000


def validate_requests(requests: DataFrame, providers: Collection[str]) -> DataFrame:
    """Fill in request defaults and add a `rejection` reason, which is null for valid requests."""
    with_defaults = requests.withColumns(
        {
            "provider": F.lower(F.coalesce("provider", F.lit(DEFAULT_PROVIDER))),
            "variant": F.coalesce("variant", F.lit(ZERO_SHOT)),
            "ticket_limit": F.coalesce("ticket_limit", F.lit(DEFAULT_TICKET_LIMIT)),
        }
    )
    rejection = (
        F.when(~F.col("provider").isin(*providers), "unknown_provider")
        .when(~F.col("variant").isin(*VARIANTS, BOTH_VARIANTS), "unknown_variant")
        .when(F.col("ticket_limit") < 1, "limit_below_one")
    )
    return with_defaults.withColumn("rejection", rejection)


def assign_tickets(valid_requests: DataFrame, queue: DataFrame) -> DataFrame:
    """Assign run keys from `queue_positions` to requests and return each with its `request_id`.

    Requests are served in FIFO order: each gets the queue positions after those of all earlier requests.
    A running total of the ticket limits computes these ranges without processing requests sequentially.
    """
    variants = F.when(
        F.col("variant") == BOTH_VARIANTS, F.lit(list(VARIANTS))
    ).otherwise(F.array("variant"))
    arrival_order = [F.col("received_at").asc_nulls_last(), "request_id"]
    cumulative_limits = add_running_total(
        valid_requests.withColumn("variant", F.explode(variants)),
        "claimed",
        "ticket_limit",
        arrival_order,
        within=_QUEUE_KEY,
    )
    queue_lengths = broadcast_if_small(
        queue.groupBy(*_QUEUE_KEY).agg(F.count("*").alias("queue_length"))
    )
    ranges = cumulative_limits.join(queue_lengths, _QUEUE_KEY).select(
        "request_id",
        *_QUEUE_KEY,
        (F.col("claimed") - F.col("ticket_limit") + 1).alias("first"),
        F.least("claimed", "queue_length").alias("last"),
    )
    blocks = (
        ranges.filter(F.col("first") <= F.col("last"))
        .withColumn("first", F.explode(F.sequence("first", "last", F.lit(_BLOCK_SIZE))))
        .repartition(
            queue.sparkSession.sparkContext.defaultParallelism, *_QUEUE_KEY, "first"
        )
    )
    position = F.explode(
        F.sequence("first", F.least("last", F.col("first") + _BLOCK_SIZE - 1))
    )
    assigned_positions = blocks.select(
        "request_id", *_QUEUE_KEY, position.alias("queue_position")
    )
    assignments = assigned_positions.hint("shuffle_merge").join(
        queue, [*_QUEUE_KEY, "queue_position"]
    )
    return assignments.select("request_id", "ticket_id", *EXPERIMENT_KEY)
