"""Cluster-wide rate limiting without coordination between executors.

Requests are distributed round-robin over a fixed number of partitions, one task each. With n partitions,
partition k starts after `k * pause` seconds and spaces its calls `n * pause` seconds apart, for an overall
rate of one call per `pause`. A task that starts late or stalls never bursts to catch up.
"""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.inference.policy import CallPolicy
from ticketmill.operators.numbering import number_rows
from ticketmill.session import register_pickle_by_value

Caller = Callable[[dict], dict]


class RateLimiter:
    """Per-partition rate limiter. `clock` provides `monotonic` and `sleep`, like the `time` module."""

    def __init__(self, policy: CallPolicy, partition_id: int, clock=time):
        self.clock = clock
        self._interval = policy.concurrency * policy.pause
        self._next_turn = clock.monotonic() + partition_id * policy.pause

    def take_turn(self) -> datetime:
        """Block until the next call is allowed, then return the current UTC time."""
        now = self.clock.monotonic()
        if now < self._next_turn:
            self.clock.sleep(self._next_turn - now)
        self._next_turn = max(now, self._next_turn) + self._interval
        return datetime.now(UTC)


def dispatch_requests(
    requests: DataFrame,
    policy: CallPolicy,
    worker_factory: Callable[[RateLimiter], Caller],
    result_ddl: str,
) -> DataFrame:
    """Send each request through its partition's worker, replacing `body` with the worker's result columns.

    Result columns overwrite input columns of the same name. Requests are resent every time the DataFrame is
    evaluated, so materialize it before reusing it.
    """
    register_pickle_by_value()
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    base_schema = requests.drop("body", *result_schema.names).schema

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker = worker_factory(RateLimiter(policy, TaskContext.get().partitionId()))
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                list(map(worker, batch.to_pylist())), arrow_schema
            )
            yield pa.record_batch(
                batch.select(base_schema.names).columns + results.columns,
                base_schema.names + result_schema.names,
            )

    numbered = number_rows(requests, "_turn", start=0)
    partition_id = (F.col("_turn") % policy.concurrency).cast("int")
    partitioned = numbered.repartitionById(policy.concurrency, partition_id).drop(
        "_turn"
    )
    return partitioned.mapInArrow(
        process_partition,
        StructType(base_schema.fields + result_schema.fields).toNullable(),
    )
