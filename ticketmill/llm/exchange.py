"""Shuffle small integer records in packed blocks instead of one per row.

There is a record for nearly every word in a corpus, so one Spark row per record would be several times the size
of the text. A block of records is a two-dimensional int64 array with one row per field. The first field is the
record's destination bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ticketmill.llm.arrays import counts_to_bounds, run_starts, stable_argsort

type Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

FAN_OUT = 8192

_BLOCK_RECORDS = 2**19
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    [("target", pa.int32()), ("size", pa.int32()), ("parcel", pa.binary())]
)


def send(
    df: DataFrame,
    producer: Producer,
    n_fields: int,
    n_buckets: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Pack and shuffle the records that `producer` emits for each partition, to be read with `receive`.

    Each block is split into at most `fan_out` shuffle blocks to keep them large. With more buckets than that, records
    are shuffled in multiple stages, each to a narrower bucket range, and each task handles several buckets.

    A retried task must produce the same records, since some reducers may have already fetched its first attempt.
    """

    def forward_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return coalesce_blocks(
            _unpack(payload, n_fields, size)
            for _, size, payload in _iter_shuffle_blocks(batches)
        )

    range_size = 1
    while range_size * fan_out < n_buckets:
        range_size *= fan_out
    n_partitions = min(
        n_buckets,
        max(fan_out, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    shuffled = _shuffle_to_bucket_ranges(
        df, producer, n_buckets, range_size, n_partitions
    )
    while range_size > 1:
        range_size //= fan_out
        shuffled = _shuffle_to_bucket_ranges(
            shuffled, forward_records, n_buckets, range_size, n_partitions
        )
    return shuffled


def receive(batches: Iterator[pa.RecordBatch], n_fields: int) -> Iterator[np.ndarray]:
    """Yield the unpacked records of each bucket in one partition of the output of `send`."""
    for _, shuffle_blocks in groupby(_iter_shuffle_blocks(batches), itemgetter(0)):
        _, sizes, payloads = zip(*shuffle_blocks)
        records = np.empty((n_fields, sum(sizes)), np.int64)
        for start, size, payload in zip(counts_to_bounds(sizes), sizes, payloads):
            records[:, start : start + size] = _unpack(payload, n_fields, size)
        yield records


def coalesce_blocks(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small blocks until they are large enough to aggregate and shuffle efficiently."""
    buffer, n_records = [], 0
    for block in blocks:
        buffer.append(block)
        n_records += block.shape[1]
        if n_records >= _BLOCK_RECORDS:
            merged = np.hstack(buffer)
            buffer = []
            n_records = 0
            yield merged
    if n_records:
        yield np.hstack(buffer)


def _shuffle_to_bucket_ranges(
    df: DataFrame,
    producer: Producer,
    n_buckets: int,
    range_size: int,
    n_partitions: int,
) -> DataFrame:
    """Repartition records into ranges of `range_size` buckets. With few ranges, each spans several partitions."""
    n_ranges = ceil(n_buckets / range_size)
    partitions_per_range = max(1, n_partitions // n_ranges)

    def pack_by_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in producer(batches):
            targets = (
                block[0] // range_size * partitions_per_range
                + TaskContext.get().partitionId() % partitions_per_range
            )
            order = stable_argsort(targets)
            group_starts = np.flatnonzero(run_starts(targets[order]))
            if len(group_starts):
                payloads = [
                    _pack(block.take(indices, axis=1))
                    for indices in np.split(order, group_starts[1:])
                ]
                sizes = np.diff(group_starts, append=len(order))
                yield pa.record_batch(
                    [targets[order[group_starts]], sizes, payloads],
                    schema=_SHUFFLE_BLOCK_SCHEMA,
                )

    shuffled = df.mapInArrow(
        pack_by_target, "target int, size int, parcel binary"
    ).repartitionById(n_partitions, "target")
    return (
        shuffled
        if n_ranges <= n_partitions
        else shuffled.sortWithinPartitions("target")
    )


def _iter_shuffle_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _pack(records: np.ndarray) -> bytes:
    """XOR-delta encode a block: store the first record, then only the byte planes that vary between records."""
    deltas = records[:, 1:] ^ records[:, :-1]
    plane_mask = np.bitwise_or.reduce(deltas, axis=1).view(np.uint8).reshape(-1, 8) != 0
    return (
        records[:, 0].tobytes()
        + plane_mask.tobytes()
        + _byte_planes(deltas)[plane_mask].tobytes()
    )


def _unpack(payload: bytes, n_fields: int, n_records: int) -> np.ndarray:
    deltas = np.zeros((n_fields, n_records), np.int64)
    deltas[:, 0] = np.frombuffer(payload, np.int64, n_fields)
    plane_mask = np.frombuffer(
        payload, bool, 8 * n_fields, offset=8 * n_fields
    ).reshape(-1, 8)
    planes = np.frombuffer(payload, np.uint8, offset=16 * n_fields).reshape(
        plane_mask.sum(), n_records - 1
    )
    _byte_planes(deltas)[plane_mask, 1:] = planes
    return np.bitwise_xor.accumulate(deltas, axis=1)


def _byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
