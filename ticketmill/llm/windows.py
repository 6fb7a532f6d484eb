"""Detection of duplicate fixed-length windows in a corpus, reported as spans per document."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import (
    HASH_BASES,
    in_duplicate_run,
    merge_spans,
    owners,
    rolling_hashes,
    run_starts,
    mix64,
    stable_argsort,
)
from ticketmill.llm.exchange import coalesce_blocks, receive, send
from ticketmill.llm.texts import Slices, list_column

SPANS_TYPE = "array<struct<start:int,stop:int>>"

# A task processes one bucket at a time and needs about 100 bytes of memory per window.
WINDOWS_PER_BUCKET = 1_200_000


@dataclass(frozen=True)
class Windows:
    """Windows identified by document key and start offset. Two are considered equal if both 64-bit hashes match.

    `routes` determines the bucket, and `fingerprints` are compared within it. This keeps the collision
    probability per window at about 1e-13, regardless of corpus size.
    """

    keys: np.ndarray
    starts: np.ndarray
    routes: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def hashed(
        cls,
        keys: np.ndarray,
        starts: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        width: int,
    ) -> "Windows":
        """Build windows by hashing the `width` tokens starting at each of the `offsets`."""
        return cls(
            keys,
            starts,
            *(
                rolling_hashes(tokens, offsets, offsets + width, base)
                for base in HASH_BASES
            ),
        )


def find_repeated_spans(
    docs: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], Iterator[Windows]],
    width: int,
    expected_windows: int,
    *,
    spare_first: bool,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return the `key` of each document with duplicate windows and the sorted, maximal `spans` they cover.

    With `spare_first`, the first occurrence of a window, ordered by key and start, is not marked as a duplicate.

    Each input block is deduplicated map-side and shuffles one occurrence of each window. This limits skew: even a
    window found in a third of all documents adds only one record per block to its bucket.
    """
    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil(expected_windows / windows_per_bucket),
    )

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * num_buckets >> 32

    def to_records(windows: Windows) -> np.ndarray:
        """Build (bucket, fingerprint, key, start, stop) records. The stop is 0 until the window is marked as a duplicate."""
        fingerprints = windows.fingerprints.view(np.int64)
        unset_stops = np.zeros_like(windows.starts)
        return np.stack(
            [
                assign_buckets(windows.routes),
                fingerprints,
                windows.keys,
                windows.starts,
                unset_stops,
            ]
        )

    def find_duplicates_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for block in coalesce_blocks(
            to_records(windows)
            for batch in batches
            for windows in extract_windows(batch)
        ):
            first_indices, later_indices = _find_duplicate_occurrences(block)
            keys, starts = block[
                2:4,
                (
                    later_indices
                    if spare_first
                    else np.concatenate([first_indices, later_indices])
                ),
            ]
            keys, starts, stops = merge_spans(keys, starts, starts + width)
            duplicate_spans = np.stack(
                [assign_buckets(mix64(keys)), np.zeros_like(keys), keys, starts, stops]
            )
            yield np.hstack([np.delete(block, later_indices, axis=1), duplicate_spans])

    def find_duplicates_across_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for records in receive(batches, 5):
            first_indices, later_indices = _find_duplicate_occurrences(records)
            duplicate_indices = (
                later_indices
                if spare_first
                else np.concatenate([first_indices, later_indices])
            )
            records[4, duplicate_indices] = records[3, duplicate_indices] + width
            keys, starts, stops = records[2:, records[4] > 0]
            yield np.stack([assign_buckets(mix64(keys)), keys, starts, stops - starts])

    def merge_document_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, keys, starts, lengths in receive(batches, 4):
            keys, starts, stops = merge_spans(keys, starts, starts + lengths)
            doc_offsets = np.flatnonzero(run_starts(keys))
            spans = span_column(
                Slices(starts, stops, np.append(doc_offsets, len(keys)))
            )
            yield pa.record_batch({"key": keys[doc_offsets], "spans": spans})

    # Map-side deduplication depends on which rows share a block, so a retried task must see them in the same order.
    by_window = send(
        docs.sortWithinPartitions("key"), find_duplicates_within_blocks, 5, num_buckets
    )
    return send(by_window, find_duplicates_across_blocks, 4, num_buckets).mapInArrow(
        merge_document_spans, f"key bigint, spans {SPANS_TYPE}"
    )


def _find_duplicate_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and the later occurrences of duplicate windows, ignoring records already marked."""
    buckets, fingerprints, keys, starts, stops = records
    hash_prefixes = fingerprints.view(np.uint64) >> np.uint64(
        len(keys).bit_length() + 1
    )
    order = stable_argsort(hash_prefixes)
    candidates = order[in_duplicate_run(run_starts(hash_prefixes[order]))]
    candidates = candidates[stops[candidates] == 0]
    candidates = candidates[
        np.lexsort(
            (
                starts[candidates],
                keys[candidates],
                buckets[candidates],
                fingerprints[candidates],
            )
        )
    ]
    is_first = run_starts(fingerprints[candidates], buckets[candidates])
    return candidates[is_first & in_duplicate_run(is_first)], candidates[~is_first]


def span_column(spans: Slices) -> pa.Array:
    pairs = pa.StructArray.from_arrays(
        [spans.starts.astype(np.int32), spans.stops.astype(np.int32)], ["start", "stop"]
    )
    return list_column(pairs, spans.bounds)


def read_spans(column: pa.Array, base_offsets: np.ndarray) -> Slices:
    """Read spans from an Arrow column, shifting each by its row's base offset."""
    pairs = column.flatten()
    offsets = column.offsets.to_numpy().astype(np.int64)
    shifts = base_offsets[owners(offsets)]
    starts, stops = (
        pairs.field(name).to_numpy() + shifts for name in ("start", "stop")
    )
    return Slices(starts, stops, offsets - offsets[0])


def spans_or_empty(name: str) -> Column:
    """Return the named spans column with nulls replaced by empty arrays."""
    return F.coalesce(name, F.array().cast(SPANS_TYPE))
