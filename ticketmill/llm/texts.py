"""Vectorized word splitting, line splitting and hashing that operate directly on Arrow's UTF-8 buffer."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketmill.llm.arrays import (
    GOLDEN_GAMMA,
    HASH_BASES,
    counts_to_bounds,
    group_sums,
    owners,
    split_by_size,
    ranges,
    rolling_hashes,
    mix64,
)

# Processing about this many bytes at a time keeps intermediate arrays in the CPU caches.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Slices:
    """Ordered byte ranges, such as words or lines. The ranges of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return owners(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts


@dataclass(frozen=True)
class Texts:
    """Multiple texts stored in one contiguous byte buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def is_space(self) -> np.ndarray:
        return (self.data == 32) | (self.data - np.uint8(9) < 5)

    def starts_character(self) -> np.ndarray:
        return (self.data & 0xC0) != 0x80

    def words(self) -> Slices:
        return self.runs(~self.is_space())

    def lines(self) -> Slices:
        """Return the byte ranges of non-empty lines, excluding line feeds."""
        return self.runs(self.data != 10)

    def runs(self, mask: np.ndarray) -> Slices:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Slices(starts, stops, np.searchsorted(starts, self.bounds))

    def octets(self, n_bytes: int = 8) -> np.ndarray:
        """Pack up to eight bytes from each position into an integer, zero-padding past the end of the buffer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        packed = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return packed if n_bytes >= 8 else packed & _LOW_BYTE_MASKS[n_bytes]

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[ranges(starts, stops - starts)], counts_to_bounds(stops - starts)
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must not be empty."""
        packed, lengths = self.octets(), stops - starts
        heads = packed[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_indices = np.flatnonzero(lengths > 8)
        counts = (lengths[long_indices] - 1) // 8
        offsets = 8 * ranges(1, counts)
        positions = np.repeat(starts[long_indices], counts) + offsets
        tails = packed[positions] & _LOW_BYTE_MASKS.take(
            np.repeat(stops[long_indices], counts) - positions, mode="clip"
        )
        hashes[long_indices] += group_sums(
            mix64(tails ^ mix64(offsets)), counts_to_bounds(counts), np.uint64
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, and each text's bounds in that array.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words = self.words()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = ranges(words.bounds[:-1], counts)
        stops = starts + np.repeat(np.minimum(words.counts, width), counts)
        return rolling_hashes(
            self.hashes(words.starts, words.stops), starts, stops, HASH_BASES[0]
        ), counts_to_bounds(counts)

    def codes(self, mask: np.ndarray, runs: Slices) -> np.ndarray:
        """Dictionary-encode the `runs` of bytes selected by `mask`. Codes are equal if and only if the bytes are."""
        run_texts = Texts(self.data[mask], counts_to_bounds(runs.lengths))
        return run_texts.to_arrow().dictionary_encode().indices.to_numpy()

    def without(self, spans: Slices) -> "Texts":
        """Return the texts with the given byte ranges removed. Ranges must not overlap."""
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([spans.starts, spans.stops]).ravel(),
                [len(self.data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return Texts(
            self.data[keep_mask],
            self.bounds - counts_to_bounds(spans.lengths)[spans.bounds],
        )


def pieces(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a column into chunks of whole texts, yielding each chunk's row slice and texts."""
    for row_slice in split_by_size(pc.binary_length(column).to_numpy(), chunk_bytes):
        yield row_slice, Texts.of(column[row_slice])


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
