"""Numpy building blocks for the work inside one task."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_BASES = (0xD1342543DE82EF95, 0xF1357AEA2E62A9C5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto random-looking 64-bit values (the SplitMix64 finalizer)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int
) -> np.ndarray:
    """Rabin-Karp hashes of ranges of 64-bit tokens: polynomials in an odd base, modulo 2**64.

    Each is the difference of two prefix sums, scaled back, so the cost doesn't depend on the ranges' length.
    """
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * np.cumprod(np.full(len(tokens), base, np.uint64)), out=sums[1:])
    inverses = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    return mix64((sums[stops] - sums[starts]) * inverses[starts])


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """The group of every item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges `start, start + 1, ...` of the given lengths, one after the other."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each consecutive group; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence of items into slices of about `limit` in total size. No item is split or left out."""
    cuts = [
        *np.flatnonzero(run_starts(counts_to_bounds(sizes)[:-1] // limit)).tolist(),
        len(sizes),
    ]
    return list(map(slice, cuts, cuts[1:]))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each row that differs from the row before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def in_duplicate_run(starts: np.ndarray) -> np.ndarray:
    """Given `run_starts`, marks each row that equals one of its neighbours."""
    return ~(starts & np.roll(starts, -1))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of integers that aren't negative.

    Where a key and its position fit one machine word, a plain sort does it several times as fast.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    tagged = keys.astype(np.int64) << position_bits
    tagged |= np.arange(len(keys))
    tagged.sort()
    tagged &= (1 << position_bits) - 1
    return tagged


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the half-open spans of each key that overlap or touch. The result is ordered by key and start."""
    if not len(keys):
        return keys, starts, stops
    shifts = np.searchsorted(np.unique(keys[run_starts(keys)]), keys) * (
        int(stops.max()) + 1
    )
    order = stable_argsort(shifts + starts)
    keys = keys[order]
    starts = starts[order]
    shifts = shifts[order]
    reach = np.maximum.accumulate(shifts + stops[order])
    opens = np.concatenate([[True], (shifts + starts)[1:] > reach[:-1]])
    return keys[opens], starts[opens], (reach - shifts)[np.roll(opens, -1)]


def find_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of `size` nodes, the lowest node that the edges connect it to."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
        left, right = roots[left], roots[right]
        left, right = left[apart := left != right], right[apart]
    return roots
