"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences."""

import numpy as np

from ticketmill.llm.arrays import in_duplicate_run, run_starts, stable_argsort


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied, and their number drops quickly
    in natural-language text.
    """
    size = len(symbols)
    suffixes = stable_argsort(symbols)
    ranks = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    sort_keys = symbols[suffixes]
    prefix_length = 1
    while len(tied_indices):
        is_run_start = run_starts(sort_keys)
        ranks[suffixes[tied_indices]] = np.maximum.accumulate(
            tied_indices * is_run_start
        )
        tied_indices = tied_indices[in_duplicate_run(is_run_start)]
        tied_suffixes = suffixes[tied_indices]
        sort_keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        order = stable_argsort(sort_keys)
        suffixes[tied_indices], sort_keys = tied_suffixes[order], sort_keys[order]
        prefix_length *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, or 0 for the first suffix.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes
    starting one position earlier. Only the remaining pairs are compared, in blocks of doubling size, which
    takes O(n log n) even on periodic text.
    """
    current, previous = suffixes[1:], suffixes[:-1]
    to_compare = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    current = current[to_compare]
    previous = previous[to_compare]
    match_ends = np.arange(len(symbols))
    match_ends[current] += 1
    block_size = 1
    while len(current):
        offsets = np.arange(block_size, 2 * block_size)[:, None]
        is_equal = symbols.take(current + offsets, mode="clip") == symbols.take(
            previous + offsets, mode="clip"
        )
        n_matched = np.logical_and.accumulate(is_equal).sum(axis=0)
        match_ends[current] += n_matched
        current = current[n_matched == block_size]
        previous = previous[n_matched == block_size]
        block_size *= 2
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one, ordered by start.

    The innermost LCP interval around a suffix corresponds to the longest repeat starting there, whose length is
    the larger of the suffix's two LCP values. That repeat is maximal unless the one to its left contains it.
    """
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]
