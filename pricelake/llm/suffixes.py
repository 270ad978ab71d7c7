"""Suffix and longest common prefix (LCP) arrays for a bounded block of symbols within a task."""

import numpy as np

from pricelake.llm.arrays import index_ranges

# One sort key fits seven bytes at nine bits each; the ninth separates bytes from the end sentinel.
_BYTES_PER_KEY = 7


def build_suffix_array(
    keys: np.ndarray, width: int = 1, max_depth: float = np.inf
) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``keys`` order the suffixes by their first ``width`` symbols. Suffixes that share their first
    ``max_depth`` symbols may be left in any order.
    """
    size = len(keys)
    suffix_array = np.arange(size)
    rows = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(rows):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffix_array[rows[key_order]]
        suffix_array[rows] = suffixes
        if width >= max_depth:
            break
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start) + 1
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + width, size)]
        width *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of ``suffix_array`` and the previous row.

    Only adjacent suffixes preceded by different symbols (the maximal repeats) are compared. Any
    other pair's LCP is one less than that of the pair starting one position earlier.
    """
    size = len(symbols)
    padded = np.append(symbols, -1)
    positions = np.arange(size)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    permuted_lcp = np.zeros(size, np.int64)
    active = positions[
        (symbols == padded[prev_suffix])
        & (padded[positions - 1] != padded[prev_suffix - 1])
    ]
    step = 2
    while len(active):
        offsets = permuted_lcp[active, None] + np.arange(step)
        lookahead = padded.take(active[:, None] + offsets, mode="clip")
        mismatches = lookahead != padded.take(
            prev_suffix[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        permuted_lcp[active] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        active = active[~has_mismatch]
        step = min(2 * step, 1 + size // (1 + len(active)))
    return (np.maximum.accumulate(positions + permuted_lcp) - positions)[suffix_array]


def burrows_wheeler(data: np.ndarray, max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and Burrows-Wheeler transform of bytes ``data`` plus a sentinel.

    Sorting to ``max_depth`` bytes is enough for backward extension to strings up to that length.
    """
    size = len(data) + 1
    symbols = np.zeros(size + _BYTES_PER_KEY, np.uint16)
    symbols[: len(data)] = data.astype(np.uint16) + 1
    keys = np.zeros(size, np.int64)
    for offset in range(_BYTES_PER_KEY):
        keys <<= 9
        keys |= symbols[offset : offset + size]
    suffix_array = build_suffix_array(keys, _BYTES_PER_KEY, max_depth)
    return suffix_array, symbols[suffix_array - 1]


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Build the LCP array from the Burrows-Wheeler transform (BWT) alone, capped at ``max_lcp``.

    This is the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013), stopped
    early. Level n holds the row intervals of strings of length n. Each is extended backwards by
    every BWT symbol in that interval. When an extension ends at an unvisited boundary, the rows
    on either side have an LCP of exactly n, and the extension is queued for the next level.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_rows = symbol_order[:-1][is_same_symbol]
    next_rows = symbol_order[1:][is_same_symbol]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[next_rows], next_occurrence[prev_rows] = prev_rows, next_rows

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = index_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # The extended intervals are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]
