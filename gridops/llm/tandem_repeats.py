"""Find all maximal repetitions (runs) in a shard of documents using its enhanced suffix array.

A square is a sequence immediately followed by a copy of itself. It is *branching* if the next word does not start
a third copy. The suffixes starting at its two halves then have a longest common prefix (LCP) of exactly its period,
so they lie in different children of the LCP interval of that depth (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and
Ohlebusch, 2004). Every run ends in a branching square, and rotating that square left finds the start of the run.

LCP intervals are represented as suffix array ranges; no tree is built. The worst case is O(n log n) for n words.
"""

import numpy as np

from gridops.llm.batches import chunk_slices, concat_ranges, run_starts

_CELLS_PER_STEP = 2**19


def find_maximal_runs(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return three rows holding the start, length and minimal period of each run of at least two periods.

    Runs are sorted by start, then period. `symbols` must end in a unique sentinel.
    """
    ends, periods = _find_branching_squares(symbols, suffix_array)
    end_order = np.lexsort((periods, ends))
    ends = ends[end_order]
    periods = periods[end_order]
    runs = [np.empty((3, 0), np.int64)]
    while len(ends):
        shortest = run_starts(ends)
        end, period = ends[shortest], periods[shortest]
        start = (
            end
            - 2 * period
            - _longest_common_extension(
                symbols, end - 2 * period - 1, end - period - 1, step=-1
            )
        )
        runs.append(np.stack([start, end - start, period]))
        # Skip longer squares inside the run, as their periods are multiples of its own. At most log n runs share an end.
        outside_run = ends - 2 * periods < np.repeat(
            start, np.diff(shortest, append=len(ends))
        )
        ends = ends[outside_run]
        periods = periods[outside_run]
    all_runs = np.hstack(runs)
    return all_runs[:, np.lexsort((all_runs[2], all_runs[0]))]


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in `suffix_array` and its predecessor.

    Only irreducible values, where adjacent suffixes are preceded by different symbols, are computed directly. Every
    other value is one less than that of the previous text position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    preceding = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1])
    match_ends = np.arange(len(suffix_array))
    match_ends[suffix_array[irreducible + 1]] += _longest_common_extension(
        symbols, suffix_array[irreducible], suffix_array[irreducible + 1], step=1
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _find_branching_squares(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return two rows holding the end and period of every branching square.

    Each child boundary in an LCP interval separates the earlier children from the next child. For each suffix
    on the smaller side, check whether the suffix `depth` words away lies on the other side.
    """
    size = len(suffix_array)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    rank = np.empty_like(suffix_array)
    rank[suffix_array] = np.arange(size)
    boundary = np.flatnonzero(lcp)
    depth = lcp[boundary]
    start = _find_previous_smaller(lcp, boundary, depth)
    stop = size - _find_previous_smaller(lcp[::-1], size - boundary, depth + 1)
    left_is_smaller = boundary - start < stop - boundary
    small_start = np.where(left_is_smaller, start, boundary)
    small_size = np.minimum(boundary - start, stop - boundary)
    large_start = np.where(left_is_smaller, boundary, start)
    large_stop = np.where(left_is_smaller, stop, boundary)

    squares = [np.empty((2, 0), np.int64)]
    for chunk in chunk_slices(small_size, _CELLS_PER_STEP):
        suffix = suffix_array[concat_ranges(small_start[chunk], small_size[chunk])]
        period, low, high = (
            np.repeat(values[chunk], small_size[chunk])
            for values in (depth, large_start, large_stop)
        )
        for candidate in (suffix + period, suffix - period):
            candidate_rank = rank[candidate]
            matches = np.flatnonzero(
                (candidate >= 0) & (low <= candidate_rank) & (candidate_rank < high)
            )
            squares.append(
                np.stack(
                    [
                        np.maximum(suffix[matches], candidate[matches])
                        + period[matches],
                        period[matches],
                    ]
                )
            )
    return np.hstack(squares)


def _find_previous_smaller(
    values: np.ndarray, positions: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each position, return the last earlier index with a value below its limit. `values[0]` must be below all limits."""
    indices = positions - 1
    if len(unresolved := np.flatnonzero(values[indices] >= limits)):
        pair_indices = _find_previous_smaller(
            np.minimum(values[:-1:2], values[1::2]),
            positions[unresolved] // 2,
            limits[unresolved],
        )
        indices[unresolved] = 2 * pair_indices + (
            values[2 * pair_indices + 1] < limits[unresolved]
        )
    return indices


def _longest_common_extension(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length from each pair of distinct positions in direction `step`, using a doubling window."""
    match_lengths, width = np.zeros_like(first), 1
    active = np.flatnonzero(symbols[first] == symbols[second])
    match_lengths[active] = 1
    while len(active):
        offsets = step * (match_lengths[active, None] + np.arange(width))
        first_window, second_window = (
            symbols.take(positions[active, None] + offsets, mode="wrap")
            for positions in (first, second)
        )
        n_matched = np.logical_and.accumulate(
            first_window == second_window, axis=1
        ).sum(axis=1)
        match_lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, _CELLS_PER_STEP // (len(active) + 1) + 1)
    return match_lengths
