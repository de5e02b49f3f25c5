"""A word-level suffix array over one shard of documents."""

from collections.abc import Iterator

import numpy as np

from gridops.llm.batches import run_starts
from gridops.llm.words import Words

NO_WORD = -1


class SuffixArray:
    """Suffix array in which `order` holds the start positions of the suffixes of `symbols` in sorted order.

    The symbols are the shard's word ids. Each document is followed by a unique sentinel, so matches never
    cross document boundaries. Document `i` begins at `starts[i]`.
    """

    def __init__(self, words: Words) -> None:
        doc_indices = np.arange(len(words.offsets) - 1)
        self.symbols = np.insert(
            words.ids, words.offsets[1:], len(words.vocabulary) + doc_indices
        )
        self.starts = words.offsets[:-1] + doc_indices
        self.order = _sort_suffixes(self.symbols)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def search(
        self, query: np.ndarray, window: int, suffixes: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run a vectorized binary search for the given `suffixes` of `query` (default: all), one word at a time.

        `query` must end in `NO_WORD`. For each match length, yields the suffixes that still match and their ranges
        in `order`. Beyond `window` words, a suffix is pruned once all its matches are contained in those of the
        preceding suffix, so a long passage is extended once rather than from each of its words.
        """
        suffixes = np.flatnonzero(query != NO_WORD) if suffixes is None else suffixes
        length = 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        while len(suffixes):
            targets = query[suffixes + length]
            occurrences = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            keep, length = low < high, length + 1
            if length > window:
                keep[1:] &= (np.diff(suffixes) > 1) | (
                    occurrences[1:] > (high - low)[:-1]
                )
            suffixes = suffixes[keep]
            low = low[keep]
            high = high[keep]
            yield length, suffixes, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied in each pass."""
    size, depth = len(symbols), 1
    rank = symbols.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    while len(tied):
        positions = order[tied]
        keys = rank[positions] * size + rank.take(positions + depth, mode="clip")
        key_order = np.argsort(keys)
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(tied))
        order[tied] = positions = positions[key_order]
        rank[positions] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        depth = 2 * depth
    return order
