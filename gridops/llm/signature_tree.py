"""Signature trees for set similarity joins, which prune whole pairs of dissimilar subtrees at once.

Each token of a set maps to one bit of the set's bitmap. The set's surplus is its collision count: the number
of tokens whose bit was already set. A node stores the OR of its descendants' bitmaps, their maximum surplus
and their size range. The overlap of any two sets under two nodes is therefore at most the number of bits
that the nodes share plus the smaller surplus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

BITS_PER_TOKEN = 4

_WORDS_PER_STEP = 2**19


def bitmap_of(tokens: np.ndarray) -> bytes:
    """Build a set's bitmap. Its width is a power of two so that it can be folded to the width of a smaller set."""
    bits = np.zeros(max(64, 1 << (BITS_PER_TOKEN * len(tokens) - 1).bit_length()), bool)
    bits[tokens % len(bits)] = True
    return np.packbits(bits).tobytes()


@dataclass(frozen=True)
class _Level:
    """One level of the tree. `low` and `high` hold each node's minimum and maximum set size, tile and label."""

    bitmaps: np.ndarray
    surplus: np.ndarray
    most_shared: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def parents(self) -> "_Level":
        left_children = np.arange(0, len(self.bitmaps), 2)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, left_children),
            np.maximum.reduceat(self.surplus, left_children),
            np.maximum.reduceat(self.most_shared, left_children),
            np.minimum.reduceat(self.low, left_children, axis=1),
            np.maximum.reduceat(self.high, left_children, axis=1),
        )

    def prune(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return the node pairs that may contain similar sets, with an upper bound on their overlap."""
        (min_size, min_tile, min_label), (_, max_tile, max_label) = self.low, self.high
        same_label = (min_label[a] == max_label[b]) & (max_label[a] == min_label[b])
        eligible = (max_tile[a] >= min_tile[b]) & ~same_label
        a, b = a[eligible], b[eligible]
        shared_bits = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = shared_bits + np.minimum(self.surplus[a], self.surplus[b])
        overlap = np.minimum(
            bitmap_bound, np.minimum(self.most_shared[a], self.most_shared[b])
        )
        union = (
            np.maximum(min_size[a], overlap)
            + np.maximum(min_size[b], overlap)
            - overlap
        )
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        return a[is_candidate], b[is_candidate], overlap[is_candidate]


def iter_candidate_pairs(
    bitmaps: list[bytes],
    sizes: np.ndarray,
    max_overlaps: np.ndarray,
    tiles: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidate set pairs, with an upper bound on the Jaccard similarity of each pair.

    Only sets with the same tile and different labels are paired. `max_overlaps` bounds each set's overlap with
    any other set and must not exceed its size. Each pair is evaluated in the tree for its smaller bitmap width.
    """
    widths = np.array(list(map(len, bitmaps)))
    tile_order = np.lexsort((sizes, labels, tiles))
    for width in np.unique(widths).tolist():
        has_width = widths == width
        passes_size_filter = (
            sizes * threshold.numerator
            <= sizes[has_width].max() * threshold.denominator
        )
        members = tile_order[((widths >= width) & passes_size_filter)[tile_order]]
        bitmap_words = np.frombuffer(
            b"".join(bitmaps[member] for member in members.tolist()), np.uint64
        )
        fold_factors = widths[members] // width
        folded = np.bitwise_or.reduceat(
            bitmap_words.reshape(-1, width // 8), np.cumsum(fold_factors) - fold_factors
        )
        surplus = sizes[members] - np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
        keys = np.stack([sizes[members], tiles[members], labels[members]])
        for a, b, overlap in _traverse(
            _Level(folded, surplus, max_overlaps[members], keys, keys), threshold
        ):
            a, b = members[a], members[b]
            keep = has_width[a] | has_width[b]
            yield a[keep], b[keep], (overlap / (sizes[a] + sizes[b] - overlap))[keep]


def _traverse(leaves: _Level, threshold: Fraction) -> Iterator[tuple[np.ndarray, ...]]:
    """Self-join the tree depth-first from the root, processing node pairs in bounded batches."""
    levels = [leaves]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())
    batch_size = max(_WORDS_PER_STEP // max(leaves.bitmaps.shape[1], 16), 1)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        a, b, overlap = levels[height].prune(a, b, threshold)
        if height == 0:
            yield a, b, overlap
            continue
        a, b = (2 * a[:, None] + (0, 0, 1, 1)).ravel(), (
            2 * b[:, None] + (0, 1, 0, 1)
        ).ravel()
        valid = (a <= b) & (b < len(levels[height - 1].bitmaps))
        a, b = a[valid], b[valid]
        stack += [
            (height - 1, a[i : i + batch_size], b[i : i + batch_size])
            for i in range(0, len(a), batch_size)
        ]
