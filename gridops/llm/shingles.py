"""Word shingle sets as 64-bit hashes, and the per-set summaries used for similarity search."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from gridops.llm.batches import as_lists, flatten, sizes_to_offsets, run_starts
from gridops.llm.signature_tree import bitmap_of
from gridops.llm.words import hash_words, split_words

SKETCH_SLOTS = 2**22
SUMMARY_SCHEMA = (
    "n_shingles long, set_key binary, prefix array<long>, needed long, bitmap binary"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIELD_BITS, _FIELD_MAX = 6, 2**6 - 1


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over shingles of `words` words. Texts are similar if they score at least `threshold`."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. The high bits make longer shingles sort first."""
        tokenized = split_words(texts)
        pad_positions = np.repeat(tokenized.offsets[1:], self.words - 1)
        word_lengths = np.minimum(
            np.diff(flatten(tokenized.vocabulary)[1]), _FIELD_MAX
        ).astype(np.uint32)
        word_hashes = np.insert(
            hash_words(tokenized.vocabulary)[tokenized.ids], pad_positions, 0
        )
        word_lengths = np.insert(word_lengths[tokenized.ids], pad_positions, 0)

        n_windows = len(word_hashes) - self.words + 1
        hashes, lengths = np.zeros(n_windows, np.uint64), np.zeros(n_windows, np.uint32)
        for offset in range(self.words):
            hashes += word_hashes[offset : offset + n_windows]
            hashes ^= hashes >> 29
            hashes *= _HASH_MULTIPLIER
            lengths += word_lengths[offset : offset + n_windows]
        hashes = _pack_high_bits(hashes, _FIELD_MAX - np.minimum(lengths, _FIELD_MAX))

        starts = tokenized.offsets[:-1] + (self.words - 1) * np.arange(len(texts))
        ends = starts + np.maximum(
            tokenized.sizes - self.words + 1, np.minimum(tokenized.sizes, 1)
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_hashes]

    def repeats(self, texts: pa.Array) -> dict:
        """Return the sketch `slot` and set count of each shingle that occurs in more than one distinct set."""
        distinct_sets = {_set_key(shingles): shingles for shingles in self.sets(texts)}
        shingles, set_counts = np.unique(
            np.concatenate(list(distinct_sets.values())), return_counts=True
        )
        return {
            "slot": shingles[set_counts > 1] % SKETCH_SLOTS,
            "sets": set_counts[set_counts > 1],
        }

    def summaries(self, texts: pa.Array, frequency_sketch: np.ndarray) -> dict:
        """Return the size, key, bitmap and prefix of each shingle set.

        Each prefix is long enough to share at least `needed` tokens with the prefix of any similar set
        (Wang, Li and Feng, 2012). This holds for any fixed token order; sorting rare shingles first, according
        to `frequency_sketch`, only reduces the number of false-positive candidates.
        """
        shingle_sets = self.sets(texts)
        prefixes = []
        required_overlaps = []
        for shingles in shingle_sets:
            min_overlap = -(
                -len(shingles) * self.threshold.numerator // self.threshold.denominator
            )
            prefix_length = (
                len(shingles) - min_overlap + _required_prefix_overlap(len(shingles))
            )
            tokens = (
                _pack_high_bits(shingles, frequency_sketch[shingles % SKETCH_SLOTS])
                >> 1
            )
            prefixes.append(np.sort(tokens)[:prefix_length].view(np.int64))
            required_overlaps.append(
                min(_required_prefix_overlap(min_overlap), min_overlap)
            )
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "set_key": list(map(_set_key, shingle_sets)),
            "prefix": as_lists(
                np.concatenate(prefixes), sizes_to_offsets(list(map(len, prefixes)))
            ),
            "needed": required_overlaps,
            "bitmap": list(map(bitmap_of, shingle_sets)),
        }


def _required_prefix_overlap(size: int) -> int:
    """Return how many of the tokens shared with any similar set a set's prefix must contain."""
    return 2 + size // 32


def _pack_high_bits(hashes: np.ndarray, high_bits: np.ndarray) -> np.ndarray:
    return high_bits.astype(np.uint64) << (64 - _FIELD_BITS) | hashes >> _FIELD_BITS


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())
