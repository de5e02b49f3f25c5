"""Vectorized word splitting and lookup for batches of texts, without creating a Python object per occurrence."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridops.llm.batches import as_bytes, flatten, unflatten

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text `i` is ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each vocabulary entry."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per vocabulary entry, over the words of each text."""
        sums = np.zeros(len(self.offsets) - 1, values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            values[self.ids], self.offsets[:-1][non_empty]
        )
        return sums


def byte_membership_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts into words on the ASCII `separators`, lowercasing A-Z if `lower` is set."""
    data, offsets = flatten(pc.ascii_lower(texts) if lower else texts)
    in_word = ~byte_membership_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    boundaries = np.zeros(2 * len(starts) + 1, np.int64)
    boundaries[1::2], boundaries[2::2] = starts, ends
    gaps_and_words = unflatten(data, boundaries)
    return Words.of(
        gaps_and_words.take(np.arange(1, len(boundaries), 2)),
        np.searchsorted(starts, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )


class WordTable:
    """A compact open-addressing hash table of distinct words, with contiguous key storage and four-byte slots."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words.cast(pa.large_binary())
        self._slots = np.full(1 << (2 * len(words)).bit_length(), -1, np.int32)
        pending = np.arange(len(words))
        slot = self._first_slots(words)
        while len(pending):
            is_free = self._slots[slot] < 0
            self._slots[slot[is_free]] = pending[is_free]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self._slots)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word in the table's `words`, or -1 if it is absent."""
        indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        slot = self._first_slots(words)
        while len(pending):
            is_occupied = self._slots[slot] >= 0
            pending = pending[is_occupied]
            slot = slot[is_occupied]
            is_match = pc.equal(
                self.words.take(self._slots[slot]), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[is_match]] = self._slots[slot[is_match]]
            pending = pending[~is_match]
            slot = (slot[~is_match] + 1) % len(self._slots)
        return indices

    def _first_slots(self, words: pa.Array) -> np.ndarray:
        return (hash_words(words) % len(self._slots)).astype(np.int64)
