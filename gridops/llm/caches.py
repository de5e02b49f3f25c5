"""In-memory caches that a Python worker reuses across batches."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from gridops.llm.batches import as_bytes
from gridops.llm.words import WordTable

CACHE_ENTRIES = 600_000
MAX_KEY_LENGTH = 48


class BoundedCache(dict):
    """A size-bounded cache for the results of `compute`, which maps a list of keys to a list of values.

    Long keys are not cached. A full cache evicts its newer half, since frequent keys tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list], Sequence], capacity: int = CACHE_ENTRIES
    ) -> None:
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        (value,) = self.compute([key])
        self._keep(key, value)
        return value

    def get_all(self, keys: list) -> list:
        """Return the value for each key, computing all cache misses in a single call."""
        values = list(map(self.get, keys))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            missing_indices,
            self.compute([keys[i] for i in missing_indices]),
            strict=True,
        ):
            values[i] = value
            self._keep(keys[i], value)
        return values

    def _keep(self, key, value) -> None:
        if len(self) >= self.capacity:
            while len(self) > self.capacity // 2:
                self.popitem()
        if len(key) <= MAX_KEY_LENGTH:
            self[key] = value


class PackedCache:
    """A bytes-to-bytes cache that stores its first `capacity` entries in Arrow arrays.

    This takes about a quarter of the memory of storing them as Python objects.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[bytes]], capacity: int
    ) -> None:
        self._capacity = capacity
        self._recent = BoundedCache(compute, capacity // 6)
        self._keys = WordTable(_to_binary_array([]))
        self._values = _to_binary_array([])

    def get_all(self, keys: pa.Array) -> pa.Array:
        """Return the value for each of `keys`, which must be distinct."""
        if (
            len(self._recent) > self._recent.capacity // 2
            and len(self._values) < self._capacity
        ):
            self._keys = WordTable(
                pa.concat_arrays(
                    [self._keys.words, _to_binary_array(list(self._recent))]
                )
            )
            self._values = pa.concat_arrays(
                [self._values, _to_binary_array(list(self._recent.values()))]
            )
            self._recent.clear()
        indices = self._keys.find(keys)
        is_missing = indices < 0
        values = [
            self._values.take(indices[~is_missing]),
            _to_binary_array(self._recent.get_all(as_bytes(keys.filter(is_missing)))),
        ]
        return pa.concat_arrays(values).take(
            np.argsort(np.argsort(is_missing, kind="stable"))
        )


def _to_binary_array(values: Sequence[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())
