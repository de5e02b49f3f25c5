"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: `join` combines the encodings of two adjacent byte strings into the encoding of their
concatenation. This relies on one invariant: a token sequence is the encoding of its bytes if and only if each
adjacent pair is the encoding of that pair's bytes, because the first merge across a boundary would also occur
in that pair alone. So once re-encoding a window leaves its first and last tokens unchanged, every pair in and
around it is known to be valid, and no token outside the window can change.
"""

import base64
import heapq
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridops.llm.batches import (
    with_arrow_columns,
    with_arrow_columns_chunked,
    as_lists,
    as_strings,
    flatten,
    sizes_to_offsets,
    broadcast_with_code,
)
from gridops.llm.caches import CACHE_ENTRIES, BoundedCache, PackedCache
from gridops.llm.words import Words

# Pre-tokenization pattern expected by the published rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 8
LEAF_IDS = 2048

_CHUNK_BYTES = 2**19
# Encoded leaves and windows are cached as Python objects, at about 200 bytes per entry.
_MERGE_CACHE_SIZE = 80_000

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class TreeEncoder:
    """BPE encoder based on `ranks`, which must include every single-byte token."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = LEAF_BYTES,
    ) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._leaf_bytes = leaf_bytes
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._merged = BoundedCache(self._merge_each, _MERGE_CACHE_SIZE)
        self._matches = PackedCache(self._encode_matches, CACHE_ENTRIES * 2 // 3)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        matches_per_text = list(map(self._pattern.findall, as_strings(texts)))
        matches = Words.of(
            pa.array(list(chain(*matches_per_text)), pa.large_binary()),
            sizes_to_offsets(list(map(len, matches_per_text))),
        )
        packed, byte_offsets = flatten(
            self._matches.get_all(matches.vocabulary).take(matches.ids)
        )
        ids = packed.view(np.int32)
        return as_lists(ids, byte_offsets[matches.offsets] // ids.itemsize)

    def encode_bytes(self, data: bytes) -> Tokens:
        if len(data) <= self._leaf_bytes:
            return self._merged[data]
        mid = len(data) // 2
        return self.join(self.encode_bytes(data[:mid]), self.encode_bytes(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Re-encode a window across the boundary, doubling each side until its outermost token is unchanged."""
        if not left or not right:
            return left + right
        left_size = right_size = 1
        while True:
            window = left[-left_size:] + right[:right_size]
            reencoded = self._merged[b"".join(map(self._spellings.__getitem__, window))]
            left_stable = left_size >= len(left) or reencoded[0] == window[0]
            right_stable = right_size >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-left_size] + reencoded + right[right_size:]
            left_size = left_size if left_stable else 2 * left_size
            right_size = right_size if right_stable else 2 * right_size

    def _encode_matches(self, matches: list[bytes]) -> list[bytes]:
        # A match that is already in the vocabulary maps directly to its token, even if no merge sequence produces it.
        encoded = (
            (self._ranks[m],) if m in self._ranks else self.encode_bytes(m)
            for m in matches
        )
        return [array("i", tokens).tobytes() for tokens in encoded]

    def _merge_each(self, pieces: list[bytes]) -> list[Tokens]:
        return list(map(self._merge, pieces))

    def _merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: repeatedly merge the lowest-rank adjacent pair, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            self._ranks[data[start : ends[start]]]
            for start in range(size)
            if ends[start]
        )


class TreeDecoder:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def decode(self, ids: pa.Array) -> bytes:
        if len(ids) <= LEAF_IDS:
            return flatten(self._spellings.take(ids))[0].tobytes()
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])

    def decode_all(self, id_lists: pa.Array) -> list[bytes]:
        return [self.decode(ids.values) if ids.is_valid else b"" for ids in id_lists]


def with_token_ids(
    df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`. Null or empty text gives an empty list. No special tokens are used.

    A very long text is encoded in its own chunk and needs about 20 times its size in memory.
    """
    broadcast_encoder = broadcast_with_code(
        df.sparkSession, TreeEncoder(read_ranks(ranks_path), pattern)
    )

    def encode(texts: pa.Array) -> dict:
        return {"ids": broadcast_encoder.value.encode_all(texts)}

    return with_arrow_columns_chunked(df, encode, "ids array<int>", _CHUNK_BYTES)


def with_decoded_bytes(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the bytes decoded from `ids`. A null list or id gives no bytes; an out-of-range id is an error."""
    broadcast_decoder = broadcast_with_code(
        df.sparkSession, TreeDecoder(read_ranks(ranks_path))
    )
    return with_arrow_columns(
        df,
        lambda ids: {"decoded": broadcast_decoder.value.decode_all(ids)},
        "decoded binary",
        ["ids"],
        None,
    )


def with_round_trip(
    df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_bytes`, using one Python worker per task instead of two."""
    ranks = read_ranks(ranks_path)
    broadcast_codec = broadcast_with_code(
        df.sparkSession, (TreeEncoder(ranks, pattern), TreeDecoder(ranks))
    )

    def encode_and_decode(texts: pa.Array) -> dict:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode_all(texts)
        return {"ids": ids, "decoded": decoder.decode_all(ids)}

    return with_arrow_columns_chunked(
        df, encode_and_decode, "ids array<int>, decoded binary", _CHUNK_BYTES
    )
