"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of compression dictionaries.

Each text is parsed with LZ78, where each phrase is the shortest string not yet in the dictionary. The fingerprint
is a bottom-k sketch of the phrase hashes, and two fingerprints estimate the Jaccard similarity of their
dictionaries (Raff and Nicholas, 2017).
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.common import let
from gridops.llm.batches import (
    with_arrow_columns,
    as_lists,
    as_strings,
    sizes_to_offsets,
)

SIGNATURE_SIZE = 256


def extract_phrases(text: str) -> set[str]:
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add `fingerprint`, the `size` smallest phrase hashes of the full `text`, in ascending order.

    To fingerprint other columns, pass `columns` as a mapping from output column to text column. Each distinct text
    in a batch is parsed only once. Null and empty texts get an empty fingerprint. A very long text is parsed
    unsplit and needs about 20 times its size in memory.
    """
    columns = dict(columns or {"fingerprint": "text"})

    def compute_fingerprints(*arrays: pa.Array) -> dict:
        text_columns = list(map(as_strings, arrays))
        hashes_by_text = {
            text: _bottom_k_hashes(text, size) for text in set().union(*text_columns)
        }
        fingerprint_columns = (
            [hashes_by_text[text] for text in column] for column in text_columns
        )
        return {
            name: as_lists(
                np.concatenate(hashes), sizes_to_offsets(list(map(len, hashes)))
            )
            for name, hashes in zip(columns, fingerprint_columns)
        }

    return with_arrow_columns(
        docs,
        compute_fingerprints,
        ", ".join(f"`{name}` array<int>" for name in columns),
        list(columns.values()),
    )


def fingerprint_similarity(
    first: Column, second: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from the union's `size` smallest hashes. Two empty fingerprints score 1."""

    def overlap_ratio(bottom_k: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(F.array_intersect(first, second), bottom_k)),
            F.size(bottom_k),
        )

    return F.coalesce(
        let(
            F.slice(F.sort_array(F.array_union(first, second)), 1, size), overlap_ratio
        ),
        F.lit(1.0),
    )


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    hashes = np.sort(
        np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, extract_phrases(text))),
            np.uint32,
        ).view(np.int32)
    )
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))[:size]
