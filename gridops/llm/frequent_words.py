"""Find the most frequent words (heavy hitters) in a corpus, in bounded memory and without a shuffle.

Each partition is reduced to a fixed-size Misra-Gries summary. Merging these summaries preserves their error
bound (Agarwal et al., 2012), so they are checkpointed to shared storage and merged a few at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridops.llm.batches import as_lists, flatten, map_batches, text_chunks
from gridops.llm.words import Words
from gridops.session import checkpoint

_SUMMARY_SCHEMA = "words array<binary>, counts array<long>"

WordCounts = tuple[pa.Array, np.ndarray]


def frequent_words(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    *,
    entries: int,
    longest: int,
    fan_in: int = 16,
) -> pa.Array:
    """Return at most `entries` frequent words from the `text` column, ignoring words over `longest` bytes.

    Words are produced by `tokenize`. Every word with a relative frequency above 1 / `entries` is included. Each
    task merges about `fan_in` summaries, and the driver merges at most that many. Null and empty texts are
    ignored, and an empty DataFrame gives an empty result.
    """
    if fan_in < 2:
        raise ValueError("a merge needs two summaries or more")

    def count_words(chunk: pa.RecordBatch) -> WordCounts:
        words = tokenize(chunk["text"])
        within_limit = np.diff(flatten(words.vocabulary)[1]) <= longest
        return words.vocabulary.filter(within_limit), words.counts()[within_limit]

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield _summary_to_row(
            *_merge_summaries(
                map(count_words, chain.from_iterable(map(text_chunks, batches))),
                entries,
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        yield _summary_to_row(
            *_merge_summaries(map(_summaries_from_rows, batches), entries)
        )

    summaries = checkpoint(
        map_batches(docs.select("text"), summarize_partition, _SUMMARY_SCHEMA)
    )
    while (num_summaries := summaries.count()) > fan_in:
        merged = map_batches(
            summaries.coalesce(math.ceil(num_summaries / fan_in)),
            merge_partition,
            _SUMMARY_SCHEMA,
        )
        summaries = checkpoint(merged)
    return _merge_summaries(
        map(_summaries_from_rows, summaries.toArrow().to_batches()), entries
    )[0]


def _merge_summaries(summaries: Iterable[WordCounts], entries: int) -> WordCounts:
    """Sum the word counts, decrementing all counts as needed so that at most `entries` words remain."""
    words = pa.array([], pa.large_binary())
    counts = np.zeros(0, np.int64)
    for new_words, new_counts in summaries:
        encoded = pa.concat_arrays(
            [words, new_words.cast(words.type)]
        ).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.concatenate([counts, new_counts])
        ).astype(np.int64)
        if len(counts) > entries:
            counts -= np.partition(counts, -entries - 1)[-entries - 1]
        words = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    return words, counts


def _summary_to_row(words: pa.Array, counts: np.ndarray) -> dict:
    offsets = np.array([0, len(counts)])
    return {"words": as_lists(words, offsets), "counts": as_lists(counts, offsets)}


def _summaries_from_rows(summaries: pa.RecordBatch) -> WordCounts:
    return summaries["words"].flatten(), summaries["counts"].flatten().to_numpy()
