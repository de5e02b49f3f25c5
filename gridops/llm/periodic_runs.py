"""Detect and collapse repetition loops in degenerate text: words or phrases that repeat consecutively.

Each task indexes its own documents in chunks of one megabyte, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import with_arrow_columns, as_lists, sizes_to_offsets
from gridops.llm.suffix_array import SuffixArray
from gridops.llm.tandem_repeats import find_maximal_runs
from gridops.llm.words import Words, split_words

_SHARD_BYTES = 2**20
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def with_periodic_runs(
    docs: DataFrame, *, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add `n_words`, the periodic `runs` in the full `text`, and `collapsed`, the text with each run cut to one period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run has a `start`, a `length` and a
    minimal `period`, and cannot be extended in either direction. It must span at least `min_words` words and
    `min_repeats` periods. Runs are sorted by start, then period, and may overlap or nest. `collapsed` drops
    the words after the first period of each run and joins the rest with single spaces.

    A null text or one without words has no runs and collapses to an empty string. Duplicate rows are kept, empty
    input returns no rows, and existing columns with the output names are replaced. A text over one megabyte is
    indexed unsplit in its own chunk and needs about 20 times its size in memory.
    """
    if min_repeats < 2:
        raise ValueError("a run has two periods or more")
    return with_arrow_columns(
        docs,
        lambda texts: _find_runs(texts, min_words, min_repeats),
        _RESULT_SCHEMA,
        chunk_bytes=_SHARD_BYTES,
    )


def longest_run(runs: Column) -> Column:
    """Return the longest of `runs` (the first on ties), or null if there are none."""
    return F.get(
        runs, F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    )


def _find_runs(texts: pa.Array, min_words: int, min_repeats: int) -> dict:
    words = split_words(texts, lower=False)
    suffix_array = SuffixArray(words)
    all_runs = find_maximal_runs(suffix_array.symbols, suffix_array.order)
    positions, lengths, periods = all_runs[
        :, all_runs[1] >= np.maximum(min_words, min_repeats * all_runs[2])
    ]
    doc_indices = suffix_array.documents_at(positions)
    starts = positions - suffix_array.starts[doc_indices]
    runs = pa.record_batch(
        {"start": starts, "length": lengths, "period": periods}
    ).to_struct_array()
    word_offsets = words.offsets[doc_indices] + starts
    return {
        "n_words": words.sizes,
        "runs": as_lists(runs, np.searchsorted(doc_indices, np.arange(len(texts) + 1))),
        "collapsed": _remove_word_ranges(
            words, word_offsets + periods, word_offsets + lengths
        ),
    }


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges and join each text's remaining words with spaces."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.ids) + 1)
        for positions in (starts, ends)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_lists = as_lists(
        words.vocabulary.cast(pa.binary()).take(words.ids[keep_mask]),
        sizes_to_offsets(keep_mask)[words.offsets],
    )
    return pc.binary_join(word_lists, pa.scalar(b" ")).view(pa.string())
