"""Detect benchmark contamination in training documents, using one suffix array per shard of documents.

Each task indexes its input documents a few megabytes at a time and searches that index for every suffix of the
benchmark, one block at a time. Documents are therefore read and indexed once and never shuffled, regardless of
benchmark size. Suffixes whose first window contains a word missing from the shard cannot match and are skipped.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.common import let
from gridops.llm.batches import with_arrow_columns, as_lists, concat_ranges, run_starts
from gridops.llm.benchmark_blocks import Block, make_block_loader
from gridops.llm.spans import running
from gridops.llm.suffix_array import SuffixArray
from gridops.llm.words import NOT_ALPHANUMERIC, split_words

WINDOW_WORDS = 10
BLOCK_BYTES = 8 * 2**20

_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>, "
    "item_ids array<string>"
)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing exact matches between each `text` and the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A passage matches
    if it has at least `window_words` words or covers the whole of a shorter item. The added columns are:

    - `n_words`: the number of words in the document.
    - `matches`: the maximal matching passages, with their word offsets in the document and the item.
    - `n_hit`: the number of words covered by those passages.
    - `item_ids`: the ids of all matching items, as sorted strings.

    Null texts and texts without words never match, on either side. Items that share an id count once; items
    with a null id match but are not listed. If items tie for a maximal passage, the first id is reported. A very
    long text is indexed whole in its own shard and needs about 20 times its size in memory. Search time is
    quadratic in item length when both the item and the shard repeat the same phrase throughout.
    """
    load_blocks = make_block_loader(benchmark, window_words, block_bytes)
    packed = docs.drop("n_words", "matches", "item_ids", "n_hit").select(
        F.struct("*").alias("row")
    )
    matched = with_arrow_columns(
        packed,
        lambda texts: _search_shard(texts, load_blocks()),
        _MATCHES_SCHEMA,
        ["row.text"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias(
        "item_ids"
    )
    return matched.withColumn("matches", _drop_nested_matches(F.col("matches"))).select(
        "row.*",
        "n_words",
        "matches",
        item_ids,
        _count_covered_words(F.col("matches")).alias("n_hit"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `with_benchmark_matches` finds no match."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    return (
        with_benchmark_matches(packed, benchmark, **options)
        .filter("n_hit = 0")
        .select("document.*")
    )


def _search_shard(texts: pa.Array, blocks: Iterable[Block]) -> dict:
    words = split_words(texts, NOT_ALPHANUMERIC)
    shard = SuffixArray(words)

    def group_by_document(
        block_results: Iterable[tuple[np.ndarray, pa.Array]],
    ) -> pa.Array:
        doc_indices, values = zip(*block_results)
        order = np.argsort(doc_indices := np.concatenate(doc_indices), kind="stable")
        return as_lists(
            pa.concat_arrays(values).take(order),
            np.searchsorted(doc_indices[order], range(len(texts) + 1)),
        )

    matches, item_ids = zip(
        *(_search_block(shard, words.vocabulary, block) for block in blocks)
    )
    return {
        "n_words": words.sizes,
        "matches": group_by_document(matches),
        "item_ids": group_by_document(item_ids),
    }


def _search_block(
    shard: SuffixArray, vocabulary: pa.Array, block: Block
) -> tuple[tuple, tuple]:
    """Return the maximal matches and the matching item ids, each paired with their document indices."""
    query, candidates = block.query_for(vocabulary)
    max_lengths = np.zeros_like(shard.order)
    best_suffixes = np.zeros_like(shard.order)
    doc_item_pairs = [np.empty((0, 2), np.int64)]
    for length, suffixes, low, high in shard.search(
        query, block.windows.max(initial=0), candidates
    ):
        items = block.item_at[suffixes]
        eligible = np.flatnonzero(block.windows[items] <= length)
        # Suffixes that match the same words share a suffix array range, which is disjoint from all other ranges.
        distinct = eligible[np.unique(low[eligible], return_index=True)[1]]
        positions = shard.order[concat_ranges(low[distinct], (high - low)[distinct])]
        max_lengths[positions], best_suffixes[positions] = length, np.repeat(
            suffixes[distinct], (high - low)[distinct]
        )
        if (is_window_length := block.windows[items] == length).any():
            range_items, range_starts, range_sizes = np.unique(
                np.stack([items, low, high - low])[:, is_window_length], axis=1
            )
            doc_indices = shard.documents_at(
                shard.order[concat_ranges(range_starts, range_sizes)]
            )
            doc_item_pairs.append(
                np.unique(
                    np.column_stack([doc_indices, np.repeat(range_items, range_sizes)]),
                    axis=0,
                )
            )

    # Drop any match that ends no later than an earlier one, since it is nested inside that match.
    matched = np.flatnonzero(max_lengths)
    match_starts = matched[
        run_starts(np.maximum.accumulate(matched + max_lengths[matched]))
    ]
    doc_indices = shard.documents_at(match_starts)
    items = block.item_at[best_suffixes[match_starts]]
    matches = {
        "start": match_starts - shard.starts[doc_indices],
        "length": max_lengths[match_starts],
        "item_id": block.item_ids.take(items),
        "item_start": best_suffixes[match_starts] - block.item_starts[items],
    }
    hit_docs, hit_items = np.unique(np.concatenate(doc_item_pairs), axis=0).T
    return (doc_indices, pa.record_batch(matches).to_struct_array()), (
        hit_docs,
        block.item_ids.take(hit_items),
    )


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]


def _drop_nested_matches(matches: Column) -> Column:
    """Sort the matches and drop any nested inside another, which can happen across benchmark blocks."""

    def compare(a: Column, b: Column) -> Column:
        return (
            F.when(a["start"] != b["start"], a["start"] - b["start"])
            .otherwise(_match_end(b) - _match_end(a))
            .cast("int")
        )

    def filter_maximal(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda match, i: _match_end(match)
            > F.coalesce(F.get(max_ends, i - 1), F.lit(0)),
        )

    return let(
        F.array_sort(matches, compare),
        lambda ordered: let(
            running(F.transform(ordered, _match_end), F.greatest),
            lambda ends: filter_maximal(ordered, ends),
        ),
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the output of `_drop_nested_matches`, counting overlaps once."""

    def count_new_words(ordered: Column) -> Column:
        return F.transform(
            ordered,
            lambda m, i: _match_end(m)
            - F.greatest(m["start"], _match_end(F.get(ordered, i - 1))),
        )

    return F.aggregate(
        let(matches, count_new_words), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
