"""Split a benchmark into size-bounded blocks for search tasks to iterate over.

A benchmark whose measured size fits in one block is broadcast. A larger one is never collected to the driver:
tasks write its blocks to shared storage, and the search tasks memory-map them one at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import as_lists, chunk_slices, map_batches, broadcast_with_code
from gridops.llm.files import create_file, open_seekable, partition_file_name, qualified
from gridops.llm.suffix_array import NO_WORD
from gridops.llm.words import NOT_ALPHANUMERIC, split_words
from gridops.session import resolve_output_dir

_ITEM_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Block:
    """Benchmark items concatenated into one sequence of word `ids`, each item terminated by `NO_WORD`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    ids: np.ndarray
    item_starts: np.ndarray
    item_at: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "Block":
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        indices = np.arange(len(items))
        ids = np.insert(words.ids, words.offsets[1:], NO_WORD)
        starts = words.offsets[:-1] + indices
        item_at = np.repeat(indices.astype(np.int32), words.sizes + 1)
        window_sizes = np.minimum(words.sizes, window_words)
        return cls(
            items["item_id"].combine_chunks(),
            words.vocabulary,
            ids,
            starts,
            item_at,
            window_sizes,
        )

    @classmethod
    def read(cls, uri: str) -> "Block":
        with open_seekable(uri) as source:
            item_ids, vocabulary, *numeric_fields = (
                field.values for field in pa.ipc.open_file(source).get_batch(0)
            )
        return cls(
            item_ids, vocabulary, *(field.to_numpy() for field in numeric_fields)
        )

    def write(self, uri: str) -> None:
        row = pa.record_batch(
            {
                name: as_lists(field, np.array([0, len(field)]))
                for name, field in vars(self).items()
            }
        )
        with create_file(uri) as sink, pa.ipc.new_file(sink, row.schema) as writer:
            writer.write(row)

    def query_for(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return `ids` remapped to a shard's `vocabulary`, and the suffixes whose first window has no unknown words."""
        block_word_ids = (
            pc.index_in(vocabulary, self.vocabulary).fill_null(NO_WORD).to_numpy()
        )
        id_mapping = np.full(len(self.vocabulary) + 1, NO_WORD)
        id_mapping[block_word_ids[block_word_ids != NO_WORD]] = np.flatnonzero(
            block_word_ids != NO_WORD
        )
        query = id_mapping[self.ids]
        stops = np.flatnonzero(query == NO_WORD)
        distance_to_stop = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(
            len(query)
        )
        return query, np.flatnonzero(
            distance_to_stop >= np.maximum(self.windows, 1)[self.item_at]
        )


def make_block_loader(
    benchmark_df: DataFrame, window_words: int, block_bytes: int
) -> Callable[[], Iterable[Block]]:
    """Return a function that any task can call to load the blocks in `item_id` order.

    A block exceeds `block_bytes` only if it holds a single oversized item.
    """
    spark = benchmark_df.sparkSession
    size = F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.filter("text != ''").distinct().withColumn("size", size)
    sort_keys = F.asc_nulls_last("item_id"), F.xxhash64("text")
    if (
        total_bytes := items_df.agg(F.zeroifnull(F.sum("size"))).first()[0]
    ) <= block_bytes:
        broadcast_block = broadcast_with_code(
            spark,
            Block.of(
                items_df.coalesce(1).sortWithinPartitions(*sort_keys).toArrow(),
                window_words,
            ),
        )
        return lambda: [broadcast_block.value]

    output_dir = qualified(spark, resolve_output_dir(spark, None, "benchmark"))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            for block_index, chunk in enumerate(
                chunk_slices(table["size"].to_numpy(), block_bytes)
            ):
                uri = f"{output_dir}/{partition_file_name(f'-{block_index:08}.arrow')}"
                Block.of(table[chunk], window_words).write(uri)
                yield {"uri": [uri]}

    sorted_df = items_df.repartitionByRange(
        math.ceil(total_bytes / block_bytes / 4), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    uris = sorted(
        uri for (uri,) in map_batches(sorted_df, write_blocks, "uri string").collect()
    )
    return lambda: map(Block.read, uris)
