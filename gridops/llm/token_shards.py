"""Store a tokenized corpus as a single stream of token ids, ordered by `doc_id` and split into plane-compressed shards.

A folder contains ``shards/`` (see :mod:`gridops.llm.plane_files` for the file format) and ``manifest/``, a Parquet
table of each shard's offset in the stream. The manifest is written last and is the source of truth for readers.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.llm.batches import (
    as_bytes,
    as_lists,
    chunk_slices,
    flatten,
    map_batches,
    broadcast_with_code,
    text_chunks,
    unflatten,
)
from gridops.llm.caches import BoundedCache
from gridops.llm.files import (
    create_file,
    require_new_folder,
    open_seekable,
    partition_file_name,
    qualified,
)
from gridops.llm.plane_files import PLANE_BITS, PlaneReader, PlaneWriter
from gridops.llm.tokenizing import ID_TYPE, Tokenizer
from gridops.llm.word_encoding import WordEncoder

_IDS_PER_BATCH = 2**20


class DocumentEncoder:
    """Runs the full tokenizer on every uncached pre-token. `WordEncoder` produces the same ids at lower cost."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._cache = BoundedCache(tokenizer.encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text, including its end id, and the concatenated token ids."""
        pre_tokens = self._tokenizer.pre_tokens(texts)
        encoded = pa.array(
            self._cache.get_all(as_bytes(pre_tokens.vocabulary)), pa.large_binary()
        )
        packed, byte_offsets = flatten(encoded.take(pre_tokens.ids))
        offsets = byte_offsets[pre_tokens.offsets] // ID_TYPE.itemsize
        return np.diff(offsets) + 1, np.insert(
            packed.view(ID_TYPE), offsets[1:], self._end_id
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    planes: str = "byte",
    block_ids: int = 2**16,
    level: int = 3,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new `folder`, one shard per shuffle partition.

    Blocks of `block_ids` ids are transposed into "bit" or "byte" `planes`. A null or empty text is encoded as just
    the end id. Every row is written: rows with a duplicate `doc_id` are ordered by text hash, and rows with a null
    `doc_id` come last. Empty input produces an empty manifest. A very long text is encoded on its own without
    being split, and needs about 15 times its size in memory.
    """
    if planes not in PLANE_BITS or block_ids < 1:
        raise ValueError(
            f"planes must be one of {list(PLANE_BITS)}, and block_ids positive"
        )
    folder = require_new_folder(docs.sparkSession, folder)
    encoder = broadcast_with_code(
        docs.sparkSession, WordEncoder(tokenizer_path, end_id)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = partition_file_name(".ids")
        with create_file(f"{folder}/shards/{shard}") as sink:
            writer = PlaneWriter(sink, block_ids, PLANE_BITS[planes], level)
            for chunk in chain.from_iterable(
                map(text_chunks, chain([first_batch], batches))
            ):
                writer.append(chunk["doc_id"], *encoder.value.encode(chunk["text"]))
            writer.finish()
        yield {
            "shard": [shard],
            "n_documents": [writer.n_documents],
            "n_ids": [writer.n_ids],
        }

    # The last two keys are tie-breakers that let range partitioning split rows with the same id, or exact duplicates.
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards_df = map_batches(
        sorted_df, write_shard, "shard string, n_documents long, n_ids long"
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_shards(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per stored document, with its `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary column of little-endian unsigned 32-bit integers.
    """
    folder = qualified(spark, folder)

    def read_shard(shard: str, start: int) -> Iterator[dict]:
        with open_seekable(f"{folder}/shards/{shard}") as source:
            reader = PlaneReader(source)
            for chunk in chunk_slices(np.diff(reader.offsets), _IDS_PER_BATCH):
                offsets = reader.offsets[chunk.start : chunk.stop + 1]
                ids, local_offsets = (
                    reader.ids(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                yield {
                    "doc_id": reader.doc_ids[chunk],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        unflatten(ids, ID_TYPE.itemsize * local_offsets)
                        if packed
                        else as_lists(ids, local_offsets)
                    ),
                }

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(**row)

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest_df.repartition(max(manifest_df.count(), 1)), read_shards, schema
    )
