"""Utilities for running vectorized code over a DataFrame's text in size-bounded Arrow batches."""

import gc
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
CHUNK_BYTES = 4 * 2**20
CHUNK_ROWS = 2**15


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Mapping],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    chunk_bytes: int | None = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using `func`, which maps Arrow arrays of `input_cols` to output columns by name.

    Each call receives at most `chunk_bytes` of the first input column, or a single oversized value. If it is
    None, Spark's batches are passed through unsplit. Only the input columns are serialized out of the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        chunks = (
            chunk_slices(np.diff(flatten(arrays[0])[1]), chunk_bytes)
            if chunk_bytes
            else [slice(None)]
        )
        results = [
            pa.record_batch(func(*(array[chunk] for array in arrays)), arrow_schema)
            for chunk in chunks
        ]
        _release_unused_memory()
        return pa.concat_batches(results).to_struct_array()

    # Wrapping the UDF in a generator evaluates it only once, even if its columns are both filtered on and selected.
    return df.select(
        *columns_except(df, *output_schema.names),
        F.inline(F.array(compute_columns(*input_cols))),
    )


def with_arrow_columns_chunked(
    df: DataFrame, func: Callable[[pa.Array], Mapping], schema: str, chunk_bytes: int
) -> DataFrame:
    """Like `with_arrow_columns`, but stream results from the worker in chunks, for outputs larger than `text`."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(np.diff(flatten(texts)[1]), chunk_bytes):
                yield pa.record_batch(
                    func(texts[chunk]), arrow_schema
                ).to_struct_array()
            _release_unused_memory()

    return df.select(
        *columns_except(df, *output_schema.names),
        F.inline(F.array(compute_columns("text"))),
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches. It must yield the columns in `schema`, keyed by name."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.drop(*names).columns]


def text_key() -> Column:
    """Return the SHA-256 digest of `text` for use as a join key, since ids may be null or duplicated."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key")


class _DeferredCall:
    """An object that unpickles to the result of `function(argument)`."""

    def __init__(self, function: Callable[[bytes], object], argument: bytes) -> None:
        self.function, self.argument = function, argument

    def __reduce__(self):
        return self.function, (self.argument,)


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _release_memory_and_unpickle(pickled: bytes) -> object:
    # Caches from earlier jobs are kept alive by reference cycles, which a worker rarely garbage-collects on its own.
    gc.collect()
    _release_unused_memory()
    return pickle.loads(pickled)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code. Each Python worker keeps its copy, caches included, between tasks."""
    payload = cloudpickle.dumps(
        _DeferredCall(_release_memory_and_unpickle, cloudpickle.dumps(value))
    )
    return spark.sparkContext.broadcast(_DeferredCall(pickle.loads, payload))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of up to `CHUNK_ROWS` items whose `sizes` total at most `limit`, or of one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def text_chunks(
    batch: pa.RecordBatch, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batch` into chunks with at most `limit` bytes of `text`. An oversized row gets its own chunk."""
    return (
        batch[chunk]
        for chunk in chunk_slices(np.diff(flatten(batch["text"])[1]), limit)
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `values`."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a `data` buffer and byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(values: pa.Array) -> list[bytes]:
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode `texts` to Python strings. Nulls become empty and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
