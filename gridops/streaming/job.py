"""Options, directory layout and query lifecycle shared by all streaming jobs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridops.session import (
    cached,
    run_concurrently,
    default_settings,
    is_local,
    resolve_output_dir,
)
from gridops.sources.days import BATCHES_PER_COMPACTION, OutputTable
from gridops.sources.filesystem import FileSystem
from gridops.sources.sinks import AppendTable
from gridops.sources.tables import Tables
from gridops.streaming.bookmarks import SourceLayoutTracker
from gridops.timeframe import format_interval

# RocksDB keeps state on disk rather than on the heap; changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted or local disk, Spark's default checkpoint file manager spawns a process for every rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    `output_dir` holds the job's tables and checkpoint; reuse it to resume. Without an `interval` the job
    processes all available data and returns; with one it triggers a batch at that interval until stopped.
    `files_per_batch` splits a backlog into batches of that many files. Ordered jobs use steps with an equivalent
    row count, which `rows_per_step` can set directly. The job compacts the small files of its output tables
    every `batches_per_merge` batches; None disables compaction.

    Ordered jobs delay finalizing a result by an extra `max_disorder` to allow for late files. A message
    that arrives even later fails the job, unless `set_aside_disorder` is enabled to quarantine it.
    With multiple sources they wait for the slowest, either indefinitely or until it lags the fastest by `idle_after`.
    With `amend_disorder`, the outage episode, silence and feeder minute jobs correct already finalized results.
    """

    output_dir: str | None = None
    interval: timedelta | None = None
    files_per_batch: int | None = None
    max_disorder: timedelta = timedelta(0)
    set_aside_disorder: bool = False
    idle_after: timedelta | None = None
    rows_per_step: int | None = None
    amend_disorder: bool = False
    batches_per_merge: int | None = BATCHES_PER_COMPACTION

    def __post_init__(self) -> None:
        if self.batches_per_merge is not None and self.batches_per_merge < 1:
            raise ValueError("batches_per_merge must be 1 or more, or None")


def read_output(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read an append-only output table: its compacted days plus any newer batches. Safe while the job is running."""
    batches = AppendTable(spark, f"{output_dir}/{table}")
    return OutputTable(
        spark, batches.path, batches.read_batches(batches.latest()).schema
    ).rows()


class StreamJob:
    """A single run of a streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, options: StreamOptions
    ) -> None:
        self.spark = spark
        self.name = name
        self.options = options
        self.tables = Tables(spark, data_dir)
        self.folder = resolve_output_dir(spark, options.output_dir, name)
        self._bookmarks = SourceLayoutTracker(spark, self.checkpoint_folder)

    @property
    def checkpoint_folder(self) -> str:
        return self.path(f"checkpoints/{self.name}")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def output(self, table: str, schema: StructType) -> OutputTable:
        return OutputTable(
            self.spark, self.path(table), schema, self.options.batches_per_merge
        )

    def pinned(self, setting: str, value: int) -> int:
        """Return a setting the job's state depends on. The first run stores `value` in the checkpoint; later runs reuse it."""
        fs = FileSystem(self.spark, self.folder)
        path = f"{self.checkpoint_folder}/{setting}"
        if not fs.exists(path):
            tmp_path = f"{path}.{uuid.uuid4().hex}"
            fs.write_text(tmp_path, str(value))
            fs.rename(tmp_path, path)
        return int(fs.read_text(path))

    def source(self, table: str) -> DataFrame:
        return self.follow(self.tables, table, self.options.files_per_batch)

    def follow(
        self, tables: Tables, table: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table from any data directory without duplicating or skipping rows when it is compacted."""
        return tables.stream(
            table,
            files_per_batch,
            lambda days: self._bookmarks.open(days, not files_per_batch),
        )

    def bus(self) -> DataFrame:
        """Stream bus messages. A backlog is repartitioned for parallel parsing; live batches are too small to benefit."""
        messages_df = self.source("bus_messages")
        return (
            messages_df
            if self.options.interval
            else self.tables.spread("bus_messages", messages_df)
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        name: str | None = None,
    ) -> None:
        """Call `batch_fn` with each micro-batch and its ID. The last batch is replayed after a failure."""
        with self.running(stream_df, batch_fn, name=name) as query:
            self._await(query)

    @contextmanager
    def running(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
        name: str | None = None,
    ) -> Iterator[StreamingQuery]:
        """Like `each_batch`, but run the query in the background and stop it when the context exits."""
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(batch_fn)
        with default_settings(
            self.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        ):
            query = self._start(writer.queryName(name) if name else writer)
        try:
            yield query
        finally:
            query.stop()

    def append_to(self, table: str, stream_df: DataFrame) -> DataFrame:
        """Append the stream to `table` with exactly-once semantics and return the table."""
        self._await(
            self._start(
                stream_df.writeStream.format("parquet").option("path", self.path(table))
            )
        )
        return self.spark.read.schema(stream_df.schema).parquet(self.path(table))

    def fan_out(
        self,
        stream_df: DataFrame,
        split_fn: Callable[[DataFrame], Mapping[str, DataFrame]],
        cache: bool = True,
    ) -> dict[str, DataFrame]:
        """Split each batch with `split_fn`, append each output to its table exactly once, and return the tables.

        Disable `cache` when re-reading a batch is cheaper than caching it.
        """
        sinks = {
            name: self.output(name, df.schema)
            for name, df in split_fn(stream_df).items()
        }

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if cache else nullcontext():
                outputs = split_fn(batch_df)
                run_concurrently(
                    batch_df.sparkSession,
                    lambda name: sinks[name].append(batch_id, outputs[name]),
                    sinks,
                )

        self.each_batch(stream_df, write_batch)
        return {name: sink.rows() for name, sink in sinks.items()}

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.options.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=format_interval(self.options.interval)
            )
        settings = dict(_STATE_STORE_SETTINGS)
        if (
            FileSystem(self.spark, self.folder)
            .qualified(self.folder)
            .startswith("file:")
        ):
            settings |= _MOUNTED_DISK_SETTINGS
        if is_local(self.spark):
            # Each shuffle partition opens its own state stores, so Spark's default of 200 overloads a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return writer.option("checkpointLocation", self.checkpoint_folder).start()

    def _await(self, query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._bookmarks.move_on(query)
