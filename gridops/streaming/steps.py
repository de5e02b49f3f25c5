"""Process a backlog in bus arrival order.

Files are not stored in arrival order, so each trigger reads all new files and splits their rows into steps
of bounded size by `enqueued_time`.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import micros, minute_start
from gridops.sources.filesystem import FileSystem
from gridops.sources.sinks import SnapshotTable
from gridops.streaming.job import StreamJob, StreamOptions

ROWS_PER_STEP = 2_000_000_000


class SteppedJob(StreamJob):
    """A job run that processes its sources in steps of `rows_per_step` rows or `files_per_batch` average-sized files."""

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, options: StreamOptions
    ) -> None:
        super().__init__(spark, data_dir, name, options)
        self._files = FileSystem(spark, self.folder)
        self._rows_per_step = 0

    def source(self, table: str) -> DataFrame:
        if (
            self.options.files_per_batch
            and self.tables.exists(table)
            and (row_count := self.tables[table].count())
        ):
            file_fraction = self.options.files_per_batch / len(
                self.tables[table].inputFiles()
            )
            self._rows_per_step += math.ceil(row_count * file_fraction)
        return self.follow(self.tables, table)

    def each_step(
        self, messages: DataFrame, process_step: Callable[[DataFrame, int, int], None]
    ) -> None:
        """Call `process_step` with each step's rows, zero-based step number and latest arrival time in microseconds.

        Step boundaries are checkpointed first, so the last trigger's steps are replayed identically after a failure.
        """
        step_plans = SnapshotTable(self.spark, f"{self.checkpoint_folder}/steps")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not step_plans.has(batch_id):
                prev_plan = step_plans.note() or {"first": 0, "ends": []}
                plan = {
                    "first": prev_plan["first"] + len(prev_plan["ends"]),
                    "ends": self._step_ends(self._minutes(batch)),
                }
                step_plans.replace_note(plan, batch_id)
            plan = step_plans.note(batch_id)
            with closing(self._cut(batch, plan["ends"], rebalance=False)) as step_dfs:
                for step_number, (end_time, step_df) in enumerate(
                    zip(plan["ends"], step_dfs), plan["first"]
                ):
                    process_step(step_df, step_number, end_time)

        self.each_batch(messages, process_batch)

    @staticmethod
    def _minutes(batch: DataFrame, *extra_aggs: Column) -> list[Row]:
        """Collect the latest arrival time (`until`), row count (`rows`) and `extra_aggs` per arrival minute, in order."""
        base_aggs = F.max(micros("enqueued_time")).alias("until"), F.count("*").alias(
            "rows"
        )
        minute_stats = batch.groupBy(minute_start("enqueued_time")).agg(
            *base_aggs, *extra_aggs
        )
        return sorted(minute_stats.drop("minute_start").collect())

    def _step_ends(self, minute_stats: Sequence[Row]) -> list[int]:
        """Return each step's latest arrival time, greedily packing whole minutes into steps up to the row limit."""
        end_times, remaining_capacity = [], 0
        for minute in minute_stats:
            if minute.rows > remaining_capacity:
                end_times.append(minute.until)
                remaining_capacity = (
                    self.options.rows_per_step or self._rows_per_step or ROWS_PER_STEP
                )
            end_times[-1], remaining_capacity = (
                minute.until,
                remaining_capacity - minute.rows,
            )
        return end_times

    def _cut(
        self, df: DataFrame, end_times: Sequence[int], rebalance: bool
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame per step, split at `end_times`. Multiple steps are staged on disk once, partitioned by step.

        `rebalance` produces fewer files at the cost of a shuffle, which is only worthwhile for narrow rows.
        """
        if len(end_times) == 1:
            yield df
            return
        staging_dir = self.path(f"steps/.arrivals-{uuid.uuid4().hex}")
        step_index = F.size(
            F.filter(
                F.lit(list(end_times)),
                lambda end_time: end_time < micros("enqueued_time"),
            )
        )
        indexed_df = df.withColumn("step", step_index)
        try:
            (
                indexed_df.hint("rebalance", "step") if rebalance else indexed_df
            ).write.partitionBy("step").parquet(staging_dir)
            staged_df = df.sparkSession.read.schema(indexed_df.schema).parquet(
                staging_dir
            )
            yield from (
                staged_df.filter(F.col("step") == index).drop("step")
                for index in range(len(end_times))
            )
        finally:
            self._files.delete(staging_dir)
