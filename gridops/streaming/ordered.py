"""Streaming jobs whose results depend on the order in which messages were enqueued on the bus.

Sources are processed in steps; see :mod:`gridops.streaming.steps`. The *frontier* is a watermark that tracks the
slowest source. No new on-time message can precede it, so earlier results are final; see :mod:`gridops.streaming.frontiers`.

A per-key state function would route every row of a high-volume meter through a single task. These jobs instead
persist their pending rows in a state table between steps, and process them with skew-resistant batch operators.

Finalized results are appended to the job's table exactly once. Results that a delayed message may still
change are in ``open_<table>``, which every step overwrites. Both are plain Parquet directories. A finalized row
is retracted only when `amend_disorder` is enabled, by appending it to ``retracted_<table>``.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridops.functions.timestamps import micros
from gridops.session import cached, run_concurrently
from gridops.sources.days import OutputTable
from gridops.sources.sinks import AppendTable, OverwriteTable, SnapshotTable
from gridops.streaming.amendments import (
    DependencyWindow,
    ReprocessingScope,
    find_changed_rows,
)
from gridops.streaming.frontiers import MIN_FRONTIER, Frontiers
from gridops.streaming.job import StreamOptions
from gridops.streaming.lateness import classify_arrival
from gridops.streaming.steps import SteppedJob


class OutOfOrderError(RuntimeError):
    """Raised when new files contain messages for a time range that is already finalized."""


@dataclass(frozen=True)
class Step:
    """Input to one step: the on-time messages that `arrived` as the frontier advanced from `settled_until`.

    `keep` caches a DataFrame for the duration of the step.
    """

    arrived: DataFrame
    settled_until: Column
    frontier: Column
    keep: Callable[[DataFrame], DataFrame]
    carried_folder: str | None

    def with_carried(self, df: DataFrame) -> DataFrame:
        """Union `df` with the state carried over from the previous step, which must have the same columns."""
        if self.carried_folder is None:
            return df
        return df.union(
            df.sparkSession.read.schema(df.schema).parquet(self.carried_folder)
        )


@dataclass(frozen=True)
class StepResult:
    """Output of one step: its `results`, a `settled` predicate marking final rows, and the state `carried` forward."""

    results: DataFrame
    settled: Column
    carried: DataFrame


def read_finalized(
    spark: SparkSession, output_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read the finalized rows of `table`, excluding retracted rows unless they have since been appended again."""
    retracted_table = OutputTable(spark, f"{output_dir}/retracted_{table}", schema)
    finalized_df = OutputTable(spark, f"{output_dir}/{table}", schema).rows()
    return (
        finalized_df
        if retracted_table.latest() is None
        else finalized_df.exceptAll(retracted_table.rows())
    )


def read_results(
    spark: SparkSession, output_dir: str, table: str, schema: StructType
) -> DataFrame:
    """Read both the finalized and open rows of `table`."""
    finalized_df = read_finalized(spark, output_dir, table, schema)
    return finalized_df.union(
        OverwriteTable(spark, f"{output_dir}/open_{table}", schema).read()
    )


def read_frontiers(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read per-source progress for `table`, to show which source delays finalization. Safe while the job is running."""
    progress = SnapshotTable(spark, f"{output_dir}/steps/{table}").note()
    return (Frontiers(**progress["frontiers"]) if progress else Frontiers({})).as_table(
        spark
    )


class OrderedJob(SteppedJob):
    """A single run of an order-dependent job that writes to `table`."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        schema: StructType,
        options: StreamOptions,
    ) -> None:
        super().__init__(spark, data_dir, table.replace("_", "-"), options)
        self._table, self._schema = table, schema
        self._steps = SnapshotTable(spark, self.path(f"steps/{table}"))
        self._settled, self._retracted = self.output(table, schema), self.output(
            f"retracted_{table}", schema
        )
        self._open = OverwriteTable(spark, self.path(f"open_{table}"), schema)

    def run(
        self,
        sources: Mapping[str, DataFrame],
        is_relevant: Column,
        step_fn: Callable[[Step], StepResult],
        dependency_window: DependencyWindow | None = None,
    ) -> DataFrame:
        """Apply `step_fn` to the on-time messages matching `is_relevant`. All `sources` must have compatible columns.

        Every message advances its own source's progress. Returns the results; amending them requires a `dependency_window`.
        """
        is_eligible = is_relevant & (classify_arrival() == "on_time")
        messages_df = reduce(
            DataFrame.union,
            (df.withColumn("source", F.lit(name)) for name, df in sources.items()),
        )
        self._release()
        self.each_batch(
            messages_df,
            partial(
                self._work_through,
                list(sources),
                is_eligible,
                step_fn,
                dependency_window,
            ),
        )
        return read_results(self.spark, self.folder, self._table, self._schema)

    def _work_through(
        self,
        source_names: Sequence[str],
        is_eligible: Column,
        step_fn: Callable,
        dependency_window: DependencyWindow | None,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        progress = self._steps.note()
        frontiers = (
            Frontiers(**progress["frontiers"])
            if progress
            else Frontiers.at_start(source_names)
        )
        processed_until = (
            progress["arrived_until"]
            if progress and progress["batch"] == batch_id
            else MIN_FRONTIER
        )
        batch_df = batch_df.filter(micros("enqueued_time") > processed_until)
        should_amend = dependency_window is not None and self.options.amend_disorder
        is_late = is_eligible & (
            micros(dependency_window.deadline if should_amend else "event_time")
            < frontiers.settled
        )
        max_arrival_exprs = (
            F.max(F.when(F.col("source") == name, micros("enqueued_time"))).alias(name)
            for name in source_names
        )
        minute_stats = self._minutes(
            batch_df, F.count_if(is_late).alias("too_late"), *max_arrival_exprs
        )
        late_count = sum(row.too_late for row in minute_stats)
        if late_count and should_amend:
            current_progress = progress | {
                "batch": batch_id,
                "arrived_until": processed_until,
            }
            self._amend(
                batch_df.filter(is_late),
                dependency_window,
                is_eligible,
                step_fn,
                current_progress,
            )
        elif late_count:
            self._set_aside(
                batch_df.filter(is_late),
                batch_id,
                late_count,
                can_amend=dependency_window is not None,
            )

        latest_arrivals = {
            name: row[name]
            for row in minute_stats
            for name in source_names
            if row[name] is not None
        }
        step_ends = self._step_ends(minute_stats)
        with closing(
            self._cut(
                batch_df.filter(is_eligible & ~is_late), step_ends, rebalance=True
            )
        ) as step_dfs:
            for step_end, step_df in zip(step_ends, step_dfs):
                source_progress = {
                    name: min(timestamp, step_end)
                    for name, timestamp in latest_arrivals.items()
                }
                prev_frontiers, frontiers = frontiers, frontiers.advanced(
                    source_progress, self.options
                )
                with ExitStack() as cache_stack:
                    result = step_fn(
                        _create_step(
                            step_df,
                            prev_frontiers.settled,
                            frontiers.settled,
                            cache_stack,
                            self._carried_folder(),
                        )
                    )
                    self._commit(
                        result,
                        {
                            "batch": batch_id,
                            "arrived_until": step_end,
                            "frontiers": asdict(frontiers),
                        },
                    )

    def _carried_folder(self) -> str | None:
        return (
            None
            if self._steps.latest() is None
            else f"{self._steps.current_folder()}/carried"
        )

    def _amend(
        self,
        late_df: DataFrame,
        dependency_window: DependencyWindow,
        is_eligible: Column,
        step_fn: Callable,
        progress: dict,
    ) -> None:
        """Recompute the keys affected by `late_df` up to the current frontiers, without advancing them.

        This step is idempotent, so it is safe to replay without a progress marker of its own.
        """
        spark = late_df.sparkSession
        frontiers = Frontiers(**progress["frontiers"])
        finalized_df = read_finalized(spark, self.folder, self._table, self._schema)
        open_df = self._open.read()
        scope = ReprocessingScope(
            dependency_window, late_df, finalized_df.union(open_df)
        )
        messages_df = scope.messages(
            self.tables, is_eligible, max(frontiers.arrived.values())
        )
        with ExitStack() as cache_stack:
            recomputed = self._parts(
                step_fn(
                    _create_step(
                        messages_df, MIN_FRONTIER, frontiers.settled, cache_stack, None
                    )
                )
            )
            stale_df = cache_stack.enter_context(cached(scope.outdated(finalized_df)))
            state_df = spark.read.schema(recomputed["carried"].schema).parquet(
                self._carried_folder()
            )
            outputs = {
                "settled": find_changed_rows(recomputed["settled"], stale_df),
                "retracted": find_changed_rows(stale_df, recomputed["settled"]),
                "open": recomputed["open"].union(scope.of_other_keys(open_df)),
                "carried": recomputed["carried"].union(scope.of_other_keys(state_df)),
            }
            self._save(outputs, progress)

    def _set_aside(
        self, late_df: DataFrame, batch_id: int, late_count: int, can_amend: bool
    ) -> None:
        if not self.options.set_aside_disorder:
            raise OutOfOrderError(
                f"{late_count} new messages belong to a time for which {self._table} is settled. Start afresh with a "
                "longer max_disorder or idle_after, or resume with set_aside_disorder to go on without them."
                + (
                    " Resume with amend_disorder to correct the results."
                    if can_amend
                    else ""
                )
            )
        AppendTable(self.spark, self.path(f"set_aside_{self._table}")).append(
            batch_id, late_df
        )

    def _commit(self, result: StepResult, progress: dict) -> None:
        self._save(self._parts(result), progress)

    def _parts(self, result: StepResult) -> dict[str, DataFrame]:
        is_final = result.settled.eqNullSafe(True)
        outputs = {
            "settled": result.results.filter(is_final),
            "open": result.results.filter(~is_final),
        }
        return {name: df.select(self._schema.names) for name, df in outputs.items()} | {
            "carried": result.carried
        }

    def _save(self, outputs: Mapping[str, DataFrame], progress: dict) -> None:
        """Commit a step's state and results atomically with a single rename, so a crash cannot leave a partial step."""
        spark = outputs["settled"].sparkSession

        def write_outputs(step_dir: str) -> None:
            run_concurrently(
                spark,
                lambda name: outputs[name].write.parquet(f"{step_dir}/{name}"),
                outputs,
            )

        self._steps.replace_with(write_outputs, note=progress)
        self._release()

    def _release(self) -> None:
        """Publish the latest step's results by moving them into their output tables, if not already moved."""
        if (step_id := self._steps.latest()) is None:
            return
        if self._files.exists(staged_dir := f"{self._steps.folder(step_id)}/open"):
            self._open.adopt(staged_dir)
        tables = {"settled": self._settled, "retracted": self._retracted}
        for name, table in tables.items():
            if self._files.exists(
                staged_dir := f"{self._steps.folder(step_id)}/{name}"
            ):
                self._files.rename(staged_dir, table.folder(step_id))
        for table in tables.values():
            table.compact_if_due(step_id)


def _create_step(
    messages_df: DataFrame,
    prev_frontier: int,
    frontier: int,
    cache_stack: ExitStack,
    state_dir: str | None,
) -> Step:
    frontier_cols = (
        F.timestamp_micros(F.lit(timestamp)) for timestamp in (prev_frontier, frontier)
    )
    return Step(
        messages_df,
        *frontier_cols,
        lambda df: cache_stack.enter_context(cached(df)),
        state_dir,
    )
