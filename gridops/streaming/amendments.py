"""Correction of finalized results when messages arrive behind the watermark.

This happens when a source that was marked idle resumes, or when a file arrives late. Only the affected keys are
recomputed from the source tables, each starting at the earliest result that the late messages can affect. Stale
results are retracted and new ones are added, so an unchanged result is never written twice.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.timestamps import micros, shift_time
from gridops.operators.skew import join_dimension
from gridops.session import checkpoint
from gridops.sources.tables import Tables
from gridops.streaming.lateness import CLOCK_SKEW_TOLERANCE
from gridops.timeframe import MICROSECOND, TimeRange


@dataclass(frozen=True)
class DependencyWindow:
    """The messages a result depends on: those with its `key`, from its `first` timestamp to `slack` after its `last`.

    If `last` is null, the result also depends on all later messages.

    `sources` takes a table reader function and returns the job's input messages by table name. A message is late
    once the watermark has passed its `deadline`. Reprocessing from any result's `first` timestamp must reproduce
    that result and all later ones. Duplicate messages must be counted only once, unless all messages for a key
    share the same deadline.
    """

    key: str
    first: str
    last: str
    sources: Callable[[Callable[[str], DataFrame]], Mapping[str, DataFrame]]
    slack: timedelta = timedelta(0)
    deadline: Column | str = "event_time"


class ReprocessingScope:
    """The restart time from which each key in `late_df` must be reprocessed, given the existing `results_df`.

    Every scan is also filtered on the earliest restart time overall, so Parquet predicate pushdown skips older data.
    """

    def __init__(
        self,
        dependency_window: DependencyWindow,
        late_df: DataFrame,
        results_df: DataFrame,
    ) -> None:
        self._reach = dependency_window
        key = dependency_window.key
        earliest_late_df = checkpoint(
            late_df.groupBy(key).agg(F.min("event_time").alias("restart"))
        )

        def extends_to(timestamp: Column) -> Column:
            return F.isnull(dependency_window.last) | (
                F.col(dependency_window.last)
                >= shift_time(timestamp, -dependency_window.slack)
            )

        recent_df = results_df.filter(
            extends_to(F.lit(_earliest_restart_time(earliest_late_df)))
        )
        affected_df = self._joined(recent_df, earliest_late_df, "inner").filter(
            extends_to(F.col("restart"))
        )
        restart_candidates_df = earliest_late_df.union(
            affected_df.select(key, dependency_window.first)
        )
        self._restarts = checkpoint(
            restart_candidates_df.groupBy(key).agg(F.min("restart").alias("restart"))
        )
        self._start = _earliest_restart_time(self._restarts)

    def messages(
        self, tables: Tables, condition: Column, arrival_cutoff_micros: int
    ) -> DataFrame:
        """Read messages matching `condition` from each key's restart time to the arrival cutoff, pruning other dates."""
        end = _micros_to_datetime(arrival_cutoff_micros)
        sources = self._reach.sources(
            lambda name: tables.during(
                name, TimeRange(self._start, end + CLOCK_SKEW_TOLERANCE)
            )
        )
        arrived_df = reduce(DataFrame.union, sources.values()).filter(
            condition & (F.col("enqueued_time") <= end)
        )
        return self._from_restart(arrived_df, "event_time")

    def outdated(self, results_df: DataFrame) -> DataFrame:
        """Return the results that are superseded by reprocessing `messages`."""
        return self._from_restart(results_df, self._reach.first)

    def of_other_keys(self, df: DataFrame) -> DataFrame:
        return (
            self._joined(df, self._restarts, "left")
            .filter(F.isnull("restart"))
            .select(df.columns)
        )

    def _from_restart(self, df: DataFrame, time_column: str) -> DataFrame:
        recent_df = df.filter(F.col(time_column) >= self._start)
        return (
            self._joined(recent_df, self._restarts, "inner")
            .filter(F.col(time_column) >= F.col("restart"))
            .select(df.columns)
        )

    def _joined(self, df: DataFrame, restarts_df: DataFrame, how: str) -> DataFrame:
        salt_column = next(name for name in df.columns if name != self._reach.key)
        return join_dimension(df, restarts_df, self._reach.key, salt_column, how)


def find_changed_rows(results_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows of `results_df` not in `other_df`. Double columns are ignored, as their sums depend on order."""
    comparison_key = F.struct(
        *(name for name, dtype in results_df.dtypes if dtype != "double")
    ).alias("exact")
    return (
        results_df.select("*", comparison_key)
        .join(other_df.select(comparison_key), "exact", "left_anti")
        .drop("exact")
    )


def _earliest_restart_time(restarts_df: DataFrame) -> datetime:
    return _micros_to_datetime(restarts_df.agg(F.min(micros("restart"))).first()[0])


def _micros_to_datetime(microseconds: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + microseconds * MICROSECOND
