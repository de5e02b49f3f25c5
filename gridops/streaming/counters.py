"""Collect row counts during writes and report them while a stream runs.

Counts are observed in the write tasks, so they need no second pass, and Spark includes only successful task
attempts. They are committed by the same rename as the rows, so they always match the table contents despite
failures, retries and replays.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from gridops.functions.timestamps import micros
from gridops.sources.sinks import AppendTable
from gridops.timeframe import MICROSECOND

_REPORT_FLUSH_TIMEOUT_SECONDS = 30


def write_with_counts(
    df: DataFrame, write: Callable[[DataFrame], None], conditions: Mapping[str, Column]
) -> dict[str, int]:
    """Write `df` using `write` and return the number of rows matching each of the `conditions`."""
    observation = Observation()
    write(
        df.observe(
            observation,
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return dict.fromkeys(conditions, 0) | observation.get


class CountedTable(AppendTable):
    """An append-only table that stores row counts and running totals in each batch's metadata."""

    def append_counted(
        self,
        batch_id: int,
        df: DataFrame,
        write: Callable[[DataFrame, str], None],
        conditions: Mapping[str, Column],
    ) -> None:
        metadata = {}
        previous_totals = self.totals(batch_id - 1) if batch_id else {}

        def write_and_count(folder: str) -> None:
            counts = write_with_counts(
                df, lambda observed_df: write(observed_df, folder), conditions
            )
            metadata.update(
                counts=counts,
                totals={
                    name: previous_totals.get(name, 0) + count
                    for name, count in counts.items()
                },
            )

        self.append_with(batch_id, write_and_count, metadata)

    def totals(self, batch_id: int | None = None) -> dict[str, int]:
        """Return the running totals through `batch_id`, or for the whole table, without scanning any data."""
        return (self.note(batch_id) or {}).get("totals", {})


@dataclass(frozen=True)
class BatchReport:
    """Row counts and running totals for one batch. `newest_arrival` is None for a replayed batch."""

    batch_id: int
    seconds: float
    newest_arrival: datetime | None
    counts: Mapping[str, int]
    totals: Mapping[str, int]


class _BatchReporter(StreamingQueryListener):
    def __init__(
        self, table: CountedTable, report: Callable[[BatchReport], None]
    ) -> None:
        self._table = table
        self._report = report
        self._run = None
        self.name = f"counted_{uuid.uuid4().hex}"
        self.finished = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self._run and "addBatch" in progress.durationMs:
            (max_enqueued_micros,) = progress.observedMetrics.get(self.name, (None,))
            newest_arrival = (
                max_enqueued_micros
                and datetime.fromtimestamp(0, UTC) + max_enqueued_micros * MICROSECOND
            )
            metadata = self._table.note(progress.batchId)
            self._report(
                BatchReport(
                    progress.batchId,
                    progress.batchDuration / 1000,
                    newest_arrival,
                    **metadata,
                )
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.finished.set()

    def flush(self) -> None:
        if self._run:
            self.finished.wait(_REPORT_FLUSH_TIMEOUT_SECONDS)


@contextmanager
def reported(
    spark: SparkSession,
    stream: DataFrame,
    table: CountedTable,
    report: Callable[[BatchReport], None],
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the observed `stream` and the query name to use so `report` is called for each batch committed to `table`.

    Reports come from a listener, so a slow or failing `report` neither delays nor stops the stream. A report may be
    repeated after a restart, but its totals come from the table and never double-count a batch.
    """
    reporter = _BatchReporter(table, report)
    spark.streams.addListener(reporter)
    try:
        yield stream.observe(
            reporter.name, F.max(micros("enqueued_time"))
        ), reporter.name
    finally:
        reporter.flush()
        spark.streams.removeListener(reporter)
