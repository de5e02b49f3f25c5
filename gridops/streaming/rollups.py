"""Minute, hour and day rollups of every tag, so that a one-year report reads only a few hundred rows per meter.

Each batch appends its own partial aggregates, which are merged per bin on read. A late reading therefore updates
its minute, hour and day without a lookup or rewrite, and the cost of a batch depends only on its own size.
Batches are periodically compacted into date partitions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, as_list, make_struct
from gridops.functions.timestamps import bin_index
from gridops.operators.rollups import (
    to_summaries,
    split_range_by_level,
    dealt,
    figure,
    merged,
    summary_schema,
)
from gridops.operators.series import Axis, points_by_metric
from gridops.plans.series.reports import series_with_anomalies
from gridops.plans.series.tags import TagSelection
from gridops.session import run_concurrently
from gridops.sources.bus import bus_readings
from gridops.sources.days import DatePartitionedTable, compaction_is_due
from gridops.sources.schemas import DOUBLE, METRICS, STRING, TIMESTAMP, struct
from gridops.sources.tables import Tables, to_date_range
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.timeframe import (
    AUTO_STEP,
    CUSTOM_PERIOD,
    DAY,
    DEFAULT_LIVE_NOW,
    DEFAULT_NOW,
    HOUR,
    MINUTE,
    SECOND,
    SeriesWindow,
    TimeRange,
    in_any_range,
)

ROLLUP_TABLES = {MINUTE: "minute_rollups", HOUR: "hour_rollups", DAY: "day_rollups"}

_HOUR_AND_METER_KEYS = ("unix_seconds(event_time) DIV 3600", "meter_id")
_VALUES_SCHEMA = struct(
    meter_id=STRING, event_time=TIMESTAMP, **dict.fromkeys(METRICS, DOUBLE)
)
_AGGREGATE_COLUMNS = {
    "value_count": "count",
    **{f"{name}_value": name for name in ("sum", "avg", "min", "max")},
}


class Rollups:
    """Rollup tables in `folder` for the stored and bus readings of `data_dir`. Safe to read during writes."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        schema = summary_schema("meter_id", METRICS)
        self._stored = Tables(spark, data_dir)
        self._messages = DatePartitionedTable(
            spark, f"{folder}/rolled_up_messages", _VALUES_SCHEMA
        )
        self._levels = {
            level: DatePartitionedTable(
                spark, f"{folder}/{name}", schema, sort_by=_HOUR_AND_METER_KEYS
            )
            for level, name in ROLLUP_TABLES.items()
        }

    @classmethod
    def kept_current(
        cls, spark: SparkSession, data_dir: str, options: StreamOptions
    ) -> "Rollups":
        """Ingest the available new stored readings and bus messages. With a trigger interval, run until stopped."""
        job = StreamJob(spark, data_dir, "rollups", options)
        sources = {False: job.source("meter_readings"), True: bus_readings(job.bus())}
        streams = (
            df.select(*_VALUES_SCHEMA.names, F.lit(is_bus).alias("is_message"))
            for is_bus, df in sources.items()
        )
        rollups = cls(spark, data_dir, job.folder)
        job.each_batch(
            reduce(DataFrame.union, streams),
            partial(rollups._append, options.batches_per_merge),
        )
        return rollups

    def bins(self, selection: TagSelection, axis: Axis) -> DataFrame:
        """Return one summary per selected meter and non-empty bin, equivalent to aggregating the raw readings in range.

        Each table is scanned once, covering both ends of the range.
        """

        def read_summaries(
            level: timedelta | None, ranges: Sequence[TimeRange]
        ) -> DataFrame:
            if level is not None:
                return _read_time_ranges(self._levels[level], ranges).selectExpr(
                    summary_schema("meter_id", selection.metrics).names
                )
            stored = self._stored.during("meter_readings", *ranges).selectExpr(
                _VALUES_SCHEMA.names
            )
            messages = _read_time_ranges(self._messages, ranges).selectExpr(
                _VALUES_SCHEMA.names
            )
            return to_summaries(stored.union(messages), "meter_id", selection.metrics)

        ranges_by_level = split_range_by_level(
            axis.time_range, axis.step, list(self._levels)
        ) or {None: [axis.time_range]}
        summaries = reduce(
            DataFrame.union,
            (
                read_summaries(level, ranges)
                for level, ranges in ranges_by_level.items()
            ),
        )
        return merged(
            summaries.filter(selection.has_meter()),
            "meter_id",
            selection.metrics,
            axis.step,
        )

    def tag_bins(self, selection: TagSelection, window: SeriesWindow) -> DataFrame:
        """Return the count, sum, average, minimum and maximum per selected `tag` and `bin_start`, omitting empty bins."""
        metric_structs = (
            make_struct(
                metric=F.lit(metric),
                **{
                    column: figure(agg, metric)
                    for column, agg in _AGGREGATE_COLUMNS.items()
                },
            )
            for metric in selection.metrics
        )
        bins = self.bins(selection, Axis(window.time_range, window.step))
        unpivoted = bins.select(
            "meter_id",
            F.col("event_time").alias("bin_start"),
            F.inline(F.array(*metric_structs)),
        )
        step = F.lit(window.step // SECOND).cast("long").alias("step_seconds")
        return selection.tagged(unpivoted.filter(F.isnotnull("value_count"))).select(
            "tag", "bin_start", step, *_AGGREGATE_COLUMNS
        )

    def compact(self) -> None:
        """Compact each table's batches into the affected date partitions, leaving one summary per meter and bin."""
        merge_fns = {
            table: partial(_merged, step=level) for level, table in self._levels.items()
        } | {self._messages: None}
        run_concurrently(
            self._stored.spark, lambda table: table.compact(merge_fns[table]), merge_fns
        )

    def _append(
        self, batches_per_merge: int | None, batch: DataFrame, batch_id: int
    ) -> None:
        with dealt(batch, "meter_id", max(self._levels)) as readings:
            self._messages.append(batch_id, readings.rows.filter("is_message"))
            for level, table in self._levels.items():
                table.append(batch_id, readings.summaries(METRICS, level))
        if compaction_is_due(batch_id, batches_per_merge):
            self.compact()


def _merged(summaries: DataFrame, step: timedelta) -> DataFrame:
    return merged(summaries, "meter_id", METRICS, step)


def _read_time_ranges(
    table: DatePartitionedTable, ranges: Sequence[TimeRange]
) -> DataFrame:
    return table.read_days(
        [to_date_range(time_range.start, time_range.end) for time_range in ranges]
    ).filter(in_any_range(ranges))


def long_range_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = METRICS,
    periods: Selection = ("2days", "30days", "365days"),
    preferred_step: str = AUTO_STEP,
    max_bins: int = 500,
    now: datetime = DEFAULT_NOW + 330 * SECOND,
    start: datetime | None = None,
    end: datetime | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update `minute_rollups`, `hour_rollups` and `day_rollups`, then query them for long periods.

    Each period resolves to a range and a step as in the series reports; `start` and `end` override `periods` with
    a custom range. Raw readings are scanned only for partial minutes at the range boundaries, or for sub-minute steps.
    Late and duplicate readings are included. Returns each tag's non-empty bins per `look_back`.
    """
    periods, selection = as_list(
        CUSTOM_PERIOD if start or end else periods
    ), TagSelection(tags, metrics)
    windows = [
        SeriesWindow(period, preferred_step, max_bins, now, start, end)
        for period in periods
    ]
    rollups = Rollups.kept_current(spark, data_dir, stream)
    results = (
        rollups.tag_bins(selection, w).select(F.lit(w.period).alias("look_back"), "*")
        for w in windows
    )
    return reduce(DataFrame.union, results)


def long_range_series_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = ("active_power_kw", "voltage_volts"),
    window: SeriesWindow = SeriesWindow("30days", now=DEFAULT_LIVE_NOW),
    aggregation: str = "avg",
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update the rollups with stored and bus readings, then build the meter series report from them.

    Supports every `aggregation` of that report except count_distinct.
    """
    selection = TagSelection(tags, metrics)
    axis = Axis(window.time_range, window.step)
    value_cols = [
        figure(aggregation, metric).cast("double").alias(metric)
        for metric in selection.metrics
    ]
    summaries = Rollups.kept_current(spark, data_dir, stream).bins(selection, axis)
    bins = summaries.select(
        "meter_id", bin_index("event_time", axis.step).alias("bin"), *value_cols
    )
    return series_with_anomalies(
        selection.tagged(points_by_metric(bins, "meter_id", selection.metrics, axis)),
        axis.step,
    )
