"""Attribute each reading to the assets that served its meter at event time, handling late-arriving asset changes.

Readings are aggregated per meter and *segment*: an hour, split wherever the meter's supply path changes. Segments
hold no asset keys and are joined to the meter's validity periods only at read time. A change that arrives months
late therefore reattributes whole segments at no cost, and only the hour it splits is recomputed from the readings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.common import sort_prefix_hash
from gridops.functions.timestamps import bin_start, micros
from gridops.operators.skew import join_dimension
from gridops.operators.validity import VALIDITY_COLUMNS, join_as_of_event_time, valid_at
from gridops.sources.days import DATE_PARTITION, DatePartitionedTable, compaction_is_due
from gridops.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    METER_READINGS,
    STRING,
    TIMESTAMP,
    struct,
)
from gridops.sources.sinks import SnapshotTable
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamOptions
from gridops.streaming.register import (
    AssetRegistry,
    meter_paths_table,
    with_arrival_time,
)
from gridops.streaming.steps import SteppedJob
from gridops.timeframe import HOUR, MICROSECOND

_SEGMENT_BOUNDARIES_SCHEMA = struct(
    meter_id=STRING, event_time=TIMESTAMP, known_since=LONG
)
# A row with `restates` set supersedes all rows for the same meter and hour with an earlier `revision`.
_SEGMENTS_SCHEMA = struct(
    meter_id=STRING,
    event_time=TIMESTAMP,
    reading_count=LONG,
    energy_net_kwh=DOUBLE,
    revision=LONG,
    restates=BOOLEAN,
)


class AttributionStore:
    """Stores readings, asset history and the attribution of readings to assets, for use by downstream jobs."""

    def __init__(
        self, job: SteppedJob, load_initial_table: Callable[[str], DataFrame]
    ) -> None:
        self._job = job
        self._readings = Tables(job.spark, job.folder).day_table("meter_readings")
        self._stretches = DatePartitionedTable(
            job.spark,
            job.path("credited_stretches"),
            _SEGMENTS_SCHEMA,
            sort_by=["meter_id"],
        )
        self._cuts = SnapshotTable(
            job.spark, job.path("asset_history/cuts"), _SEGMENT_BOUNDARIES_SCHEMA
        )
        if Tables(job.spark, job.folder).exists(
            "meter_readings"
        ) and not self._stretches.has(0):
            raise ValueError(
                f"{job.folder} holds another job's readings; apply_asset_changes keeps its assets current"
            )
        self._stretches.create()
        self._readings.create()
        self._register = AssetRegistry(job.spark, job.folder, load_initial_table)

    def take_in(self, readings: DataFrame, changes: DataFrame) -> None:
        """Ingest both streams in arrival order: the available data or, if an interval is set, until stopped."""
        nested_changes = with_arrival_time(changes).select(
            "enqueued_time", F.struct("*").alias("change")
        )
        self._job.each_step(
            readings.unionByName(nested_changes, allowMissingColumns=True),
            self._take_step,
        )

    def credits(self) -> DataFrame:
        """Return the reading count and net energy for each validity period of each meter."""
        paths = self._register.meter_paths()
        segments = _get_current_segments(self._stretches.read()).withColumnRenamed(
            "meter_id", "reader"
        )
        return (
            paths.join(
                segments,
                (F.col("meter_id") == F.col("reader")) & valid_at(F.col("event_time")),
                "left",
            )
            .groupBy(paths.columns)
            .agg(
                F.zeroifnull(F.sum("reading_count")).alias("reading_count"),
                _sum_net_energy(),
            )
        )

    def _take_step(self, messages: DataFrame, step: int, arrived_until: int) -> None:
        batch_id = step + 1
        if self._stretches.has(batch_id):
            return
        self._readings.append(
            batch_id, messages.filter(F.isnull("change")).select(METER_READINGS.names)
        )
        self._register.apply(
            messages.filter(F.isnotnull("change")).select("change.*"),
            step,
            arrived_until,
        )
        if assets_changed := self._register.changed_in(step):
            self._cuts.replace(self._dated_cuts(step), batch_id)
        segments = self._summed(
            self._readings.read_batches(batch_id), 2 * step, restates=False
        )
        if (
            assets_changed
            and step
            and (affected_readings := self._in_newly_cut_hours(step)) is not None
        ):
            segments = segments.union(
                self._summed(affected_readings, 2 * step + 1, restates=True)
            )
        self._stretches.append(batch_id, segments)
        if compaction_is_due(step, self._job.options.batches_per_merge):
            self._stretches.compact(_get_current_segments)

    def _dated_cuts(self, step: int) -> DataFrame:
        """Return each timestamp at which a meter's path changes, with the step in which it was first seen."""
        boundaries = self._register.meter_paths().select(
            "meter_id", F.explode(F.array(*VALIDITY_COLUMNS)).alias("event_time")
        )
        return (
            boundaries.dropna()
            .distinct()
            .join(self._cuts.read(), boundaries.columns, "left")
            .fillna({"known_since": step})
        )

    def _in_newly_cut_hours(self, step: int) -> DataFrame | None:
        """Return all stored readings for the meter-hours split by this step's changes, or None if none were split."""
        new_boundaries = self._readings.with_day(
            self._cuts.read().filter(F.col("known_since") == step)
        )
        hour_micros = micros(bin_start("event_time", HOUR))
        days, first_hour, last_hour = new_boundaries.agg(
            F.collect_set(DATE_PARTITION), F.min(hour_micros), F.max(hour_micros)
        ).first()
        if not days:
            return None
        start, end = (
            F.timestamp_micros(F.lit(time))
            for time in (first_hour, last_hour + HOUR // MICROSECOND)
        )
        in_range = F.col(DATE_PARTITION).isin(days) & F.col("event_time").between(
            start, end
        )
        readings = (
            self._readings.read(min(days), max(days))
            .filter(in_range)
            .select("*", _meter_hour_key())
        )
        return join_dimension(
            readings,
            new_boundaries.select(_meter_hour_key()).distinct(),
            "meter_hour",
            "reading_id",
            "inner",
        )

    def _summed(self, readings: DataFrame, revision: int, restates: bool) -> DataFrame:
        boundaries = (
            self._cuts.read()
            .groupBy(_meter_hour_key())
            .agg(F.collect_list("event_time").alias("cuts"))
        )
        last_boundary = F.array_max(
            F.filter("cuts", lambda boundary: boundary <= F.col("event_time"))
        )
        return (
            join_dimension(
                readings.withColumn("meter_hour", _meter_hour_key()),
                boundaries,
                "meter_hour",
                "reading_id",
            )
            .groupBy(
                "meter_id",
                F.greatest("meter_hour.hour", last_boundary).alias("event_time"),
            )
            .agg(F.count("*").alias("reading_count"), _sum_net_energy())
            .withColumns(
                {"revision": F.lit(revision).cast(LONG), "restates": F.lit(restates)}
            )
        )


def _meter_hour_key() -> Column:
    return F.struct("meter_id", bin_start("event_time", HOUR).alias("hour")).alias(
        "meter_hour"
    )


def _sum_net_energy() -> Column:
    return F.sum("energy_net_kwh").alias("energy_net_kwh")


def _get_current_segments(stretches: DataFrame) -> DataFrame:
    """Aggregate to one row per segment, excluding rows superseded by a later restatement."""
    meter_hour_window = Window.partitionBy(
        sort_prefix_hash("meter_id"), "meter_id", bin_start("event_time", HOUR)
    )
    last_restatement = F.max(F.when(F.col("restates"), F.col("revision"))).over(
        meter_hour_window
    )
    return (
        stretches.withColumn(
            "stands", F.col("revision") >= F.zeroifnull(last_restatement)
        )
        .filter("stands")
        .groupBy("meter_id", "event_time")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            _sum_net_energy(),
            F.max("revision").alias("revision"),
        )
        .withColumn("restates", F.lit(False))
    )


def read_attributed_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each stored reading with its transformer, feeder and substation at event time, as currently known."""
    readings = Tables(spark, output_dir)["meter_readings"]
    return join_as_of_event_time(
        readings, meter_paths_table(spark, output_dir).read(), "meter_id"
    )


def asset_change_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Consume readings and `asset_changes`, attributing each reading to the assets that served its meter at event time.

    Downstream jobs can read the output folder. It contains all readings (even those outside any validity period), the
    current asset tables with their history, and `meter_context`. A late change corrects earlier attributions.
    Returns each meter's periods under one transformer, feeder and substation, with reading count and net energy.
    """
    job = SteppedJob(spark, data_dir, "asset-credits", stream)
    store = AttributionStore(job, job.tables.__getitem__)
    store.take_in(job.source("meter_readings"), job.source("asset_changes"))
    return store.credits()
