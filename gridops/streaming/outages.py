"""Streaming joins of outage gasps to outage records and weather, and sessionization of outage signals.

In both stream-stream joins either side may arrive arbitrarily late, so state is unbounded by default.
Setting `max_lateness` adds a watermark that bounds the state and drops rows later than that. The joins are
salted because one outage or location can account for most gasps, and a stateful join cannot split a skewed
partition afterwards. By default `salts` scales with the cluster size. Rows buffered in state use the salt
count of the first run, so a resumed job keeps that count.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.timestamps import bin_index, seconds_between, shift_time
from gridops.operators.containment import events_in_zones
from gridops.operators.skew import salted_join, pre_deduplicate
from gridops.plans.outages.signals import outage_gasps
from gridops.plans.weather.exposure import (
    FRAME_LIFETIME,
    zones_with_validity,
    gasps_with_location,
)
from gridops.sources.schemas import LONG, OUTAGE_GASP, STRING, TIMESTAMP, struct
from gridops.streaming.amendments import DependencyWindow
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.ordered import OrderedJob, StepResult, Step
from gridops.timeframe import MINUTE, SECOND, format_interval

_EPISODES_SCHEMA = struct(
    meter_id=STRING,
    episode_start=TIMESTAMP,
    episode_end=TIMESTAMP,
    signal_count=LONG,
    gasp_count=LONG,
)


def _read_outage_gasps(job: StreamJob) -> DataFrame:
    return pre_deduplicate(outage_gasps(job.source("meter_alerts")), "alert_id")


def _resolve_salt_count(job: StreamJob, requested_salts: int | None) -> int:
    """Return the pinned salt count. Each salt replicates the other join side, so the default scales with sqrt(cores)."""
    return job.pinned(
        "salts",
        requested_salts or 2 * math.isqrt(job.spark.sparkContext.defaultParallelism),
    )


def _expiring(
    stream: DataFrame, time_col: str, max_lateness: timedelta | None
) -> DataFrame:
    return (
        stream
        if max_lateness is None
        else stream.withWatermark(time_col, format_interval(max_lateness))
    )


def _time_range_condition(start_col: str, max_delay: timedelta) -> str:
    """Build a time range join condition in a form Spark can use to evict buffered rows from state."""
    return f"event_time >= {start_col} AND event_time <= {start_col} + INTERVAL {format_interval(max_delay)}"


def outage_gasp_stream_join(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay: timedelta = 30 * SECOND,
    max_lateness: timedelta | None = None,
    salts: int | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join gasps to their outages and append those sent within `max_delay` of the outage start to `matched_gasps`."""
    job = StreamJob(spark, data_dir, "gasp-matches", stream)
    gasps_df = _expiring(_read_outage_gasps(job), "event_time", max_lateness).distinct()
    outages_df = _expiring(job.source("outage_events"), "start_time", max_lateness)
    delay_seconds = seconds_between("start_time", "event_time").alias("delay_seconds")
    matches_df = (
        salted_join(
            gasps_df,
            outages_df,
            ["outage_id"],
            "alert_id",
            _resolve_salt_count(job, salts),
        )
        .filter(_time_range_condition("start_time", max_delay))
        .select(
            "alert_id",
            "outage_id",
            "meter_id",
            "outage_type",
            "start_time",
            delay_seconds,
        )
    )
    return job.append_to("matched_gasps", matches_df)


def outage_weather_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Selection = ("heavy", "extra_heavy"),
    lifetime: timedelta = FRAME_LIFETIME,
    max_lateness: timedelta | None = None,
    salts: int | None = None,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Join each gasp to the heavy rain zones covering its meter in the preceding `lifetime`; append to `gasps_in_rain`."""
    job = StreamJob(spark, data_dir, "gasps-in-rain", stream)
    located_gasps_df = gasps_with_location(_read_outage_gasps(job), job.tables)
    gasps_df = _expiring(located_gasps_df, "event_time", max_lateness).distinct()
    frames_df = pre_deduplicate(job.source("weather_frames"), "frame_id")
    selected_zones_df = zones_with_validity(frames_df, lifetime).filter(
        is_selected("intensity_level", levels)
    )
    zones_df = _expiring(selected_zones_df, "frame_time", max_lateness).dropDuplicates(
        ["frame_id", "zone_index", "frame_time"]
    )
    candidates_df = events_in_zones(
        gasps_df, "alert_id", zones_df, lifetime, _resolve_salt_count(job, salts)
    )
    matches_df = candidates_df.filter(_time_range_condition("frame_time", lifetime))
    lag_seconds = seconds_between("frame_time", "event_time").alias("lag_seconds")
    return job.append_to(
        "gasps_in_rain",
        matches_df.select(
            "alert_id",
            "frame_id",
            "zone_index",
            "meter_id",
            "intensity_level",
            lag_seconds,
        ),
    )


def outage_episodes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = 2 * MINUTE,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sessionize each meter's outage signals into episodes, which end after inactivity longer than `gap`.

    Only on-time signals are included. An episode stays in `open_outage_episodes` until no delayed signal can extend
    it, which requires a later message of any type in both source tables, and is then appended to `outage_episodes`.
    Returns both open and finalized episodes, so the result does not depend on how far either source lags.
    If alerts are infrequent, set `idle_after` and enable `amend_disorder`, so that signals from a source
    wrongly treated as idle can still extend and merge finalized episodes.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    job = OrderedJob(spark, data_dir, "outage_episodes", _EPISODES_SCHEMA, stream)
    dependency_window = DependencyWindow(
        "meter_id", "episode_start", "episode_end", _select_candidate_signals, slack=gap
    )
    return job.run(
        _select_candidate_signals(job.source),
        F.col("is_signal"),
        lambda step: _advance_episodes(step, gap),
        dependency_window,
    )


def _select_candidate_signals(
    table: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    common_cols = ["meter_id", "event_time", "enqueued_time"]
    readings_df = table("meter_readings").selectExpr(
        *common_cols, "power_outage AS is_signal", "0L AS gasps", "reading_id"
    )
    alerts_df = table("meter_alerts").selectExpr(
        *common_cols, f"message_type = '{OUTAGE_GASP}'", "1L", "alert_id"
    )
    return {
        "meter_readings": readings_df.withColumnRenamed("reading_id", "signal_id"),
        "meter_alerts": alerts_df,
    }


def _advance_episodes(step: Step, gap: timedelta) -> StepResult:
    """Update episodes with one step's signals.

    Signals are pre-aggregated into `gap`-wide time bins, so window partitions stay small even for high-volume meters.
    An open episode's state is one aggregated row for its signals before the frontier, plus its later signals unchanged.
    """
    episode_aggs = [
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("signal_count").alias("signal_count"),
        F.sum("gasp_count").alias("gasp_count"),
    ]
    new_signals_df = step.arrived.selectExpr(
        "meter_id", "event_time", "event_time", "1L", "gasps", "signal_id"
    )
    signals_df = step.keep(
        step.with_carried(
            new_signals_df.toDF(*_EPISODES_SCHEMA.names, "signal_id")
        ).distinct()
    )
    is_before_frontier = F.col("episode_end") < step.frontier
    meter_window = Window.partitionBy("meter_id").orderBy("episode_start")
    last_signal_time = F.max("episode_end").over(
        Window.partitionBy("meter_id", "episode")
    )
    binned_df = step.keep(
        signals_df.groupBy(
            "meter_id",
            bin_index("episode_start", gap).alias("stretch"),
            is_before_frontier.alias("is_past"),
        )
        .agg(*episode_aggs)
        .withColumn(
            "begins",
            F.col("episode_start")
            > shift_time(F.lag("episode_end").over(meter_window), gap),
        )
        .withColumn("episode", F.count_if("begins").over(meter_window))
        .withColumn("is_over", shift_time(last_signal_time, gap) < step.frontier)
    )
    partial_episodes_df = (
        binned_df.filter("is_past AND NOT is_over")
        .groupBy("meter_id", "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )
    return StepResult(
        binned_df.groupBy("meter_id", "episode", "is_over").agg(*episode_aggs),
        settled=F.col("is_over"),
        carried=signals_df.filter(~is_before_frontier).unionByName(
            partial_episodes_df, allowMissingColumns=True
        ),
    )
