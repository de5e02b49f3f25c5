"""Streaming alerts on meter readings: sustained threshold breaches and unresponsive meters.

Both depend on the order of each meter's readings. See :mod:`gridops.streaming.ordered` for how ordering is
preserved and when a record is finalized. Readings outside the accepted arrival window are ignored.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.common import validate_selection, sort_prefix_hash
from gridops.functions.electrical import THD_ALERT_DURATION, THD_ALERT_THRESHOLD
from gridops.functions.timestamps import bin_start, minute_start, shift_time
from gridops.operators.episodes import sustained_alerts, threshold_episodes
from gridops.plans.meters.dashboard import UNRESPONSIVE_MINUTES
from gridops.plans.meters.power_quality import metric_samples
from gridops.sources.schemas import DOUBLE, METRICS, STRING, TIMESTAMP, struct
from gridops.streaming.amendments import DependencyWindow
from gridops.streaming.job import StreamOptions
from gridops.streaming.ordered import OrderedJob, StepResult, Step, read_results
from gridops.timeframe import DEFAULT_NOW, MINUTE, as_utc

_SILENCE_SCHEMA = struct(
    meter_id=STRING, last_seen=TIMESTAMP, raised_time=TIMESTAMP, resumed_time=TIMESTAMP
)


def thd_sustained_alert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "thd_current_percent",
    threshold: float = THD_ALERT_THRESHOLD,
    duration: timedelta = THD_ALERT_DURATION,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit one alert per episode in which a meter's `metric` stays above `threshold` for `duration`.

    Each alert contains the episode start and the triggering reading. It appears in `open_sustained_alerts`
    immediately and is appended to `sustained_alerts` once late data can no longer invalidate it. Returns both
    open and finalized alerts.
    """
    validate_selection(metric, METRICS, "metric")
    schema = struct(
        meter_id=STRING,
        episode_start=TIMESTAMP,
        alert_time=TIMESTAMP,
        **{metric: DOUBLE},
    )
    job = OrderedJob(spark, data_dir, "sustained_alerts", schema, stream)

    def process_step(step: Step) -> StepResult:
        samples_df = step.keep(step.with_carried(metric_samples(step.arrived, metric)))
        episodes_df = step.keep(threshold_episodes(samples_df, "meter_id", threshold))
        alerts_df = step.keep(
            sustained_alerts(
                samples_df.filter(F.col("value") > threshold),
                episodes_df,
                "meter_id",
                duration,
            )
        )
        return StepResult(
            alerts_df.filter(
                F.col("alert_time") >= step.settled_until
            ).withColumnRenamed("value", metric),
            settled=F.col("alert_time") < step.frontier,
            carried=samples_df.filter(F.col("event_time") >= step.frontier).union(
                _carryover_samples(episodes_df, alerts_df, step.frontier)
            ),
        )

    readings_df = job.source("meter_readings").select(
        "reading_id", "meter_id", "event_time", "enqueued_time", metric
    )
    return job.run({"meter_readings": readings_df}, F.isnotnull(metric), process_step)


def _carryover_samples(
    episodes_df: DataFrame, alerts_df: DataFrame, watermark: Column
) -> DataFrame:
    """Summarize the finalized part of each open episode as up to two samples: its start and its alert trigger."""
    return (
        episodes_df.filter(
            F.isnull("cleared_time") | (F.col("cleared_time") >= watermark)
        )
        .join(alerts_df, ["meter_id", "episode_start"], "left")
        .select(
            "meter_id",
            F.explode(F.array("episode_start", "alert_time")).alias("event_time"),
            F.col("peak").alias("value"),
            F.lit(0).alias("sequence"),
        )
        .filter(F.col("event_time") < watermark)
    )


def _silence_deadline(last_seen: Column) -> Column:
    """Return the earliest time at which a meter that last reported at `last_seen` is considered unresponsive."""
    return shift_time(bin_start(last_seen, MINUTE), (UNRESPONSIVE_MINUTES + 1) * MINUTE)


def _merge_activity(spans_df: DataFrame) -> DataFrame:
    """Sessionize each meter's activity spans (`first_seen` to `last_seen`). Each session ends in a silence."""
    meter_window = Window.partitionBy("meter_hash", "meter_id").orderBy("first_seen")
    previous_last_seen = F.max("last_seen").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        spans_df.groupBy("meter_id", minute_start("first_seen"))
        .agg(*span_bounds)
        .withColumn("meter_hash", sort_prefix_hash("meter_id"))
        .withColumn(
            "resumes", F.col("first_seen") > _silence_deadline(previous_last_seen)
        )
        .withColumn("span", F.count_if("resumes").over(meter_window))
        .groupBy("meter_hash", "meter_id", "span")
        .agg(*span_bounds)
        .withColumn("raised_time", _silence_deadline(F.col("last_seen")))
        .withColumn("resumed_time", F.lead("first_seen").over(meter_window))
        .drop("meter_hash", "span")
    )


def unresponsive_meter_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = DEFAULT_NOW,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Record a silence whenever a meter with a one-minute interval stops reporting for more than two minutes.

    Each meter's latest reading always has a record in `open_silences` whose `raised_time` is the timeout
    deadline. A reading that arrives in time extends the deadline. Otherwise the silence becomes active as soon
    as the deadline is reached, without requiring another message. When the meter reports again, `resumed_time`
    is set and the record is appended to `silences`.

    The output tables reflect all readings. Only the returned DataFrame is evaluated as of `now`, or as of the
    current time if `now` is None.
    """
    job = OrderedJob(spark, data_dir, "silences", _SILENCE_SCHEMA, stream)

    def process_step(step: Step) -> StepResult:
        new_spans_df = step.arrived.selectExpr(
            "meter_id", "event_time AS first_seen", "event_time AS last_seen"
        )
        sessions_df = step.keep(_merge_activity(step.with_carried(new_spans_df)))
        is_final = (F.col("resumed_time") <= step.frontier).eqNullSafe(True)
        return StepResult(
            sessions_df,
            is_final,
            carried=sessions_df.filter(~is_final).select(new_spans_df.columns),
        )

    def read_sources(read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        readings_df = read_table("meter_readings").select(
            "meter_id", "event_time", "enqueued_time", "interval_minutes"
        )
        return {"meter_readings": readings_df}

    dependency_window = DependencyWindow(
        "meter_id", "last_seen", "resumed_time", read_sources
    )
    job.run(
        read_sources(job.source),
        F.col("interval_minutes") == 1,
        process_step,
        dependency_window,
    )
    return read_silences(spark, job.folder, now)


def read_silences(
    spark: SparkSession, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the silences as of `now`, defaulting to the current time. Safe to call while the stream is running."""
    as_of = F.current_timestamp() if now is None else F.lit(as_utc(now))
    raised_df = read_results(spark, output_dir, "silences", _SILENCE_SCHEMA).filter(
        F.col("raised_time") <= as_of
    )
    return raised_df.withColumn(
        "resumed_time", F.when(F.col("resumed_time") <= as_of, F.col("resumed_time"))
    )
