"""Per-minute aggregates, updated incrementally as messages arrive."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import minute_start, shift_time
from gridops.operators.skew import join_dimension
from gridops.plans.assets.hierarchy import meters_with
from gridops.sources.schemas import (
    BATTERY_WARNING,
    DOUBLE,
    LAST_GASP,
    LONG,
    OUTAGE_GASP,
    STRING,
    TIMESTAMP,
    struct,
)
from gridops.sources.sinks import AppendTable, SnapshotTable
from gridops.streaming.amendments import DependencyWindow
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.ordered import OrderedJob, StepResult, Step
from gridops.timeframe import MICROSECOND, MINUTE

log = logging.getLogger(__name__)

_FEEDER_MINUTES_SCHEMA = struct(
    feeder_id=STRING,
    minute_start=TIMESTAMP,
    reading_count=LONG,
    **dict.fromkeys(
        ["energy_net_kwh", "avg_power_kw", "min_frequency_hz", "max_frequency_hz"],
        DOUBLE,
    ),
)
_ALERT_COUNTERS = {
    "failure_count": LAST_GASP,
    "warning_count": BATTERY_WARNING,
    "gasp_count": OUTAGE_GASP,
}
_MESSAGE_COUNT_KEY = ["minute_start", "is_reading", "message_type", "member"]


def minute_energy_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Aggregate energy, power and frequency per feeder and minute into `feeder_minutes`.

    Only on-time readings are included. A minute is updated in `open_feeder_minutes` until no more on-time readings
    can arrive for it, and is then finalized and appended. Returns both finalized and open minutes.
    """
    job = OrderedJob(spark, data_dir, "feeder_minutes", _FEEDER_MINUTES_SCHEMA, stream)

    def process_step(step: Step) -> StepResult:
        readings_df = join_dimension(
            step.arrived,
            meters_with(job.tables, "feeder_id"),
            "meter_id",
            spread_by="event_time",
        )
        partials_df = readings_df.select(
            "feeder_id",
            minute_start(),
            F.lit(1).cast("long").alias("reading_count"),
            "energy_net_kwh",
            F.col("active_power_kw").alias("power_sum"),
            F.isnotnull("active_power_kw").cast("long").alias("power_count"),
            *(
                F.col("frequency_hz").alias(f"{stat}_frequency_hz")
                for stat in ("min", "max")
            ),
        )
        agg_fns = {"min_frequency_hz": F.min, "max_frequency_hz": F.max}
        agg_exprs = (
            agg_fns.get(name, F.sum)(name).alias(name)
            for name in partials_df.columns[2:]
        )
        minutes_df = step.keep(
            step.with_carried(partials_df)
            .groupBy("feeder_id", "minute_start")
            .agg(*agg_exprs)
        )
        is_final = shift_time("minute_start", MINUTE) <= step.frontier
        results_df = minutes_df.withColumn(
            "avg_power_kw", F.try_divide("power_sum", "power_count")
        )
        return StepResult(results_df, is_final, carried=minutes_df.filter(~is_final))

    def select_sources(read_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        measure_cols = ["energy_net_kwh", "active_power_kw", "frequency_hz"]
        readings_df = read_table("meter_readings").select(
            "meter_id", "event_time", "enqueued_time", minute_start(), *measure_cols
        )
        return {"meter_readings": readings_df}

    minute_col = "minute_start"
    end_offset = MINUTE - MICROSECOND
    dependency_window = DependencyWindow(
        key=minute_col,
        first=minute_col,
        last=minute_col,
        sources=select_sources,
        slack=end_offset,
        deadline=shift_time(minute_col, end_offset),
    )
    return job.run(
        select_sources(job.source), F.lit(True), process_step, dependency_window
    )


def compute_run_totals(counters_df: DataFrame) -> DataFrame:
    """Sum the additive counters over all minutes."""
    additive_cols = ("reading_count", *_ALERT_COUNTERS, "message_count")
    return counters_df.agg(
        F.count("*").alias("minutes"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in additive_cols),
    )


def _count_messages(messages_df: DataFrame, batch_id: int) -> DataFrame:
    """Count messages per minute, type and `member` (the meter ID for readings, the outage ID for gasps)."""
    return (
        messages_df.groupBy(_MESSAGE_COUNT_KEY)
        .count()
        .withColumn("first_batch", F.lit(batch_id).cast("long"))
    )


def _aggregate_minute_counters(partial_counts_df: DataFrame) -> DataFrame:
    is_reading = F.col("is_reading")

    def sum_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    return (
        partial_counts_df.groupBy(_MESSAGE_COUNT_KEY)
        .agg(
            F.sum("count").alias("messages"), F.min("first_batch").alias("first_batch")
        )
        .groupBy("minute_start")
        .agg(
            sum_messages_if(is_reading).alias("reading_count"),
            F.count_if(is_reading).alias("active_meters"),
            *(
                sum_messages_if(F.col("message_type") == alert_type).alias(name)
                for name, alert_type in _ALERT_COUNTERS.items()
            ),
            F.count_if(~is_reading & F.isnotnull("member")).alias("outage_count"),
            F.sum("messages").alias("message_count"),
            F.min("first_batch").alias("first_batch"),
        )
    )


def cycle_counters_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """Count readings, active meters, failures, warnings and outages per arrival minute into `cycle_counters`.

    Messages may arrive in any order. To keep the distinct counts exact, each batch appends its per-meter and
    per-outage counts to `cycle_tallies`, then recomputes the affected minutes starting from the earliest batch
    that contains any of them. The run's totals are logged at the end.
    """
    job = StreamJob(spark, data_dir, "cycle-counters", stream)
    arrival_minute = minute_start("enqueued_time")
    message_type = F.col("message_type")
    outage_id = F.when(message_type == OUTAGE_GASP, F.col("outage_id"))
    alerts_df = job.source("meter_alerts").select(
        arrival_minute,
        F.lit(False).alias("is_reading"),
        message_type,
        outage_id.alias("member"),
    )
    messages_df = alerts_df.union(
        job.source("meter_readings").select(
            arrival_minute, F.lit(True), F.lit(None), "meter_id"
        )
    )

    partial_counts_table = AppendTable(
        spark, job.path("cycle_tallies"), _count_messages(messages_df, 0).schema
    )
    counters_table = SnapshotTable(
        spark,
        job.path("cycle_counters"),
        _aggregate_minute_counters(_count_messages(messages_df, 0)).schema,
    )

    def upsert_counters(batch_df: DataFrame, batch_id: int) -> None:
        partial_counts_table.append(batch_id, _count_messages(batch_df, batch_id))
        existing_df = counters_table.read()
        affected_minutes_df = (
            partial_counts_table.read_batches(batch_id)
            .select("minute_start")
            .distinct()
        )
        first_batch_id = (
            existing_df.join(affected_minutes_df, "minute_start")
            .agg(F.least(F.min("first_batch"), F.lit(batch_id)))
            .first()[0]
        )
        partial_counts_df = partial_counts_table.read_batches(
            *range(first_batch_id, batch_id + 1)
        )
        recomputed_df = _aggregate_minute_counters(partial_counts_df).join(
            affected_minutes_df, "minute_start", "left_semi"
        )
        counters_table.replace(
            existing_df.join(affected_minutes_df, "minute_start", "left_anti").union(
                recomputed_df
            ),
            version=batch_id,
        )

    job.each_batch(messages_df, upsert_counters)
    log.info(
        "run totals: %s", compute_run_totals(counters_table.read()).first().asDict()
    )
    return counters_table.read().drop("first_batch")
