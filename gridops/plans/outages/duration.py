"""Outage duration: restoration times per meter, outage timelines and feeder reliability indices."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import (
    bin_index,
    bin_time,
    seconds_between,
    shift_time,
)
from gridops.operators.ordering import with_next_time
from gridops.operators.series import Axis
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.outages.signals import outage_gasps, outage_signals
from gridops.sources.tables import Tables
from gridops.timeframe import (
    DEFAULT_NOW,
    HOUR,
    MICROSECOND,
    MINUTE,
    TimeRange,
    as_utc,
    up_to,
)

# Interruptions up to this duration are momentary and excluded from the reliability indices (IEEE 1366).
SUSTAINED_INTERRUPTION = 5 * MINUTE


def outage_restoration(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the restoration time and outage duration for each outage and meter.

    Power is restored at the first subsequent reading where `power_outage` is false. Ongoing outages are
    measured up to `now`.
    """
    tables = Tables(spark, data_dir)
    outage_starts = (
        outage_gasps(tables["meter_alerts"])
        .filter(F.col("outage_id").isNotNull() & up_to(now))
        .groupBy("outage_id", "meter_id")
        .agg(F.min("event_time").alias("event_time"))
    )
    intervals = _with_restoration(outage_starts, tables, now).withColumnRenamed(
        "event_time", "lost_time"
    )
    return intervals.select(
        "outage_id", "meter_id", "lost_time", "restored_time", _outage_minutes(now)
    )


def _with_restoration(outages: DataFrame, tables: Tables, now: datetime) -> DataFrame:
    powered_readings = tables["meter_readings"].filter(
        ~F.col("power_outage") & up_to(now)
    )
    return with_next_time(outages, powered_readings, "meter_id").withColumnRenamed(
        "next_time", "restored_time"
    )


def _outage_minutes(now: datetime) -> Column:
    return (
        seconds_between("lost_time", F.coalesce("restored_time", F.lit(as_utc(now))))
        / 60
    ).alias("minutes_out")


def outage_intervals(tables: Tables, now: datetime) -> DataFrame:
    """Return each meter's non-overlapping outage intervals, from `lost_time` to `restored_time` (null if ongoing).

    Any outage signal can start an interval, because last-gasp alerts may be lost or have no `outage_id`.
    """
    signals = outage_signals(tables["meter_readings"], tables["meter_alerts"]).filter(
        up_to(now)
    )
    intervals = _with_restoration(
        signals.select("meter_id", "event_time").distinct(), tables, now
    )
    return intervals.groupBy("meter_id", "restored_time").agg(
        F.min("event_time").alias("lost_time")
    )


def outage_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 2 * HOUR,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Count the meters without power per feeder and time bin, for charting an outage over time.

    A meter is out from any last-gasp alert or outage-flagged reading until the next reading where
    `power_outage` is false. Each meter is counted once per bin. Bins with no outages are omitted.
    """
    first_bin, last_bin = Axis(TimeRange.last(span, now), step, common=True).ends
    outage_start_bin = F.greatest(bin_index("lost_time", step), first_bin)
    outage_end_bin = F.least(
        bin_index(shift_time("restored_time", -MICROSECOND), step), last_bin
    )
    return (
        outage_intervals(Tables(spark, data_dir), now)
        .groupBy("meter_id", outage_start_bin.alias("dark_from"))
        .agg(F.max(outage_end_bin).alias("dark_until"))
        .filter(F.col("dark_from") <= F.col("dark_until"))
        .join(meters_with(Tables(spark, data_dir), "feeder_id"), "meter_id")
        .withColumn("bin", F.explode(F.sequence("dark_from", "dark_until")))
        .groupBy("feeder_id", bin_time(F.col("bin"), step).alias("bin_start"))
        .agg(F.count_distinct("meter_id").alias("meters_out"))
    )


def feeder_reliability(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the standard reliability indices for each feeder over the stored history.

    `saifi` is the number of sustained interruptions per meter, `saidi_minutes` is their total duration per
    meter, and `caidi_minutes` is their average duration. An interruption runs from any last-gasp alert or
    outage-flagged reading until the next reading where `power_outage` is false.
    """
    by_meter = (
        outage_intervals(Tables(spark, data_dir), now)
        .withColumn("minutes", _outage_minutes(now))
        .filter(F.col("minutes") > SUSTAINED_INTERRUPTION / MINUTE)
        .groupBy("meter_id")
        .agg(F.count("*").alias("interruptions"), F.sum("minutes").alias("minutes"))
    )
    meters = F.count("*")
    interruptions = F.zeroifnull(F.sum("interruptions"))
    minutes = F.zeroifnull(F.sum("minutes"))
    return (
        meters_with(Tables(spark, data_dir), "feeder_id")
        .join(by_meter, "meter_id", "left")
        .groupBy("feeder_id")
        .agg(
            meters.alias("meter_count"),
            interruptions.alias("interruption_count"),
            (interruptions / meters).alias("saifi"),
            (minutes / meters).alias("saidi_minutes"),
            F.try_divide(minutes, interruptions).alias("caidi_minutes"),
        )
    )
