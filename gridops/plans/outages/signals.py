"""Power outage signals from meter alerts and readings. The filters also accept streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.sources.schemas import OUTAGE_GASP

_SIGNAL_COLUMNS = ("meter_id", "event_time", "enqueued_time")


def outage_gasps(alerts: DataFrame) -> DataFrame:
    """Return the last-gasp alerts that meters send when they lose power."""
    return alerts.filter(F.col("message_type") == OUTAGE_GASP).select(
        "alert_id", "meter_id", "outage_id", "event_time"
    )


def reading_signals(readings: DataFrame) -> DataFrame:
    return readings.filter("power_outage").selectExpr(
        "false AS is_gasp", "reading_id AS signal_id", *_SIGNAL_COLUMNS
    )


def gasp_signals(alerts: DataFrame) -> DataFrame:
    gasps = alerts.filter(F.col("message_type") == OUTAGE_GASP)
    return gasps.selectExpr(
        "true AS is_gasp", "alert_id AS signal_id", *_SIGNAL_COLUMNS
    )


def outage_signals(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Union last-gasp alerts with readings that flag an outage. The composite key is (`is_gasp`, `signal_id`)."""
    return reading_signals(readings).union(gasp_signals(alerts))


def power_statements(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return every `power_outage` status reported in a reading or last-gasp alert, with its meter and event time."""
    gasps = outage_gasps(alerts).select("meter_id", "event_time", F.lit(True))
    return (
        readings.select("meter_id", "event_time", "power_outage").union(gasps).dropna()
    )


def meters_without_power(status_events: DataFrame) -> DataFrame:
    """Return the meters whose latest status in `power_statements` is an outage, with its time as `last_signal`.

    Only a strictly later status clears an outage, so timestamp ties count as an outage.
    """
    last_signal = F.max(F.when(F.col("power_outage"), F.col("event_time"))).alias(
        "last_signal"
    )
    latest = status_events.groupBy("meter_id").agg(
        last_signal, F.max("event_time").alias("last_word")
    )
    return latest.filter("last_signal = last_word").drop("last_word")
