"""Meter health: battery status, tampering and failures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.timestamps import micros
from gridops.plans.assets.hierarchy import meters_with
from gridops.sources.schemas import BATTERY_WARNING, LAST_GASP, READING_FLAGS
from gridops.sources.tables import Tables
from gridops.timeframe import DAY, DEFAULT_NOW, HOUR, MICROSECOND, MINUTE

CRITICAL_BATTERY_VOLTS = 3.1
# Discharge rate above which a battery is considered to be draining.
DRAINING_VOLTS_PER_HOUR = 0.001


def low_battery_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return the latest warning and the address for each meter with a recent low-battery warning."""
    tables = Tables(spark, data_dir)
    warning = F.struct(
        F.col("event_time").alias("warning_time"),
        "battery_voltage",
        "estimated_remaining_hours",
    )
    return (
        tables.recent("meter_alerts", span, now)
        .filter(F.col("message_type") == BATTERY_WARNING)
        .groupBy("meter_id")
        .agg(
            F.count_distinct("alert_id").alias("warning_count"),
            F.max_by(warning, F.struct("event_time", "alert_id")).alias("latest"),
        )
        .select("meter_id", "warning_count", "latest.*")
        .join(
            meters_with(tables, "street_address", "city", "communication_type"),
            "meter_id",
            "left",
        )
    )


def meter_condition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated feed with one row per alert and one row per flag set on a reading."""
    tables = Tables(spark, data_dir)
    active_flags = F.array_compact(
        F.array(*(F.when(F.col(flag), flag) for flag in READING_FLAGS))
    )
    reading_conditions = (
        tables["meter_readings"]
        .filter(" OR ".join(READING_FLAGS))
        .select(
            F.lit("reading").alias("origin"),
            F.col("reading_id").alias("origin_id"),
            F.explode(active_flags).alias("condition_name"),
            "meter_id",
            "event_time",
            F.lit("normal").alias("priority"),
            "battery_voltage",
            "voltage_volts",
        )
    )
    alert_conditions = tables["meter_alerts"].select(
        F.lit("alert").alias("origin"),
        F.col("alert_id").alias("origin_id"),
        F.coalesce("message_type", F.lit("unknown")).alias("condition_name"),
        "meter_id",
        "event_time",
        "priority",
        "battery_voltage",
        "alert_code",
        "outage_id",
    )
    return alert_conditions.unionByName(
        reading_conditions, allowMissingColumns=True
    ).distinct()


def active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered meters that have never reported a permanent failure.

    Tampering is flagged but does not count as a failure.
    """
    tables = Tables(spark, data_dir)
    is_last_gasp = F.col("message_type") == LAST_GASP
    is_tampering = F.col("failure_type").eqNullSafe("tamper_detection")
    alert_flags = (
        tables["meter_alerts"]
        .filter(F.col("message_type").isin(LAST_GASP, BATTERY_WARNING))
        .groupBy("meter_id")
        .agg(
            F.bool_or(is_last_gasp & ~is_tampering).alias("failed"),
            F.bool_or(is_last_gasp & is_tampering).alias("tampered"),
            F.bool_or(~is_last_gasp).alias("battery_low"),
        )
    )
    meters = meters_with(tables, "meter_type", "transformer_id").join(
        alert_flags, "meter_id", "left"
    )
    return meters.fillna(False).filter(~F.col("failed")).drop("failed")


def failure_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the error codes reported by failing meters, by failure type and firmware version."""
    group_cols = ["failure_type", "firmware_version", "error_code"]
    is_first_occurrence = (
        F.array_position("error_codes", F.col("error_code")) == F.col("position") + 1
    )
    return (
        Tables(spark, data_dir)["meter_alerts"]
        .filter(F.col("message_type") == LAST_GASP)
        .select(
            "alert_id",
            "meter_id",
            "event_time",
            "failure_type",
            "firmware_version",
            "error_codes",
        )
        .distinct()
        .select("*", F.posexplode("error_codes").alias("position", "error_code"))
        .filter(F.col("error_code").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_occurrence).alias("alert_count"),
            F.count_distinct("meter_id").alias("meter_count"),
            F.max("event_time").alias("last_seen"),
        )
    )


def battery_depletion_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 2 * DAY
) -> DataFrame:
    """Estimate the hours until each meter's battery voltage becomes critical, using linear regression.

    `hours_left` is 0 if the battery is already critical, and otherwise null if it is not draining.
    """
    # Integer microsecond offsets from `now` are exactly representable as doubles; fractional hours are not.
    offset = (micros("event_time") - micros(now)).alias("offset")
    slope = F.col("volts_per_hour")
    volts = F.col("volts_now")
    hours_left = F.when(volts <= CRITICAL_BATTERY_VOLTS, 0.0).when(
        slope < -DRAINING_VOLTS_PER_HOUR, (CRITICAL_BATTERY_VOLTS - volts) / slope
    )
    return (
        Tables(spark, data_dir)
        .recent("meter_readings", span, now)
        .filter(F.col("battery_voltage").isNotNull())
        .select("reading_id", "meter_id", offset, "battery_voltage")
        .distinct()
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("sample_count"),
            (F.regr_slope("battery_voltage", "offset") * (HOUR / MICROSECOND)).alias(
                "volts_per_hour"
            ),
            F.regr_intercept("battery_voltage", "offset").alias("volts_now"),
            (F.min("offset") < F.max("offset")).alias("has_two_times"),
        )
        .filter("has_two_times")
        .select(
            "meter_id", "sample_count", slope, volts, hours_left.alias("hours_left")
        )
    )
