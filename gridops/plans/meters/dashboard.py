"""Tiles for the meter status dashboard.

Each tile pre-aggregates readings to one row per meter. A high-volume meter therefore shuffles only one
row per task, and joins with the asset tables have the same grain on both sides, which avoids skew.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.electrical import distortion_flags
from gridops.functions.hexgrid import COARSE_LEVEL, cell_centre, cell_id, point_to_cell
from gridops.functions.timestamps import count_minute_boundaries, minute_start
from gridops.operators.ordering import latest_per_key
from gridops.plans.assets.hierarchy import meters_with
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, TimeRange, up_to

# A meter is unresponsive once more than this many minute boundaries have passed since its last reading.
UNRESPONSIVE_MINUTES = 2

_TRANSPORT_COLUMNS = (
    "reading_id",
    "enqueued_time",
    "processed_time",
    "source_system",
    "interval_minutes",
    "sequence_number",
    "data_quality",
    "firmware_version",
)


def summarise_meters(readings: DataFrame, now: datetime) -> DataFrame:
    """Aggregate readings into the per-meter summary shared by several tiles."""
    return (
        readings.groupBy("meter_id")
        .agg(
            F.sum("energy_delivered_kwh").alias("energy_delivered_kwh"),
            F.sum("energy_net_kwh").alias("energy_net_kwh"),
            F.min("frequency_hz").alias("min_frequency_hz"),
            F.max("frequency_hz").alias("max_frequency_hz"),
            count_minute_boundaries(F.max("event_time"), now).alias(
                "minutes_since_last"
            ),
        )
        .withColumn(
            "is_unresponsive", F.col("minutes_since_last") > UNRESPONSIVE_MINUTES
        )
    )


def _summary_aggregates() -> list[Column]:
    """Return aggregates over meter summaries. A meter with no summary row has no readings and counts as unresponsive."""
    return [
        F.count_if(F.coalesce("is_unresponsive", F.lit(True))).alias(
            "unresponsive_meter_count"
        ),
        F.round(F.sum("energy_delivered_kwh"), 2).alias("energy_delivered_kwh"),
        F.round(F.sum("energy_net_kwh"), 2).alias("energy_net_kwh"),
        F.min("min_frequency_hz").alias("min_frequency_hz"),
        F.max("max_frequency_hz").alias("max_frequency_hz"),
    ]


def class_feeder_tile(summary: DataFrame, tables: Tables) -> DataFrame:
    return (
        meters_with(tables, "service_class", "feeder_name")
        .join(summary, "meter_id", "left")
        .groupBy("service_class", "feeder_name")
        .agg(F.count("*").alias("meter_count"), *_summary_aggregates())
    )


def totals_tile(summary: DataFrame) -> DataFrame:
    totals = summary.agg(
        F.count("*").alias("active_meter_count"), *_summary_aggregates()
    )
    return totals.unpivot([], totals.columns, "figure", "figure_value")


def class_minute_tile(readings: DataFrame, tables: Tables) -> DataFrame:
    return (
        readings.groupBy("meter_id", minute_start())
        .agg(F.sum("energy_net_kwh").alias("energy_net_kwh"))
        .join(meters_with(tables, "service_class"), "meter_id")
        .groupBy("service_class", "minute_start")
        .agg(F.round(F.sum("energy_net_kwh"), 2).alias("energy_net_kwh"))
    )


def _meters_last_seen(
    readings: DataFrame, tables: Tables, now: datetime, level: int
) -> DataFrame:
    """Return each registered meter's `last_seen`, `minutes_since_last` and `cell` as of `now`, with no lookback limit."""
    return (
        readings.filter(up_to(now))
        .groupBy("meter_id")
        .agg(F.max("event_time").alias("last_seen"))
        .join(meters_with(tables, "longitude", "latitude"), "meter_id")
        .select(
            "meter_id",
            "last_seen",
            count_minute_boundaries("last_seen", now).alias("minutes_since_last"),
            point_to_cell("longitude", "latitude", level).alias("cell"),
        )
    )


def _cell_columns(level: int) -> list[Column]:
    lon, lat = cell_centre("cell", level)
    return [
        cell_id("cell", level).alias("cell_id"),
        lon.alias("cell_longitude"),
        lat.alias("cell_latitude"),
    ]


def cell_status_tile(
    readings: DataFrame, tables: Tables, now: datetime, level: int = COARSE_LEVEL
) -> DataFrame:
    unresponsive_count = F.col("unresponsive_meters")
    return (
        _meters_last_seen(readings, tables, now, level)
        .groupBy("cell")
        .agg(
            F.count("*").alias("meter_count"),
            F.count_if(F.col("minutes_since_last") > UNRESPONSIVE_MINUTES).alias(
                "unresponsive_meters"
            ),
        )
        .select(
            *_cell_columns(level),
            "meter_count",
            unresponsive_count,
            (unresponsive_count / F.col("meter_count")).alias("unresponsive_ratio"),
            F.when(unresponsive_count > 0, "Red")
            .otherwise("Green")
            .alias("cell_status"),
        )
    )


def meter_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return energy totals, frequency range and an unresponsive flag for each meter that reported within `span`."""
    return summarise_meters(
        Tables(spark, data_dir).recent("meter_readings", span, now), now
    )


def class_feeder_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Aggregate energy, frequency range and unresponsive meter count by service class and feeder name.

    All registered meters are counted, including those with no readings.
    """
    return class_feeder_tile(
        meter_summary(spark, data_dir, now=now, span=span), Tables(spark, data_dir)
    )


def meter_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return summary metrics across all reporting meters, unpivoted to name/value rows."""
    return totals_tile(meter_summary(spark, data_dir, now=now, span=span))


def class_minute_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Sum the net energy of registered meters per service class and minute."""
    tables = Tables(spark, data_dir)
    return class_minute_tile(tables.recent("meter_readings", span, now), tables)


def cell_status_map(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    level: int = COARSE_LEVEL,
) -> DataFrame:
    """Return map cells, marked red if any meter in them is unresponsive. Meters that never reported are excluded."""
    tables = Tables(spark, data_dir)
    return cell_status_tile(tables["meter_readings"], tables, now, level)


def meter_last_heard(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    level: int = COARSE_LEVEL,
) -> DataFrame:
    """Return each meter's last reading time and map cell, for drilling down into red cells on the status map."""
    tables = Tables(spark, data_dir)
    last_seen_df = _meters_last_seen(tables["meter_readings"], tables, now, level)
    return last_seen_df.select(
        "meter_id", "last_seen", "minutes_since_last", *_cell_columns(level)
    )


def reading_details(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: Selection | None = None,
    start: datetime | None = None,
    end: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return readings without their transport metadata columns, flagged for high harmonic distortion.

    If `start` is omitted, the range is the hour up to `end`.
    """
    time_range = TimeRange(start, end) if start else TimeRange.last(HOUR, end)
    readings = (
        Tables(spark, data_dir)
        .during("meter_readings", time_range)
        .filter(is_selected("meter_id", meters))
    )
    return readings.drop(*_TRANSPORT_COLUMNS).withColumns(distortion_flags())


def meter_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading with all columns. Ties go to the later delivery (highest `reading_id`)."""
    return latest_per_key(
        Tables(spark, data_dir)["meter_readings"],
        "meter_id",
        ["event_time", "reading_id"],
    )
