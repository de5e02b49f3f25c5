"""Rain exposure over time for transformers, vehicles and meters that lost power."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.geo import point_in_polygon, segments
from gridops.functions.timestamps import bin_index, shift_time
from gridops.operators.containment import events_in_zones
from gridops.operators.skew import join_dimension
from gridops.plans.fleet.events import filter_valid_positions
from gridops.plans.outages.signals import outage_gasps
from gridops.plans.weather.impact import transformers_in_zones
from gridops.plans.weather.zones import distinct_frames, rain_zones, timed_frames
from gridops.sources.tables import Tables
from gridops.timeframe import MICROSECOND, MINUTE, SECOND

# How long a radar frame remains valid after its timestamp.
FRAME_LIFETIME = 5 * MINUTE


def _exposure_aggregates(time_col: str) -> list[Column]:
    return [
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.max("rain_rate").alias("max_rain_rate"),
    ]


def transformer_storm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radar frame count, time range and maximum rain rate per transformer and intensity level.

    Where zones of the same frame and level overlap, only the first is counted. This avoids a distinct
    count over frames and lets each task partially aggregate its matches before the shuffle.
    """
    tables = Tables(spark, data_dir)
    zone_window = Window.partitionBy("frame_id", "intensity_level").orderBy(
        "zone_index"
    )
    preceding_zones = F.collect_list(F.expr(segments("ring"))).over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    zones = rain_zones(timed_frames(distinct_frames(tables))).withColumn(
        "earlier", preceding_zones
    )
    is_first_match = F.expr(
        f"NOT exists(earlier, other -> {point_in_polygon('lon', 'lat', 'other')})"
    )
    return (
        transformers_in_zones(tables, zones)
        .groupBy("transformer_id", "intensity_level")
        .agg(
            F.count_if(is_first_match).alias("frame_count"),
            *_exposure_aggregates("frame_time"),
        )
    )


def _frame_validity(frames: DataFrame, lifetime: timedelta) -> DataFrame:
    """Return an inclusive `valid_to` per `frame_time`: the last instant before the frame is superseded or expires.

    The next frame only matters if it falls within `lifetime`. To avoid a global window, frame times are
    partitioned into bins of that length, and each is also replicated into the preceding bin.
    """
    time_bin = bin_index("frame_time", lifetime)
    next_frame_time = F.lead("frame_time").over(
        Window.partitionBy("stretch").orderBy("frame_time")
    )
    return (
        frames.select("frame_time")
        .distinct()
        .withColumn("stretch", F.explode(F.array(time_bin, time_bin - 1)))
        .withColumn(
            "valid_to",
            F.least(
                shift_time(next_frame_time, -MICROSECOND),
                shift_time("frame_time", lifetime),
            ),
        )
        .filter(F.col("stretch") == time_bin)
        .drop("stretch")
    )


def vehicle_storm_exposure(
    spark: SparkSession, data_dir: str, *, lifetime: timedelta = FRAME_LIFETIME
) -> DataFrame:
    """Return rain exposure per vehicle and intensity level, using the latest frames as of each event."""
    tables = Tables(spark, data_dir)
    zones = (
        rain_zones(timed_frames(distinct_frames(tables)))
        .join(
            _frame_validity(timed_frames(tables["weather_frames"]), lifetime),
            "frame_time",
        )
        .select(
            F.col("frame_time").alias("valid_from"),
            "valid_to",
            "intensity_level",
            "rain_rate",
            "ring",
        )
    )
    events = filter_valid_positions(
        tables["vehicle_telemetry"].select(
            "telemetry_id", "vehicle_id", "event_time", "lat", "lon"
        )
    )
    return (
        events_in_zones(events.distinct(), "telemetry_id", zones, slot=30 * SECOND)
        .groupBy("vehicle_id", "intensity_level")
        .agg(
            F.count_distinct("telemetry_id").alias("event_count"),
            *_exposure_aggregates("event_time"),
        )
    )


def gasps_with_location(gasps: DataFrame, tables: Tables) -> DataFrame:
    """Add the meter's `lon` and `lat` to last-gasp alerts, dropping unregistered meters. Supports streaming input."""
    meter_locations = tables["meters"].select(
        "meter_id", F.col("longitude").alias("lon"), F.col("latitude").alias("lat")
    )
    history = outage_gasps(tables["meter_alerts"]) if gasps.isStreaming else None
    return join_dimension(
        gasps,
        meter_locations,
        "meter_id",
        spread_by="alert_id",
        how="inner",
        history=history,
    )


def zones_with_validity(frames: DataFrame, lifetime: timedelta) -> DataFrame:
    """Return all rain zones, each valid for `lifetime` from its frame time. Supports streaming input."""
    validity_cols = {
        "valid_from": F.col("frame_time"),
        "valid_to": shift_time("frame_time", lifetime),
    }
    return rain_zones(timed_frames(frames)).drop("color").withColumns(validity_cols)


def outage_weather_correlation(
    spark: SparkSession, data_dir: str, *, lifetime: timedelta = FRAME_LIFETIME
) -> DataFrame:
    """For each last-gasp alert, count the recent frames with rain on the meter and report the heaviest rain."""
    tables = Tables(spark, data_dir)
    gasps = outage_gasps(tables["meter_alerts"]).distinct()
    heaviest_rain = F.max(
        F.struct("rain_rate", "frame_time", "frame_id", "zone_index", "intensity_level")
    )
    zones = zones_with_validity(distinct_frames(tables), lifetime)
    weather = (
        events_in_zones(
            gasps_with_location(gasps, tables), "alert_id", zones, slot=lifetime
        )
        .groupBy("alert_id")
        .agg(
            F.count_distinct("frame_id").alias("frame_count"),
            heaviest_rain.alias("hardest"),
        )
        .select(
            "alert_id",
            "frame_count",
            "hardest.rain_rate",
            "hardest.intensity_level",
            "hardest.frame_time",
        )
    )
    return gasps.join(weather, "alert_id", "left").fillna({"frame_count": 0})
