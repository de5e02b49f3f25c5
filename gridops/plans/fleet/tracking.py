"""Current truck positions and historical tracks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.geo import path_length_m
from gridops.functions.timestamps import bin_start
from gridops.operators.simplification import simplify_lines
from gridops.operators.skew import with_time_slice
from gridops.plans.fleet.events import (
    EVENT_ORDER,
    first_driver,
    latest_events,
    filter_valid_positions,
    cast_measures,
)
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, MINUTE, TimeRange, as_utc, since

# Trucks whose ID contains this substring belong to the first fleet, all others to the second.
FLEET_MARK, FLEETS = "20", ("Fleet A", "Fleet B")

_FEED_COLUMNS = (
    "telemetry_id",
    "vehicle_id",
    "event_time",
    "enqueued_time",
    "lat",
    "lon",
    "engine_rpm",
    "vehicle_speed",
    "engine_temp",
    "accelerator_pedal_position",
    "brake_pedal_position",
    "fuel_level",
    "transmission_gear_position",
)


def vehicle_tracking_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    vehicles: Selection | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    look_back: timedelta | None = 5 * MINUTE,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Return recent truck events for the dashboard's map, chart and table, latest arrival first.

    Events must fall within both the dashboard's time range (by default the hour up to `now`) and the
    `look_back` window, if set.
    """
    end = end or now
    time_range = TimeRange(start, end) if start else TimeRange.last(HOUR, end)
    events_df = (
        Tables(spark, data_dir)
        .during("vehicle_telemetry", time_range)
        .filter(is_selected("vehicle_id", vehicles))
    )
    if look_back is not None:
        events_df = events_df.filter(since(look_back, now))
    # Break ties by input partition ID so that the sort can split a hot key across partitions.
    sorted_df = events_df.select(
        *_FEED_COLUMNS, F.spark_partition_id().alias("tie")
    ).orderBy(F.desc("enqueued_time"), F.desc("vehicle_id"), "tie")
    return cast_measures(sorted_df.drop("tie"))


def last_positions(events_df: DataFrame) -> DataFrame:
    positions_df = filter_valid_positions(events_df).withColumn(
        "driver_id", first_driver()
    )
    latest_df = latest_events(
        positions_df, "lat", "lon", "driver_id", "vehicle_speed", "fuel_level"
    )
    return cast_measures(latest_df.drop("telemetry_id"))


def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's latest valid position, with the driver, speed and fuel level from that event."""
    return last_positions(Tables(spark, data_dir)["vehicle_telemetry"])


def vehicle_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return each journey's recent positions as an ordered polyline with its length, for the map and for playback.

    Time slices of a track are sorted in parallel, so a single task only has to concatenate them.
    Each track must fit in one row, so keep `span` short; `track_simplification` has no such limit.
    """
    journey_keys = ["vehicle_id", "journey_id"]
    events_df = with_time_slice(
        Tables(spark, data_dir).recent("vehicle_telemetry", span, now), "vehicle_id"
    )
    positions = F.collect_set(F.struct(*EVENT_ORDER, "lon", "lat"))
    slices_df = (
        filter_valid_positions(events_df)
        .groupBy(*journey_keys, "time_slice")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.transform(
                F.sort_array(positions), lambda point: F.array(point.lon, point.lat)
            ).alias("points"),
        )
    )
    return (
        slices_df.groupBy(*journey_keys)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum(F.size("points")).cast("int").alias("point_count"),
            F.flatten(
                F.sort_array(F.collect_list(F.struct("time_slice", "points")))["points"]
            ).alias("points"),
        )
        .withColumn("length_m", F.expr(path_length_m("points")))
    )


def track_simplification(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.0002,
    piece: timedelta = 10 * MINUTE,
    vehicles: Selection | None = None,
    start: datetime | None = None,
) -> DataFrame:
    """Simplify each journey's track for the map, in time slices of length `piece`, while preserving its shape.

    Every recorded position lies within `tolerance` degrees of the simplified line. Each slice retains its first and
    last event and lists all retained events in `kept_ids`. Without `start`, the full history is processed.
    """
    tables = Tables(spark, data_dir)
    events_df = (
        tables.since("vehicle_telemetry", start)
        if start
        else tables["vehicle_telemetry"]
    )
    sliced_df = events_df.filter(is_selected("vehicle_id", vehicles)).withColumn(
        "slice_start", bin_start("event_time", piece)
    )
    keys = ["vehicle_id", "journey_id", "slice_start"]
    simplified_df = simplify_lines(
        filter_valid_positions(sliced_df), keys, EVENT_ORDER, tolerance
    )
    return simplified_df.select(
        *keys,
        F.col("point_count").alias("event_count"),
        F.array_min("kept.event_time").alias("start_time"),
        F.array_max("kept.event_time").alias("end_time"),
        F.col("kept.telemetry_id").alias("kept_ids"),
        F.transform("kept", lambda point: F.array(point.lon, point.lat)).alias(
            "points"
        ),
    )


def vehicle_fleet_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    recent: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return each truck's fleet, its journey and driver counts, and whether it reported recently."""
    last_seen = F.max("last_seen")
    return (
        Tables(spark, data_dir)["vehicle_telemetry"]
        .groupBy("vehicle_id", "journey_id", first_driver().alias("driver_id"))
        .agg(F.max("event_time").alias("last_seen"))
        .groupBy("vehicle_id")
        .agg(
            F.when(F.col("vehicle_id").contains(FLEET_MARK), FLEETS[0])
            .otherwise(FLEETS[1])
            .alias("fleet_id"),
            last_seen.alias("last_seen"),
            (last_seen >= as_utc(now) - recent).alias("is_recent"),
            F.count_distinct("journey_id").alias("journey_count"),
            F.count_distinct("driver_id").alias("driver_count"),
        )
        .orderBy(F.desc("vehicle_id"))
    )
