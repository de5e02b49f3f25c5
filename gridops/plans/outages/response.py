"""Outage response: work area clustering, truck dispatch and response times."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.geo import METRES_PER_MILE, distance_m
from gridops.functions.timestamps import bin_index, seconds_between, shift_time
from gridops.operators.cubes import (
    chord_length,
    cube_id,
    explode_nearby_cubes,
    with_xyz,
)
from gridops.operators.matching import match_closest_first
from gridops.operators.proximity import nearest_site, with_cluster
from gridops.operators.skew import join_dimension, skew_join
from gridops.plans.fleet.events import latest_events, filter_valid_positions
from gridops.plans.outages.impact import recent_signals
from gridops.plans.outages.signals import outage_gasps
from gridops.session import checkpoint
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, MINUTE

_POSITION_RENAMES = {"longitude": "lon", "latitude": "lat"}
_LOSSES_PER_CUBE = 10


def outage_areas(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
    link_m: float = 500.0,
) -> DataFrame:
    """Cluster meters with a recent outage into areas, so that one crew can be dispatched to each.

    Areas are the connected components formed by linking meters at most `link_m` metres apart. `area_id` is
    the smallest meter id in the area.
    """
    tables = Tables(spark, data_dir)
    impacted = tables["meters"].join(
        recent_signals(tables, now, span).select("meter_id").distinct(), "meter_id"
    )
    locations = checkpoint(
        impacted.withColumnsRenamed(_POSITION_RENAMES).select("meter_id", "lon", "lat")
    )
    clustered = checkpoint(with_cluster(locations, "meter_id", link_m))
    areas = clustered.groupBy("cluster").agg(
        F.min("meter_id").alias("area_id"), F.count("*").alias("area_size")
    )
    return join_dimension(clustered, areas, "cluster", spread_by="meter_id").select(
        "meter_id", "area_id", "area_size"
    )


def with_closest_truck(transformers: DataFrame, truck_events: DataFrame) -> DataFrame:
    """Add the `vehicle_id` and `distance_m` of the closest truck whose latest event has a valid position."""
    trucks = filter_valid_positions(latest_events(truck_events, "lat", "lon"))
    closest = nearest_site(
        transformers.withColumnsRenamed(_POSITION_RENAMES),
        "transformer_id",
        trucks,
        "vehicle_id",
    )
    return transformers.join(closest, "transformer_id", "left")


def closest_vehicle_per_transformer(
    spark: SparkSession, data_dir: str, *, transformers: Selection | None = None
) -> DataFrame:
    """Find the closest truck to each of the selected `transformers`, with no distance limit.

    Defaults to all transformers that serve a meter. A truck is eligible only if its latest event has a
    valid position, because earlier positions may be stale.
    """
    tables = Tables(spark, data_dir)
    selected = tables["transformers"].filter(
        is_selected("transformer_id", transformers)
    )
    if transformers is None:
        selected = selected.join(
            tables["meters"].select("transformer_id").distinct(), "transformer_id"
        )
    miles = (F.col("distance_m") / METRES_PER_MILE).alias("distance_miles")
    closest = with_closest_truck(selected, tables["vehicle_telemetry"])
    return closest.select("transformer_id", "vehicle_id", "distance_m", miles)


def crew_dispatch(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 30 * MINUTE,
    max_miles: float = 10.0,
) -> DataFrame:
    """Assign trucks to transformers with recent last-gasp outage alerts, using greedy one-to-one matching.

    The closest pairs are matched first. Transformers with no available truck in range have a null `vehicle_id`.
    """
    tables = Tables(spark, data_dir)
    impacted_meters = (
        outage_gasps(tables.recent("meter_alerts", span, now))
        .select("meter_id")
        .distinct()
    )
    impacted_transformers = checkpoint(
        tables["meters"]
        .join(impacted_meters, "meter_id")
        .groupBy("transformer_id")
        .agg(F.count("*").alias("meters_out"))
        .join(
            tables["transformers"].select("transformer_id", *_POSITION_RENAMES),
            "transformer_id",
        )
        .withColumnsRenamed({"transformer_id": "point_id", **_POSITION_RENAMES})
    )
    trucks = latest_events(
        filter_valid_positions(tables["vehicle_telemetry"]), "lat", "lon"
    )
    sites = trucks.withColumnRenamed("vehicle_id", "site_id")
    matches = match_closest_first(
        impacted_transformers, sites, max_miles * METRES_PER_MILE
    )
    return impacted_transformers.join(matches, "point_id", "left").select(
        F.col("point_id").alias("transformer_id"),
        "meters_out",
        F.col("site_id").alias("vehicle_id"),
        "distance_m",
    )


def crew_response_times(
    spark: SparkSession,
    data_dir: str,
    *,
    near_m: float = 1000.0,
    within: timedelta = 2 * HOUR,
) -> DataFrame:
    """Return the first truck's response time and the number of responding trucks per outage and transformer.

    A truck counts if it is at most `near_m` metres from the transformer during the `within` period after
    power is lost. Outages are joined to truck events on spatial grid cell and time bin, so distances are
    computed only for candidate pairs that are close in both space and time.
    """
    tables = Tables(spark, data_dir)
    outage_keys = ["outage_id", "transformer_id"]
    outages = checkpoint(
        outage_gasps(tables["meter_alerts"])
        .filter(F.isnotnull("outage_id"))
        .groupBy("outage_id", "meter_id")
        .agg(F.min("event_time").alias("lost_time"))
        .join(tables["meters"], "meter_id")
        .groupBy(outage_keys)
        .agg(F.count("*").alias("meter_count"), F.min("lost_time").alias("lost_time"))
        .join(
            tables["transformers"].select("transformer_id", *_POSITION_RENAMES),
            "transformer_id",
        )
    )
    radius = chord_length(near_m)
    deadline = shift_time("lost_time", within)
    xyz_expr = "struct(x, y, z)"
    outages_xyz = with_xyz(
        outages.withColumns(
            {alias: F.col(name) for name, alias in _POSITION_RENAMES.items()}
        )
    )
    time_bins = F.explode(
        F.sequence(bin_index("lost_time", within), bin_index(deadline, within))
    ).alias("slot")
    outage_cells = explode_nearby_cubes(
        outages_xyz, xyz_expr, xyz_expr, radius, radius
    ).select(*outages.columns, "cube", time_bins)
    positions = filter_valid_positions(
        tables["vehicle_telemetry"].select("vehicle_id", "event_time", "lat", "lon")
    ).distinct()
    positions = with_xyz(positions).withColumns(
        {"cube": cube_id(radius), "slot": bin_index("event_time", within)}
    )
    arrivals = (
        skew_join(
            positions,
            outage_cells,
            ["cube", "slot"],
            "event_time",
            partners=_LOSSES_PER_CUBE,
        )
        .filter(F.col("event_time").between(F.col("lost_time"), deadline))
        .filter(F.expr(distance_m("lon", "lat", *_POSITION_RENAMES)) <= near_m)
        .groupBy(*outage_keys, "vehicle_id")
        .agg(F.min("event_time").alias("arrival_time"))
        .groupBy(outage_keys)
        .agg(
            F.count("*").alias("trucks"),
            F.min(F.struct("arrival_time", "vehicle_id")).alias("first"),
        )
    )
    return outages.join(arrivals, outage_keys, "left").select(
        *outage_keys,
        "meter_count",
        "lost_time",
        F.zeroifnull("trucks").alias("truck_count"),
        "first.vehicle_id",
        "first.arrival_time",
        (seconds_between("lost_time", "first.arrival_time") / 60).alias(
            "response_minutes"
        ),
    )
