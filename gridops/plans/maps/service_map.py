"""Publish the service-area map as GeoJSON."""

import math
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import make_struct
from gridops.plans.fleet.tracking import last_positions, vehicle_tracks
from gridops.plans.maps.layers import lines_with_length, status_cells
from gridops.plans.weather.zones import with_polygon_colour, latest_zones_from_frames
from gridops.session import cached, run_concurrently, resolve_output_dir
from gridops.sources.geo_files import parse_line_files
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.streaming.digests import (
    FRAMES_DIGEST,
    POWER_DIGEST,
    TRUCKS_DIGEST,
    DigestStore,
)
from gridops.timeframe import DEFAULT_NOW, SECOND, ticks

LAYER_GEOMETRY = {
    "healthy": "Polygon",
    "outage": "Polygon",
    "vehicles": "Point",
    "tracks": "LineString",
    "weather": "Polygon",
    "lines": "LineString",
}
# Refresh interval per layer, in seconds. Transmission lines are written only once.
REFRESH_SECONDS = {
    "healthy": 10,
    "outage": 10,
    "vehicles": 5,
    "tracks": 5,
    "weather": 5,
}

_COORDINATE_DEPTH = {"Point": 1, "LineString": 2, "Polygon": 3}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _to_geojson_features(
    df: DataFrame, geometry: str, coordinates: Column, *geometry_columns: str
) -> DataFrame:
    """Serialise each row as a GeoJSON feature, with all non-geometry columns as its properties."""
    feature = make_struct(
        type=F.lit("Feature"),
        geometry=make_struct(type=F.lit(geometry), coordinates=coordinates),
        properties=F.struct(*df.drop(*geometry_columns).columns),
    )
    return df.select(F.to_json(feature, _JSON_OPTIONS).alias("value"))


def _refresh(
    layers: dict[str, OverwriteTable],
    digests: DigestStore,
    tables: Tables,
    now: datetime,
) -> None:
    spark, data_dir = tables.spark, tables.data_dir
    power_events, telemetry, frames = digests.as_of(
        now, POWER_DIGEST, TRUCKS_DIGEST, FRAMES_DIGEST
    )
    cells = status_cells(power_events, tables, now)

    def write_layer(name: str) -> None:
        geometry = LAYER_GEOMETRY[name]
        match name:
            case "healthy" | "outage":
                features = _to_geojson_features(
                    cells.filter(F.col("cell_status") == name),
                    geometry,
                    F.array("polygon"),
                    "polygon",
                )
            case "vehicles":
                features = _to_geojson_features(
                    last_positions(telemetry),
                    geometry,
                    F.array("lon", "lat"),
                    "lon",
                    "lat",
                )
            case "tracks":
                tracks = vehicle_tracks(spark, data_dir, now=now).filter(
                    F.col("point_count") >= 2
                )
                features = _to_geojson_features(
                    tracks, geometry, F.col("points"), "points"
                )
            case "weather":
                features = _to_geojson_features(
                    with_polygon_colour(latest_zones_from_frames(frames)),
                    geometry,
                    F.array("ring"),
                    "ring",
                )
            case "lines":
                lines = lines_with_length(parse_line_files(tables.spread("line_files")))
                features = _to_geojson_features(
                    lines, geometry, F.col("points"), "points"
                )
        layers[name].replace(features, file_format="text")

    with cached(cells):
        run_concurrently(spark, write_layer, layers)


def _layer_extent(name: str, layer: OverwriteTable) -> DataFrame:
    """Read a written layer back and return its feature count, point count and bounding box."""
    depth = _COORDINATE_DEPTH[LAYER_GEOMETRY[name]]
    schema = f"geometry struct<coordinates: {'array<' * depth}double{'>' * depth}>"
    coordinates = F.col("geometry.coordinates")
    points = {1: F.array(coordinates), 2: coordinates, 3: F.flatten(coordinates)}[depth]
    lon, lat = F.col("point")[0], F.col("point")[1]
    return (
        layer.spark.read.schema(schema)
        .json(layer.path)
        .select(F.posexplode(points).alias("position", "point"))
        .agg(
            F.lit(name).alias("layer"),
            F.count_if(F.col("position") == 0).alias("feature_count"),
            F.count("*").alias("point_count"),
            F.min(lon).alias("min_lon"),
            F.max(lon).alias("max_lon"),
            F.min(lat).alias("min_lat"),
            F.max(lat).alias("max_lat"),
        )
    )


def service_map_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    repeat_for: timedelta = timedelta(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Write each map layer as a directory of newline-delimited GeoJSON features and return a per-layer summary.

    Each refresh fully overwrites a layer. With `repeat_for`, layers keep refreshing for that duration,
    each at its own interval, while `now` advances with the elapsed time. History is read only once: later
    refreshes read only new files, plus the last hour of the tracks.
    """
    output_path = resolve_output_dir(spark, output_dir, "map")
    layers = {
        name: OverwriteTable(spark, f"{output_path}/{name}") for name in LAYER_GEOMETRY
    }
    tables = Tables(spark, data_dir)
    tick_seconds = math.gcd(*REFRESH_SECONDS.values())
    digests = DigestStore(
        tables, resolve_output_dir(spark, None, "map-digests") if repeat_for else None
    )
    for tick, elapsed in enumerate(ticks(tick_seconds * SECOND, repeat_for)):
        due_layers = {
            name: layers[name]
            for name, seconds in REFRESH_SECONDS.items()
            if tick * tick_seconds % seconds == 0
        }
        _refresh(due_layers if tick else layers, digests, tables, now + elapsed)
    return reduce(
        DataFrame.union, (_layer_extent(name, layer) for name, layer in layers.items())
    )
