"""SQL table functions for the map layers and worst-hit storm assets that always read the current data.

A DataFrame-backed view keeps its initial file listing. These functions are SQL text over the table paths, so
Spark refreshes the listing on every call. They share expressions with the equivalent DataFrame jobs.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from gridops.functions.geo import path_length_m
from gridops.functions.hexgrid import (
    FINE_LEVEL,
    cell_id_sql,
    cell_of_sql,
    cell_outline_sql,
)
from gridops.functions.numbers import lenient_double
from gridops.functions.timestamps import parse_iso_time, time_literal
from gridops.operators.containment import points_in_zones_sql
from gridops.plans.fleet.events import valid_coordinates_sql
from gridops.plans.weather.zones import (
    HAS_OUTLINE,
    POLYGON_COLOUR,
    WORST_HIT_LIMITS,
    ZONE_FIELDS,
)
from gridops.sources.schemas import OUTAGE_GASP
from gridops.timeframe import HOUR

# Returns the SQL for a named table, optionally filtered to events `between` two timestamps.
TableSql = Callable[..., str]

# The top N is first computed within this many hash buckets, so that no single task ranks all assets.
_RANKING_BUCKETS = 256


def define_functions(spark: SparkSession, queries: Mapping[str, str]) -> None:
    """Register each query as a temporary table function under its signature, replacing any existing definition."""
    for signature, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {query}"
        )


def layer_queries(table_sql: TableSql, now: datetime) -> dict[str, str]:
    """Return SQL for `service_area_cells` by status, `vehicle_positions`, `vehicle_tracks` and `latest_storm_zones`."""
    weather_sql = f"""
        SELECT frame_id, zone_index, frame_time, intensity_level, rain_rate AS rainfall_rate,
               {POLYGON_COLOUR} AS polygon_color, ring
        FROM ({_latest_zones_sql(table_sql)})"""
    return {
        "healthy_cells()": _cells_sql(table_sql, now, "healthy", "ANTI"),
        "outage_cells()": _cells_sql(table_sql, now, "outage", "SEMI"),
        "vehicles()": _vehicles_sql(table_sql),
        "tracks()": _tracks_sql(table_sql, now),
        "weather()": weather_sql,
    }


def storm_queries(table_sql: TableSql) -> dict[str, str]:
    """Return SQL for ``storm_transformers(n)`` and ``storm_feeders(n)``: the top N rows of `storm_affected_assets`."""
    return {
        f"storm_{asset_type}s(n INT DEFAULT {limit})": _worst_hit_sql(
            table_sql, asset_type
        )
        for asset_type, limit in WORST_HIT_LIMITS.items()
    }


def worst_hit_queries(table_sql: TableSql) -> dict[str, str]:
    """Return SQL for ``worst_hit_transformers(n)`` and ``worst_hit_feeders(n)``: the top N asset IDs and rain rates."""
    return {
        f"worst_hit_{asset_type}s(n INT DEFAULT {limit})": (
            f"SELECT asset_id AS {asset_type}_id, rain_rate FROM ({_worst_hit_sql(table_sql, asset_type)})"
        )
        for asset_type, limit in WORST_HIT_LIMITS.items()
    }


def _cells_sql(table_sql: TableSql, now: datetime, status: str, join_type: str) -> str:
    outage_meters_sql = f"""
        SELECT meter_id FROM (
            SELECT meter_id, event_time, power_outage FROM {table_sql("meter_readings")}
            UNION ALL
            SELECT meter_id, event_time, true FROM {table_sql("meter_alerts")} WHERE message_type = '{OUTAGE_GASP}')
        WHERE power_outage IS NOT NULL AND event_time <= {time_literal(now)}
        GROUP BY meter_id HAVING max(if(power_outage, event_time, NULL)) = max(event_time)"""
    return f"""
        SELECT {cell_id_sql("cell", FINE_LEVEL)} AS cell_id, '{status}' AS cell_status, count(*) AS meter_count,
               {cell_outline_sql("cell", FINE_LEVEL)} AS polygon
        FROM (SELECT {cell_of_sql("longitude", "latitude", FINE_LEVEL)} AS cell
              FROM {table_sql("meters")} LEFT {join_type} JOIN ({outage_meters_sql}) USING (meter_id))
        GROUP BY cell"""


def _valid_positions_sql(events_sql: str) -> str:
    parsed_coords = ", ".join(
        f"{lenient_double(name)} AS {name}" for name in ("lat", "lon")
    )
    return f"(SELECT * FROM (SELECT * EXCEPT (lat, lon), {parsed_coords} FROM {events_sql}) WHERE {valid_coordinates_sql('lat', 'lon')})"


def _vehicles_sql(table_sql: TableSql) -> str:
    return f"""
        SELECT vehicle_id, event_time, lat, lon, get(driver_id, 0) AS driver_id,
               {lenient_double("vehicle_speed")} AS vehicle_speed, {lenient_double("fuel_level")} AS fuel_level
        FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, telemetry_id DESC) AS age
              FROM {_valid_positions_sql(table_sql("vehicle_telemetry"))})
        WHERE age = 1"""


def _tracks_sql(table_sql: TableSql, now: datetime) -> str:
    recent_telemetry_sql = table_sql(
        "vehicle_telemetry", between=(time_literal(now - HOUR), time_literal(now))
    )
    sorted_positions = (
        "sort_array(collect_set(struct(event_time, telemetry_id, lon, lat)))"
    )
    return f"""
        SELECT *, {path_length_m("points")} AS length_m FROM (
            SELECT vehicle_id, journey_id, min(first_time) AS start_time, max(last_time) AS end_time,
                   int(sum(size(piece))) AS point_count,
                   flatten(sort_array(collect_list(struct(first_time, piece))).piece) AS points
            FROM (SELECT vehicle_id, journey_id, min(event_time) AS first_time, max(event_time) AS last_time,
                         transform({sorted_positions}, fix -> array(fix.lon, fix.lat)) AS piece
                  FROM {_valid_positions_sql(recent_telemetry_sql)} GROUP BY vehicle_id, journey_id, unix_millis(event_time) DIV 100)
            GROUP BY vehicle_id, journey_id)"""


def _latest_zones_sql(table_sql: TableSql) -> str:
    frame_time = parse_iso_time("props.frame_time")
    frames_sql = f"(SELECT frame_id, {frame_time} AS frame_time, features FROM {table_sql('weather_frames')})"
    return f"""
        SELECT frame_id, frame_time, zone_index, {", ".join(ZONE_FIELDS)}
        FROM (SELECT frame_id, frame_time, any_value(features) AS features FROM {frames_sql}
              WHERE frame_time = (SELECT max(frame_time) FROM {frames_sql}) GROUP BY frame_id, frame_time)
        LATERAL VIEW posexplode(features) AS zone_index, feature
        WHERE {HAS_OUTLINE}"""


def _worst_hit_sql(table_sql: TableSql, asset_type: str) -> str:
    locations_sql = f"SELECT transformer_id, feeder_id, longitude AS lon, latitude AS lat FROM {table_sql('transformers')}"
    assets_sql = f"""
        SELECT '{asset_type}' AS asset_type, {asset_type}_id AS asset_id, max(rain_rate) AS rain_rate,
               count(DISTINCT transformer_id) AS affected_transformers
        FROM ({points_in_zones_sql(locations_sql, _latest_zones_sql(table_sql))}) GROUP BY {asset_type}_id"""
    severity_order = "ORDER BY rain_rate DESC NULLS LAST, asset_id"
    bucket_rank = f"row_number() OVER (PARTITION BY pmod(hash(asset_id), {_RANKING_BUCKETS}) {severity_order})"
    return f"""
        SELECT * FROM (
            SELECT * EXCEPT (place), row_number() OVER (PARTITION BY asset_type {severity_order}) AS asset_rank
            FROM (SELECT *, {bucket_rank} AS place FROM ({assets_sql})) WHERE place <= n)
        WHERE asset_rank <= n"""
