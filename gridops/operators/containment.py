"""Spatial joins of points and lines with polygons.

Both sides are keyed by grid tile, so the join is an equi-join that compares only nearby geometries.
In each tile, a polygon keeps only the edges that overlap that row of tiles, which is all that the exact
test needs. Skewed tiles are split across several tasks.

Zones have a closed `ring` of ``[lon, lat]`` points; their other columns pass through.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.geo import (
    segments_intersect,
    point_in_polygon,
    segments,
    x_intercept_at,
)
from gridops.functions.timestamps import bin_index
from gridops.operators.skew import salted_join, skew_join

TILE_DEGREES = 0.0625

_ZONES_PER_TILE = 50
_SQL_SALT_BUCKETS = 32
_TILE_KEYS = ["square_x", "square_y"]
_ZONE_PIECE_COLUMNS = [*_TILE_KEYS, "edges", "west", "east", "south", "north"]
_CONTAINS_POINT_SQL = f"lon >= west AND lon <= east AND lat >= south AND lat <= north AND {point_in_polygon('lon', 'lat', 'edges')}"


def _tile_index_sql(degrees: str) -> str:
    """Return SQL for a coordinate's tile index, clamping out-of-range values to bound the number of tiles per shape."""
    return f"int(floor(least(greatest({degrees}, -181D), 181D) / {TILE_DEGREES}D))"


def _explode_tiles_sql(from_degrees: str, to_degrees: str) -> str:
    return f"explode(sequence({_tile_index_sql(from_degrees)}, {_tile_index_sql(to_degrees)}))"


def _explode_tiles(from_degrees: str, to_degrees: str) -> Column:
    return F.expr(_explode_tiles_sql(from_degrees, to_degrees))


_EDGE_OVERLAPS_ROW_SQL = f"{_tile_index_sql('least(e.y1, e.y2)')} <= square_y AND square_y <= {_tile_index_sql('greatest(e.y1, e.y2)')}"
# Applied in order, these projections split each zone into one row per tile.
_ZONE_SPLIT_PROJECTIONS = (
    ["*", f"explode(array({segments('ring')})) AS outline"],
    [
        "* EXCEPT (ring)",
        "array_min(outline.y1) AS south",
        "array_max(outline.y1) AS north",
    ],
    ["*", f"{_explode_tiles_sql('south', 'north')} AS square_y"],
    [
        "* EXCEPT (outline)",
        f"explode(array(filter(outline, e -> {_EDGE_OVERLAPS_ROW_SQL}))) AS edges",
    ],
    [
        "*",
        "array_min(edges.x1 || edges.x2) AS west",
        "array_max(edges.x1 || edges.x2) AS east",
    ],
    ["*", f"{_explode_tiles_sql('west', 'east')} AS square_x"],
)
_POINT_TILE_EXPRS = [
    "*",
    f"{_tile_index_sql('lon')} AS square_x",
    f"{_tile_index_sql('lat')} AS square_y",
]


def _split_zones_by_tile(zones: DataFrame) -> DataFrame:
    return reduce(
        lambda df, exprs: df.selectExpr(*exprs), _ZONE_SPLIT_PROJECTIONS, zones
    )


def _with_tile_keys(points: DataFrame) -> DataFrame:
    return points.selectExpr(*_POINT_TILE_EXPRS)


def points_in_zones_sql(points_query: str, zones_query: str) -> str:
    """Build `points_in_zones` from two SQL queries. All tiles are salted equally, so it suits a single snapshot of zones."""

    def build_select(query: str, columns: list[str]) -> str:
        return f"SELECT {', '.join(columns)} FROM ({query})"

    tiled_points = build_select(
        points_query,
        [*_POINT_TILE_EXPRS, f"pmod(hash(*), {_SQL_SALT_BUCKETS}) AS salt"],
    )
    tiled_zones = reduce(
        build_select,
        [
            *_ZONE_SPLIT_PROJECTIONS,
            ["*", f"explode(sequence(0, {_SQL_SALT_BUCKETS - 1})) AS salt"],
        ],
        zones_query,
    )
    return f"SELECT * FROM ({tiled_points}) JOIN ({tiled_zones}) USING ({', '.join(_TILE_KEYS)}, salt) WHERE {_CONTAINS_POINT_SQL}"


def points_in_zones(
    points: DataFrame, point_id_col: str, zones: DataFrame
) -> DataFrame:
    """Return one row per point (`lon`, `lat`) and zone that contains it."""
    candidates = skew_join(
        _with_tile_keys(points),
        _split_zones_by_tile(zones),
        _TILE_KEYS,
        point_id_col,
        partners=_ZONES_PER_TILE,
    )
    return candidates.filter(_CONTAINS_POINT_SQL).drop(*_ZONE_PIECE_COLUMNS)


def events_in_zones(
    events: DataFrame,
    event_id_col: str,
    zones: DataFrame,
    slot: timedelta,
    num_salts: int | None = None,
) -> DataFrame:
    """Return one row per event (`lon`, `lat`, `event_time`) and zone that contained it at that time.

    A zone is valid from `valid_from` to `valid_to`, inclusive. The join key includes a time bucket of length
    `slot`, ideally about as long as a zone is valid. Stream-stream joins require a fixed `num_salts`.
    """
    time_buckets = F.sequence(
        bin_index("valid_from", slot), bin_index("valid_to", slot)
    )
    tiled_events = _with_tile_keys(events).withColumn(
        "time_slot", bin_index("event_time", slot)
    )
    tiled_zones = _split_zones_by_tile(zones).withColumn(
        "time_slot", F.explode(time_buckets)
    )
    join_keys = [*_TILE_KEYS, "time_slot"]
    if num_salts:
        candidates = salted_join(
            tiled_events, tiled_zones, join_keys, event_id_col, num_salts
        )
    else:
        candidates = skew_join(
            tiled_events, tiled_zones, join_keys, event_id_col, partners=_ZONES_PER_TILE
        )
    matches = candidates.filter(
        f"valid_from <= event_time AND event_time <= valid_to AND {_CONTAINS_POINT_SQL}"
    )
    return matches.drop(*_ZONE_PIECE_COLUMNS, "time_slot")


def lines_intersecting_zones(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per distinct line (`points`) and zone that it intersects.

    A segment intersects a zone if it starts inside or crosses its boundary. It is keyed only by the tiles
    that it passes through, so a long diagonal is not replicated across its whole bounding box.
    """
    bottom = f"(square_y * {TILE_DEGREES}D)"
    top = f"((square_y + 1) * {TILE_DEGREES}D)"
    row_entry_x = f"if(least(s.y1, s.y2) < {bottom}, {x_intercept_at('s', bottom)}, if(s.y1 <= s.y2, s.x1, s.x2))"
    row_exit_x = f"if(greatest(s.y1, s.y2) > {top}, {x_intercept_at('s', top)}, if(s.y1 <= s.y2, s.x2, s.x1))"
    tiled_segments = (
        lines.selectExpr("* EXCEPT (points)", f"explode({segments('points')}) AS s")
        .withColumn("square_y", _explode_tiles("s.y1", "s.y2"))
        .withColumn("square_x", _explode_tiles(row_entry_x, row_exit_x))
    )
    starts_inside = f"{_tile_index_sql('s.y1')} = square_y AND {point_in_polygon('s.x1', 's.y1', 'edges')}"
    return (
        skew_join(
            tiled_segments,
            _split_zones_by_tile(zones),
            _TILE_KEYS,
            "s",
            partners=_ZONES_PER_TILE,
        )
        .filter(
            f"{starts_inside} OR exists(edges, e -> {segments_intersect('s', 'e')})"
        )
        .drop(*_ZONE_PIECE_COLUMNS, "s")
        .distinct()
    )
