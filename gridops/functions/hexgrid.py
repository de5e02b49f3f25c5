"""Hexagonal grid over unprojected longitude/latitude degrees. Columns are passed by name.

A cell is a struct of integer axial coordinates q and r. Given the level's spacing s, its centre is at longitude
``s * (q + r / 2)`` and latitude ``s * r * sqrt(3) / 2``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.functions.geo import segments, edge_straddles_y, x_intercept_at

# Distance in degrees between the centres of adjacent cells, by level.
CELL_SPACING = {5: 0.14, 6: 0.053, 7: 0.02}
COARSE_LEVEL, FINE_LEVEL = 5, 7


def _spacing(level: int) -> tuple[str, str]:
    """Return the horizontal and vertical spacing of cell centres as SQL literals."""
    if level not in CELL_SPACING:
        raise ValueError(
            f"unknown cell level {level}; choose from {list(CELL_SPACING)}"
        )
    return f"{CELL_SPACING[level]}D", f"{CELL_SPACING[level] * math.sqrt(3) / 2}D"


def point_to_cell(lon: str, lat: str, level: int) -> Column:
    return F.expr(cell_of_sql(lon, lat, level))


def cell_of_sql(lon: str, lat: str, level: int) -> str:
    """Return SQL for the cell with the nearest centre, which is in the row directly below or above the point."""
    width, height = _spacing(level)

    def nearest_in_row(r: str) -> tuple[str, str]:
        q = f"floor({lon} / {width} - {r} / 2 + 0.5D)"
        squared_distance = f"pow({lon} - {width} * ({q} + {r} / 2), 2) + pow({lat} - {height} * {r}, 2)"
        return f"struct({q} AS q, {r} AS r)", squared_distance

    cell_below, sq_dist_below = nearest_in_row(f"floor({lat} / {height})")
    cell_above, sq_dist_above = nearest_in_row(f"(floor({lat} / {height}) + 1)")
    return f"if({sq_dist_below} <= {sq_dist_above}, {cell_below}, {cell_above})"


def cell_id_sql(cell: str, level: int) -> str:
    return f"concat_ws(':', {level:d}, {cell}.q, {cell}.r)"


def cell_id(cell: str, level: int) -> Column:
    """Format a cell as a string id, such as ``7:-12:340``."""
    return F.expr(cell_id_sql(cell, level))


def cell_centre_sql(cell: str, level: int) -> tuple[str, str]:
    width, height = _spacing(level)
    return f"{width} * ({cell}.q + {cell}.r / 2)", f"{height} * {cell}.r"


def cell_centre(cell: str, level: int) -> tuple[Column, Column]:
    """Return the longitude and latitude of a cell's centre."""
    lon, lat = cell_centre_sql(cell, level)
    return F.expr(lon), F.expr(lat)


def cell_outline(cell: str, level: int) -> Column:
    return F.expr(cell_outline_sql(cell, level))


def cell_outline_sql(cell: str, level: int) -> str:
    """Return SQL for a cell's boundary as a closed, counter-clockwise ring of ``[lon, lat]`` vertices."""
    lon, lat = cell_centre_sql(cell, level)
    radius = f"{CELL_SPACING[level] / math.sqrt(3)}D"
    vertex = f"array({lon} + {radius} * cos(radians(angle)), {lat} + {radius} * sin(radians(angle)))"
    return f"transform(array(30, 90, 150, 210, 270, 330, 30), angle -> {vertex})"


def cell_ids_inside(ring: str, level: int) -> Column:
    """Return the ids of the cells whose centre is inside a closed ring, ordered by q, then r.

    Uses a scanline fill: each row of centres is intersected with the ring once, and the cells between each pair of
    crossings are emitted. The cost scales with the output size, as centres are not tested against every edge.
    """
    width, height = _spacing(level)
    y = f"({height} * r)"
    first_q_past_edge = f"ceil({x_intercept_at('e', y)} / {width} - r / 2)"
    crossings = f"sort_array(transform(filter(edges, e -> {edge_straddles_y('e', y)}), e -> {first_q_past_edge}))"
    span = "if(i % 2 = 0 AND q < cuts[i + 1], sequence(q, cuts[i + 1] - 1), array())"
    interior_qs = f"flatten(transform(cuts, (q, i) -> {span}))"
    row_cells = f"transform(transform(array({crossings}), cuts -> {interior_qs})[0], q -> struct(q, r))"
    rows = f"sequence(floor(array_min(edges.y1) / {height}), ceil(array_max(edges.y1) / {height}))"
    cells = f"transform(array({segments(ring)}), edges -> flatten(transform({rows}, r -> {row_cells})))[0]"
    return F.expr(
        f"transform(sort_array({cells}), cell -> {cell_id_sql('cell', level)})"
    )
