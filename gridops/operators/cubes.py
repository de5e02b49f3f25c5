"""A 3D grid of cubes, used as a spatial join key for geographic positions.

Positions (`lon`, `lat`) are mapped to points (`x`, `y`, `z`) on the unit sphere. Euclidean distance there
orders pairs the same way as great-circle distance, and the poles and antimeridian need no special handling.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridops.functions.geo import EARTH_RADIUS_M

AXES = ("x", "y", "z")
# Added to every bound so that rounding error cannot exclude a neighbour that lies exactly on it.
EPSILON = 1e-12

# The grid origin lies outside the sphere, so a single large enough cube can contain the whole sphere.
_ORIGIN = -1.25


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a Euclidean distance on the unit sphere."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def with_xyz(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
        "sin(radians(lat)) AS z",
    )


def _axis_index_sql(coordinate: str, side: float | str) -> str:
    return f"floor(({coordinate} - ({_ORIGIN}D)) / {side if isinstance(side, str) else f'{side}D'})"


def cube_id(side: float | str) -> Column:
    """Return the id of the cube that contains each row's point. `side` is a side length or a column of side lengths."""
    return F.expr(
        f"concat_ws(':', {', '.join(_axis_index_sql(axis, side) for axis in AXES)})"
    )


def group_by_side_and_cube(df: DataFrame, sides: Sequence[float]) -> GroupedData:
    """Group rows by `side` and cube, to measure density at several grid resolutions in one pass."""
    return df.withColumn("side", F.explode(F.lit(np.array(sides)))).groupBy(
        "side", cube_id("side")
    )


def explode_nearby_cubes(
    df: DataFrame, min_corner: str, max_corner: str, radius: float, side: float
) -> DataFrame:
    """Replicate each row for every `cube` within `radius` of the box between the structs `min_corner` and `max_corner`."""
    margin = f"{radius + EPSILON}D"
    for axis in AXES:
        first = _axis_index_sql(f"{min_corner}.{axis} - {margin}", side)
        last = _axis_index_sql(f"{max_corner}.{axis} + {margin}", side)
        df = df.withColumn(
            f"cube_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
    return df.selectExpr(
        "* EXCEPT (cube_x, cube_y, cube_z)",
        "concat_ws(':', cube_x, cube_y, cube_z) AS cube",
    )
