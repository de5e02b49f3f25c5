"""Simplify a polyline to the minimum number of vertices within a distance tolerance.

A shortcut is valid if every point it skips is within tolerance of both the ray from its start and the ray from its end.
The feasible directions form a wedge that narrows monotonically, so all shortcuts from a vertex are found in a single
sweep (Chan and Chin, 1996). The optimal polyline is a shortest path over the valid shortcuts (Imai and Iri, 1988).

A vertex may carry a `shadow`: up to four points bounding the points after it that an earlier pass removed. Shortcuts
must also stay within tolerance of these, so a polyline can be simplified repeatedly without accumulating error.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridops.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SIMPLIFIED_POINTS_SCHEMA = "array<struct<place: int, shadow: array<double>>>"
_START_VERTEX_BATCH_SIZE = 64


def simplify_polyline(points: Column, tolerance: float, compute_bounds: bool) -> Column:
    """Return the index (`place`) and new bounding points (`shadow`) of each retained vertex.

    The endpoints are always retained, and `shadow` is empty unless `compute_bounds` is set. Each element of `points`
    is an array of x and y followed by the coordinates of its bounding points. Runtime is quadratic in the point count.
    """
    result_type = to_arrow_type(DataType.fromDDL(_SIMPLIFIED_POINTS_SCHEMA))

    def simplify(line: pa.ListArray) -> list[dict]:
        coords = line.flatten().to_numpy().view(complex)
        vertex_idx = (line.offsets.to_numpy()[:-1] - line.offsets[0].as_py()) // 2
        retained_idx = _shortest_path(_valid_shortcuts(coords, vertex_idx, tolerance))
        spans = pairwise([*vertex_idx[retained_idx], len(coords)])
        span_bounds = (
            _bounding_points(coords[start + 1 : end]) if compute_bounds else []
            for start, end in spans
        )
        return [
            {"place": index, "shadow": bounds}
            for index, bounds in zip(retained_idx, span_bounds)
        ]

    def simplify_batch(lines: pa.Array) -> pa.Array:
        return pa.array([simplify(line.values) for line in lines], result_type)

    return F.arrow_udf(simplify_batch, _SIMPLIFIED_POINTS_SCHEMA)(points)


def _valid_shortcuts(
    coords: np.ndarray, vertex_idx: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return an adjacency matrix: [i, j] is true if i < j and all `coords` between are within tolerance of i-j."""
    backward = _rays_within_tolerance(
        coords[::-1], len(coords) - 1 - vertex_idx[::-1], tolerance
    )
    return (
        _rays_within_tolerance(coords, vertex_idx, tolerance) & backward[::-1, ::-1].T
    )


def _rays_within_tolerance(
    coords: np.ndarray, vertex_idx: np.ndarray, tolerance: float
) -> np.ndarray:
    is_valid = np.eye(len(vertex_idx), k=1, dtype=bool)
    for first in range(0, len(vertex_idx), _START_VERTEX_BATCH_SIZE):
        start_idx = vertex_idx[first : first + _START_VERTEX_BATCH_SIZE, None]
        target_idx = np.arange(vertex_idx[first], len(coords))
        vectors = coords[target_idx] - coords[start_idx]
        distance = np.abs(vectors)
        constrains = (distance > tolerance) & (target_idx > start_idx)
        # Measure bearings from the first point that constrains the wedge, so angles inside it never wrap around.
        bearing = np.angle(
            vectors
            * np.take_along_axis(
                vectors, constrains.argmax(axis=1, keepdims=True), 1
            ).conj()
        )
        half_angle = np.where(
            constrains, np.arcsin(tolerance / np.maximum(distance, tolerance)), np.inf
        )
        low = np.maximum.accumulate(bearing - half_angle, axis=1)
        high = np.minimum.accumulate(bearing + half_angle, axis=1)
        in_wedge = (
            (low <= bearing) & (bearing <= high) & ((distance > 0) | np.isinf(low))
        )
        is_valid[first : first + _START_VERTEX_BATCH_SIZE, first:] |= in_wedge[
            :, vertex_idx[first:] - vertex_idx[first]
        ]
    return np.triu(is_valid, 1)


def _shortest_path(adjacency: np.ndarray) -> list[int]:
    """Return the shortest path from the first vertex to the last, breaking ties in favour of earlier vertices."""
    hops = np.zeros(len(adjacency), int)
    next_vertex = np.zeros(len(adjacency), int)
    for vertex in reversed(range(len(adjacency) - 1)):
        successors = np.flatnonzero(adjacency[vertex])
        next_vertex[vertex] = successors[hops[successors].argmin()]
        hops[vertex] = hops[next_vertex[vertex]] + 1
    path = [0]
    while hops[path[-1]]:
        path.append(int(next_vertex[path[-1]]))
    return path


def _bounding_points(coords: np.ndarray) -> np.ndarray:
    """Return the corners of an oriented bounding box of `coords`, or the points themselves if there are at most four."""
    if len(coords) <= 4:
        return coords.view(float)
    origin = coords[np.abs(coords - coords[0]).argmax()]
    direction = np.exp(1j * np.angle(coords[np.abs(coords - origin).argmax()] - origin))
    rotated = (coords - origin) / direction
    x_bounds, y_bounds = (
        (values.min(), values.max()) for values in (rotated.real, rotated.imag)
    )
    return (
        origin
        + direction * np.array([complex(x, y) for x in x_bounds for y in y_bounds])
    ).view(float)
