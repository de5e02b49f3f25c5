"""Great-circle distances and planar geometry on arrays of ``[x, y]`` points.

These functions take and return Spark SQL expression strings. This keeps formulas readable, lets them nest inside
array lambdas, and takes a single JVM call instead of one per operator.
"""

EARTH_RADIUS_M = 6371008.8
METRES_PER_MILE = 1609.344


def distance_m(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return the great-circle distance in metres, using the haversine formula."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    return f"({2 * EARTH_RADIUS_M}D * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2))"


def segments(points: str) -> str:
    """Return the line segments between consecutive points, as structs of x1, y1, x2, y2."""
    count = f"greatest(size({points}) - 1, 0)"
    return f"""zip_with(slice({points}, 1, {count}), slice({points}, 2, {count}),
                        (a, b) -> struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2))"""


def path_length_m(points: str) -> str:
    """Return the great-circle length in metres of a polyline of ``[lon, lat]`` points."""
    return f"aggregate({segments(points)}, 0D, (total, s) -> total + {distance_m('s.x1', 's.y1', 's.x2', 's.y2')})"


def densify(points: str, max_length: float) -> str:
    """Split each segment of a polyline into equal subsegments no longer than `max_length`."""
    # The epsilon stops floating-point error from rounding exactly n subsegments up to n + 1.
    num_parts = f"greatest(ceil(hypot(s.x2 - s.x1, s.y2 - s.y1) / {float(max_length)}D - 1e-9), 1)"
    starts = "transform(sequence(0, n - 1), i -> array(s.x1 + (s.x2 - s.x1) * i / n, s.y1 + (s.y2 - s.y1) * i / n))"
    subdivided = f"transform({segments(points)}, s -> transform(array({num_parts}), n -> {starts})[0])"
    return f"concat(flatten({subdivided}), slice({points}, -1, 1))"


def bounds(points: str) -> str:
    """Return the bounding box as a struct of x_low, x_high, y_low, y_high."""
    xs, ys = (f"transform({points}, p -> p[{axis}])" for axis in (0, 1))
    return f"""struct(array_min({xs}) AS x_low, array_max({xs}) AS x_high,
                      array_min({ys}) AS y_low, array_max({ys}) AS y_high)"""


def mean_point(points: str) -> str:
    x, y = (
        f"aggregate({points}, 0D, (total, p) -> total + p[{axis}]) / size({points})"
        for axis in (0, 1)
    )
    return f"array({x}, {y})"


def close_ring(ring: str) -> str:
    """Append the first point to `ring` unless it is already closed."""
    return f"if({ring}[0] = element_at({ring}, -1), {ring}, concat({ring}, slice({ring}, 1, 1)))"


def edge_straddles_y(edge: str, y: str) -> str:
    """Check whether `edge` crosses the horizontal line at `y`. A crossing at a shared vertex counts only once."""
    return f"(({edge}.y1 > {y}) != ({edge}.y2 > {y}))"


def x_intercept_at(edge: str, y: str) -> str:
    """Return the x coordinate of the line through `edge` at `y`, or null for a horizontal edge."""
    return f"({edge}.x1 + try_divide(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1), {edge}.y2 - {edge}.y1))"


def point_in_polygon(x: str, y: str, edges: str) -> str:
    """Check whether a point is inside a polygon by casting a ray east and applying the even-odd rule.

    `edges` only needs to contain the ring's edges whose vertical range includes `y`.
    """
    return f"(size(filter({edges}, e -> {edge_straddles_y('e', y)} AND {x} < {x_intercept_at('e', y)})) % 2 = 1)"


def segments_intersect(a: str, b: str) -> str:
    """Check whether two segments cross, i.e. the endpoints of each lie on opposite sides of the other."""

    def separates_endpoints(segment: str, other: str) -> str:
        is_left = "(({s}.x2 - {s}.x1) * ({o}.y{end} - {s}.y1) > ({o}.x{end} - {s}.x1) * ({s}.y2 - {s}.y1))"
        return " != ".join(
            is_left.format(s=segment, o=other, end=end) for end in (1, 2)
        )

    return f"({separates_endpoints(a, b)} AND {separates_endpoints(b, a)})"


def squared_distance_to_segment(x: str, y: str, segment: str) -> str:
    """Return the squared Euclidean distance from a point to the nearest point on `segment`."""
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    px = f"({x} - {segment}.x1)"
    py = f"({y} - {segment}.y1)"
    qx = f"({x} - {segment}.x2)"
    qy = f"({y} - {segment}.y2)"
    return f"""CASE WHEN {px} * {dx} + {py} * {dy} <= 0 THEN {px} * {px} + {py} * {py}
                    WHEN {qx} * {dx} + {qy} * {dy} >= 0 THEN {qx} * {qx} + {qy} * {qy}
                    ELSE pow({px} * {dy} - {py} * {dx}, 2) / ({dx} * {dx} + {dy} * {dy}) END"""


def squared_distance_to_interval(value: str, low: str, high: str) -> str:
    """Return the squared distance from `value` to the interval [`low`, `high`]."""
    return f"pow(greatest({low} - {value}, {value} - {high}, 0D), 2)"
