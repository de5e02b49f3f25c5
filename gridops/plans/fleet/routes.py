"""Load and densify planned routes, and measure how far trucks deviate from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import evaluate_once
from gridops.functions.geo import (
    bounds,
    densify,
    mean_point,
    segments,
    squared_distance_to_segment,
    squared_distance_to_interval,
)
from gridops.operators.skew import join_dimension
from gridops.plans.fleet.events import filter_valid_positions
from gridops.session import cached, checkpoint, resolve_output_dir
from gridops.sources.geo_files import current_routes, parse_route_files, rejected_files
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables, read_text_files

# Maximum segment length of a densified route (about 20 m) and the off-route threshold (about 100 m).
MAX_SEGMENT_DEGREES = 0.0002
OFF_ROUTE_DEGREES = 0.001
# A truck's ID is this prefix followed by its route ID.
TRUCK_PREFIX = "Truck"

_LEG_SEGMENTS = 16


def _explode_route_points(routes_df: DataFrame, *columns: Column | str) -> DataFrame:
    projected_df = routes_df.select("route_id", "points", *columns)
    exploded_df = projected_df.select(
        "*", F.posexplode("points").alias("point_index", "point")
    )
    lat = F.col("point")[0].alias("lat")
    lon = F.col("point")[1].alias("lon")
    return exploded_df.select(
        "route_id", "point_index", lat, lon, *projected_df.columns[2:]
    )


def route_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load route files into the `route_points` table and record unparseable files in `rejected_route_files`.

    Files are read from `files_dir` if given, otherwise from the `route_files` table.
    """
    files_df = (
        read_text_files(spark, files_dir)
        if files_dir
        else Tables(spark, data_dir).spread("route_files")
    )
    routes_dir = resolve_output_dir(spark, output_dir, "routes")
    points_table = OverwriteTable(spark, f"{routes_dir}/route_points")
    with cached(parse_route_files(files_df)) as parsed_df:
        points_table.replace(
            _explode_route_points(
                current_routes(parsed_df),
                "file_name",
                F.size("points").alias("point_count"),
            )
        )
        OverwriteTable(spark, f"{routes_dir}/rejected_route_files").replace(
            rejected_files(parsed_df)
        )
    return points_table.read()


def route_densify(
    spark: SparkSession,
    data_dir: str,
    *,
    max_degrees: float = MAX_SEGMENT_DEGREES,
    output_dir: str | None = None,
) -> DataFrame:
    """Interpolate points along each route for smooth playback, and write the routes to `dense_routes` as JSON Lines.

    Returns the saved points. A rerun overwrites the previous output.
    """
    if max_degrees <= 0:
        raise ValueError("the greatest segment length must be positive")
    routes_df = current_routes(
        parse_route_files(Tables(spark, data_dir).spread("route_files"))
    )
    densified_df = routes_df.selectExpr(
        "route_id",
        f"coalesce(centroid_coordinates, {mean_point('points')}) AS centroid_coordinates",
        f"{densify('points', max_degrees)} AS points",
    ).withColumn("total_points", F.size("points"))
    table = OverwriteTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'routes')}/dense_routes"
    )
    table.replace(densified_df, file_format="json")
    return _explode_route_points(
        spark.read.schema(densified_df.schema).json(table.path), "total_points"
    )


def _with_legs(routes_df: DataFrame) -> DataFrame:
    """Replace `points` with `legs`, chunks of segments with bounding boxes. A single point is a zero-length segment."""
    chunks_sql = f"transform(sequence(1, size(points) - 1, {_LEG_SEGMENTS}), i -> slice(points, i, {_LEG_SEGMENTS + 1}))"
    legs_sql = f"transform({chunks_sql}, run -> struct(run[0] AS start, {bounds('run')} AS box, {segments('run')} AS segments))"
    padded_df = routes_df.withColumn(
        "points", F.expr("if(size(points) > 1, points, points || points)")
    )
    return padded_df.selectExpr("* EXCEPT (points)", f"{legs_sql} AS legs")


def _route_deviations(events_df: DataFrame) -> DataFrame:
    """Compute each event's exact distance to the route polyline in its `legs` column.

    The distance to the nearest leg start is an upper bound, so legs whose bounding box is farther away are pruned.
    """
    upper_bound_sql = "array_min(transform(legs, leg -> pow(lat - leg.start[0], 2) + pow(lon - leg.start[1], 2)))"
    bbox_sq_distance_sql = f"{squared_distance_to_interval('lat', 'box.x_low', 'box.x_high')} + {squared_distance_to_interval('lon', 'box.y_low', 'box.y_high')}"
    return (
        events_df.withColumn("bound", evaluate_once(F.expr(upper_bound_sql)))
        .select("*", F.inline("legs"))
        .filter(f"{bbox_sq_distance_sql} <= bound")
        .withColumn("segment", F.explode("segments"))
        .groupBy("telemetry_id", "vehicle_id", "route_id", "lat", "lon")
        .agg(
            F.expr(
                f"sqrt(min({squared_distance_to_segment('lat', 'lon', 'segment')})) AS deviation"
            )
        )
    )


def route_deviation(
    spark: SparkSession, data_dir: str, *, off_route_degrees: float = OFF_ROUTE_DEGREES
) -> DataFrame:
    """Return each truck's deviation from its planned route, in degrees, and its count of off-route events."""
    tables = Tables(spark, data_dir)
    driven_routes_df = (
        current_routes(parse_route_files(tables.spread("route_files")))
        .select(
            F.concat(F.lit(TRUCK_PREFIX), "route_id").alias("vehicle_id"),
            "route_id",
            "points",
        )
        .join(tables["vehicle_telemetry"].select("vehicle_id").distinct(), "vehicle_id")
    )
    routes_df = checkpoint(_with_legs(driven_routes_df))
    events_df = filter_valid_positions(
        tables["vehicle_telemetry"].select("telemetry_id", "vehicle_id", "lat", "lon")
    ).distinct()
    deviation = F.col("deviation")
    return (
        _route_deviations(
            join_dimension(
                events_df,
                routes_df,
                "vehicle_id",
                spread_by="telemetry_id",
                how="inner",
            )
        )
        .groupBy("vehicle_id", "route_id")
        .agg(
            F.count("*").alias("event_count"),
            F.avg(deviation).alias("avg_deviation"),
            F.max(deviation).alias("max_deviation"),
            F.count_if(deviation > off_route_degrees).alias("off_route_events"),
        )
    )
