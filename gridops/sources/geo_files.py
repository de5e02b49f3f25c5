"""Parsers for route files and transmission line files.

Both take a DataFrame with `file_name` and `file_text` columns and parse each file in the task that reads it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridops.functions.common import evaluate_once
from gridops.functions.lenient_json import (
    RawJson,
    decode_json_string,
    parse_array,
    parse_object,
)
from gridops.operators.ordering import latest_per_key
from gridops.sources.schemas import DOUBLE, LONG, POINTS, STRING, struct

_ROUTE_SCHEMA = struct(
    route_id=STRING, centroid_coordinates=ArrayType(DOUBLE), points=POINTS
)

_LINE_COLLECTION_SCHEMA = struct(
    features=ArrayType(
        struct(
            geometry=struct(type=STRING, coordinates=RawJson()),
            properties=struct(
                OBJECTID=LONG, TYPE=STRING, VOLTAGE=DOUBLE, VOLT_CLASS=STRING
            ),
        )
    )
)


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the names of the files that failed to parse."""
    return parsed_df.filter(F.col("content").isNull()).select("file_name")


def parse_route_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's routes into `content`. A file is a JSON array of routes, optionally double-encoded."""
    decoded_df = files_df.withColumn("file_text", decode_json_string("file_text"))
    return decoded_df.select(
        "file_name",
        evaluate_once(parse_array("file_text", _ROUTE_SCHEMA)).alias("content"),
    )


def current_routes(parsed_df: DataFrame) -> DataFrame:
    """Return one row per `route_id`, with its `file_name`, `centroid_coordinates` and ``[lat, lon]`` `points`.

    Routes are deduplicated by keeping the last definition, ordered by file name and then by position in the file.
    Points with a missing coordinate are dropped, as are routes with no remaining points.
    """

    def is_complete(point: Column) -> Column:
        return F.get(point, 0).isNotNull() & F.get(point, 1).isNotNull()

    routes_df = (
        parsed_df.select(
            "file_name", F.posexplode("content").alias("position", "route")
        )
        .select("file_name", "position", "route.*")
        .filter(F.col("route_id").isNotNull())
        .withColumn("points", F.filter("points", is_complete))
    )
    return (
        latest_per_key(routes_df, "route_id", ["file_name", "position"])
        .filter(F.size("points") > 0)
        .drop("position")
    )


def parse_line_files(files_df: DataFrame) -> DataFrame:
    """Parse each GeoJSON file's features into `content`."""
    features = parse_object("file_text", _LINE_COLLECTION_SCHEMA)["features"]
    return files_df.select("file_name", evaluate_once(features).alias("content"))


def line_parts(parsed_df: DataFrame) -> DataFrame:
    """Explode line features into one row per LineString, with the feature's properties and ``[lon, lat]`` `points`."""
    geometry_type = F.col("feature.geometry.type")
    coordinates = F.col("feature.geometry.coordinates")
    parts = F.when(
        geometry_type == "LineString", F.array(F.from_json(coordinates, POINTS))
    ).when(
        geometry_type == "MultiLineString", F.from_json(coordinates, ArrayType(POINTS))
    )
    return (
        parsed_df.select(
            "file_name", F.posexplode("content").alias("feature_index", "feature")
        )
        .select(
            "file_name",
            "feature_index",
            "feature.properties",
            F.posexplode(parts).alias("part_index", "points"),
        )
        .filter(F.size("points") >= 2)
        .select(
            "file_name",
            "feature_index",
            "part_index",
            F.col("properties.OBJECTID").alias("object_id"),
            F.col("properties.TYPE").alias("line_type"),
            F.col("properties.VOLTAGE").alias("voltage_kv"),
            F.col("properties.VOLT_CLASS").alias("volt_class"),
            "points",
        )
    )
