"""Rain zones: the polygons extracted from radar frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import evaluate_once
from gridops.functions.geo import bounds, close_ring
from gridops.functions.hexgrid import FINE_LEVEL, cell_ids_inside
from gridops.functions.timestamps import parse_iso_time
from gridops.sources.tables import Tables

# Default map colour per intensity level, for zones that do not specify one.
RAIN_COLOURS = {
    "light": "#32CD32",
    "moderate": "#FFD700",
    "heavy": "#FF8C00",
    "extra_heavy": "#FF0000",
}
UNKNOWN_RAIN_COLOUR = "#808080"
# Number of worst-hit assets of each type that are assumed to fail.
WORST_HIT_LIMITS = {"transformer": 10, "feeder": 5}

# SQL expressions over a frame's `feature` and over the zone derived from it.
_OUTLINE = "get(feature.geom.coordinates, 0)"
HAS_OUTLINE = f"size({_OUTLINE}) >= 3"
ZONE_FIELDS = (
    "feature.props.intensity_level",
    "feature.props.rainfall_rate_mm_per_hour AS rain_rate",
    "feature.props.color",
    f"{close_ring(_OUTLINE)} AS ring",
)
POLYGON_COLOUR = "coalesce(color, CASE intensity_level {} ELSE '{}' END)".format(
    " ".join(
        f"WHEN '{level}' THEN '{colour}'" for level, colour in RAIN_COLOURS.items()
    ),
    UNKNOWN_RAIN_COLOUR,
)


def distinct_frames(tables: Tables) -> DataFrame:
    """Return the stored frames, deduplicated by `frame_id` and distributed across tasks for polygon processing."""
    return tables.spread(
        "weather_frames", tables["weather_frames"].dropDuplicates(["frame_id"])
    )


def timed_frames(frames: DataFrame) -> DataFrame:
    """Return `frame_id`, `frame_time` and `features` for frames with a parseable timestamp."""
    parsed = frames.select(
        "frame_id",
        F.expr(parse_iso_time("props.frame_time")).alias("frame_time"),
        "features",
    )
    return parsed.filter(F.col("frame_time").isNotNull())


def rain_zones(frames: DataFrame) -> DataFrame:
    """Explode `features` into one row per feature whose exterior ring has at least three points.

    Adds `zone_index`, `intensity_level`, `rain_rate`, `color` and the closed `ring`.
    """
    passthrough_cols = [name for name in frames.columns if name != "features"]
    features = frames.select(
        *passthrough_cols, F.posexplode("features").alias("zone_index", "feature")
    )
    return features.filter(HAS_OUTLINE).selectExpr(
        *passthrough_cols, "zone_index", *ZONE_FIELDS
    )


def latest_zones_from_frames(frames: DataFrame) -> DataFrame:
    """Return the zones of the latest storm, given the output of `timed_frames`.

    The latest storm consists of all frames with the maximum `frame_time`, deduplicated by `frame_id`.
    Storm IDs cannot be used here because they change from frame to frame.
    """
    latest = frames.filter(
        F.col("frame_time") == frames.agg(F.max("frame_time")).scalar()
    )
    return rain_zones(latest.dropDuplicates(["frame_id"]))


def latest_zones(tables: Tables) -> DataFrame:
    return latest_zones_from_frames(timed_frames(tables["weather_frames"]))


def with_polygon_colour(zones: DataFrame) -> DataFrame:
    """Select the zone columns displayed on the map, including `polygon_color`."""
    display_cols = [
        "intensity_level",
        "rain_rate AS rainfall_rate",
        f"{POLYGON_COLOUR} AS polygon_color",
        "ring",
    ]
    return zones.selectExpr("frame_id", "zone_index", "frame_time", *display_cols)


def latest_storm_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain zones of the latest storm with their colour and rain rate."""
    return with_polygon_colour(latest_zones(Tables(spark, data_dir)))


def storm_zone_cell_cover(
    spark: SparkSession, data_dir: str, *, level: int = FINE_LEVEL
) -> DataFrame:
    """Return each rain zone's bounding box and the hex cells whose centre it contains, for overlay on cell maps."""
    return (
        rain_zones(
            distinct_frames(Tables(spark, data_dir)).select("frame_id", "features")
        )
        .withColumn("box", F.expr(bounds("ring")))
        .withColumn("cell_ids", evaluate_once(cell_ids_inside("ring", level)))
        .selectExpr(
            "frame_id",
            "zone_index",
            "box.x_low AS min_lon",
            "box.x_high AS max_lon",
            "box.y_low AS min_lat",
            "box.y_high AS max_lat",
            "size(cell_ids) AS cell_count",
            "cell_ids",
        )
    )
