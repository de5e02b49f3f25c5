"""Exact nearest-neighbour search and distance-based clustering on the sphere, without a cross join.

Sites are indexed by a 3D grid of cubes, and dense cubes are subdivided level by level. Each search
prunes the cubes that cannot contain its nearest site.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridops.functions.common import evaluate_once
from gridops.functions.geo import distance_m, squared_distance_to_interval
from gridops.operators.components import connected_components
from gridops.operators.cubes import (
    AXES,
    EPSILON,
    group_by_side_and_cube,
    chord_length,
    cube_id,
    explode_nearby_cubes,
    with_xyz,
)
from gridops.operators.skew import skew_join
from gridops.session import checkpoint, shuffle_partitions

SITES_PER_CUBE = 64
TOP_CUBES = 64
MAX_BROADCAST_ROWS = 500_000

_SPLIT_FACTOR = 4
_MAX_LEVELS = 17

# Bounds on the distance from a row's point to the nearest site: a lower bound for `box`, an upper bound for `boxes`.
_BOX_DISTANCE_SQL = "sqrt({})".format(
    " + ".join(
        squared_distance_to_interval(axis, f"box.low.{axis}", f"box.high.{axis}")
        for axis in AXES
    )
)
_SAMPLE_SITE_DISTANCE_SQL = "sqrt(array_min(transform(boxes.site, s -> pow(x - s.x, 2) + pow(y - s.y, 2) + pow(z - s.z, 2))))"


def _bounding_boxes(sites: DataFrame, side: float) -> DataFrame:
    """Return each occupied cube's `parent` cube and a `box` with the bounds of its sites and one sample site."""
    box_sql = """struct(cube, struct(min(x) AS x, min(y) AS y, min(z) AS z) AS low,
                    struct(max(x) AS x, max(y) AS y, max(z) AS z) AS high, min(struct(x, y, z)) AS site) AS box"""
    indexed_sites = sites.withColumns(
        {"cube": cube_id(side), "parent": cube_id(side * _SPLIT_FACTOR)}
    )
    return indexed_sites.groupBy("parent", "cube").agg(F.expr(box_sql)).drop("cube")


def _candidate_cubes(searches: DataFrame) -> DataFrame:
    """Explode each search's `boxes` into one row per `cube` that may contain a site within its distance `bound`."""
    nearby_boxes_sql = (
        f"filter(boxes, box -> {_BOX_DISTANCE_SQL} <= bound + {EPSILON}D)"
    )
    return searches.withColumn(
        "cube", F.expr(f"explode({nearby_boxes_sql}.cube)")
    ).drop("boxes", "bound")


def _count_occupied_cubes(sites: DataFrame, widest: float) -> dict[float, int]:
    """Count occupied cubes per side length, from `widest` down to the first level with no cube over `SITES_PER_CUBE`."""
    sides = [widest / _SPLIT_FACTOR**level for level in range(_MAX_LEVELS)]
    level_stats = (
        group_by_side_and_cube(sites, sides)
        .count()
        .groupBy("side")
        .agg(F.count("*").alias("cubes"), F.max("count").alias("fullest"))
        .collect()
    )
    counts = {widest: 0}
    for side, cube_count, max_sites in sorted(level_stats, reverse=True):
        counts[side] = cube_count
        if max_sites <= SITES_PER_CUBE:
            break
    return counts


def _join_on_cube(
    searches: DataFrame, lookup_df: DataFrame, max_rows: int
) -> DataFrame:
    """Join `lookup_df` on `cube`: broadcast it if its size bound `max_rows` is small, otherwise salt the hot cubes."""
    if max_rows <= MAX_BROADCAST_ROWS:
        return searches.join(F.broadcast(lookup_df), "cube")
    return skew_join(checkpoint(searches), lookup_df, ["cube"], "x")


def _find_candidate_sites(
    searches: DataFrame, keys: Sequence[str], sites: DataFrame, counts: dict[float, int]
) -> DataFrame:
    """Descend the index from each search's top-level cubes to its nearest-site candidates.

    `keys` identify a search. The result has the search's columns plus `site_id` and `distance_m`.
    """
    sides = list(counts)
    for side in sides[1:]:
        children = (
            _bounding_boxes(sites, side)
            .groupBy(F.col("parent").alias("cube"))
            .agg(F.collect_list("box").alias("boxes"))
        )
        searches = _join_on_cube(searches, children, counts[side])
        upper_bound = F.min(F.expr(_SAMPLE_SITE_DISTANCE_SQL)).over(
            Window.partitionBy(*keys)
        )
        searches = _candidate_cubes(searches.withColumn("bound", upper_bound))
    leaves = sites.withColumn("cube", cube_id(sides[-1]))
    leaves = leaves.selectExpr("cube", "site_id", "lon AS site_lon", "lat AS site_lat")
    candidates = _join_on_cube(searches, leaves, counts[sides[-1]] * SITES_PER_CUBE)
    return candidates.withColumn(
        "distance_m", F.expr(distance_m("lon", "lat", "site_lon", "site_lat"))
    )


def _deduplicate_sites(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate sites by coordinates, keeping the smallest id."""
    return checkpoint(
        with_xyz(df.groupBy("lon", "lat").agg(F.min(id_column).alias("site_id")))
    )


def nearest_site(
    points: DataFrame, point_id: str, sites: DataFrame, site_id: str
) -> DataFrame:
    """Return each point's nearest site and its `distance_m`, with no distance limit. The smallest site id breaks ties.

    The result is empty if there are no sites.
    """
    sites = _deduplicate_sites(sites, site_id)
    counts = _count_occupied_cubes(sites, widest=2.0)
    top_side = min(
        side for side, cube_count in counts.items() if cube_count <= TOP_CUBES
    )
    top_boxes = _bounding_boxes(sites, top_side).agg(F.collect_list("box")).scalar()
    searches = _candidate_cubes(
        with_xyz(points.select(point_id, "lon", "lat"))
        .repartition(shuffle_partitions(points.sparkSession), point_id)
        .withColumn("boxes", top_boxes)
        .withColumn("bound", evaluate_once(F.expr(_SAMPLE_SITE_DISTANCE_SQL)))
    )
    candidates = _find_candidate_sites(
        searches,
        [point_id],
        sites,
        {side: n for side, n in counts.items() if side <= top_side},
    )
    nearest = candidates.groupBy(point_id).agg(
        F.min(F.struct("distance_m", "site_id")).alias("nearest")
    )
    return nearest.select(
        point_id, F.col("nearest.site_id").alias(site_id), "nearest.distance_m"
    )


def with_cluster(points: DataFrame, point_id: str, max_distance_m: float) -> DataFrame:
    """Add a single-linkage `cluster` label, shared by exactly the points connected by hops of at most `max_distance_m`.

    Cubes are sized so that all points within a cube are linked. The graph therefore has one node per cube
    rather than per point, and two cubes share an edge if a point in one is within range of its nearest site
    in the other. Dense areas do not cause a pairwise blow-up.
    """
    if max_distance_m <= 0:
        raise ValueError("the linking distance must be positive")
    radius = chord_length(max_distance_m)
    side = 0.999 * radius / math.sqrt(3)
    sites = _deduplicate_sites(points, point_id)
    neighbours = explode_nearby_cubes(
        _bounding_boxes(sites, side).select("box"),
        "box.low",
        "box.high",
        radius,
        side * _SPLIT_FACTOR,
    )
    origins = sites.withColumns(
        {"home": cube_id(side), "cube": cube_id(side * _SPLIT_FACTOR)}
    )
    searches = (
        skew_join(
            origins.withColumnRenamed("site_id", "origin"),
            neighbours,
            ["cube"],
            "origin",
        )
        .filter(f"home < box.cube AND {_BOX_DISTANCE_SQL} <= {radius + EPSILON}D")
        .selectExpr("* EXCEPT (cube, box)", "box.cube", "box.cube AS neighbour")
    )
    candidate_edges = _find_candidate_sites(
        searches, ["origin", "neighbour"], sites, _count_occupied_cubes(sites, side)
    )
    components = connected_components(
        candidate_edges.filter(F.col("distance_m") <= max_distance_m)
        .select("home", "neighbour")
        .toDF("a", "b")
    )
    return (
        with_xyz(points)
        .withColumn("node", cube_id(side))
        .join(components, "node", "left")
        .select(*points.columns, F.coalesce("component", "node").alias("cluster"))
    )
