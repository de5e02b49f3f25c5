"""Greedy one-to-one matching of points to sites, closest pair first.

The result is equivalent to scanning all pairs by distance, then point id, then site id, and accepting each pair
whose endpoints are both unmatched. Unmatched endpoints that are mutual nearest neighbours are accepted regardless
of other matches, so space is partitioned into tiles that find such pairs independently.

No tile processes more than `MAX_TILE_WORK` candidate pairs. Where a dense cluster of points lies near one of sites,
such as a storm near a depot, a global nearest-neighbour search gives each endpoint its `gap`, the distance to its
nearest candidate. Up to a given distance, only endpoints with a smaller gap can be matched, so each pass processes
just that frontier and the clusters shrink incrementally.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.geo import EARTH_RADIUS_M
from gridops.operators.cubes import (
    AXES,
    group_by_side_and_cube,
    chord_length,
    cube_id,
    explode_nearby_cubes,
    with_xyz,
)
from gridops.operators.ordering import with_rank
from gridops.operators.proximity import nearest_site
from gridops.operators.skew import join_dimension
from gridops.session import (
    checkpoint,
    run_concurrently,
    register_pickle_by_value,
    shuffle_partitions,
)

register_pickle_by_value(__name__)

# Maximum number of candidate point-site pairs that one task evaluates.
MAX_TILE_WORK = 2**22
# Tile width as a multiple of the search radius.
TILE_WIDTH = 16

_TILE_GROWTH_FACTOR = 4
_NUM_SMALLER_RADII = 8
# Log2 of the maximum ratio between the point and site counts of a frontier, in either direction.
_MAX_IMBALANCE_EXPONENT = 14
_PAIR_CHUNK_SIZE = 2**14
_DISTANCE_TOLERANCE_M = 1e-7
_ENDPOINT_KEY = ["is_site", "id"]
_MATCH_FIELDS = {"point_id": "string", "site_id": "string", "distance_m": "double"}


def match_closest_first(
    points: DataFrame, sites: DataFrame, metres: float
) -> DataFrame:
    """Match points (`point_id`, `lon`, `lat`) with sites (`site_id`, `lon`, `lat`) at most `metres` away.

    The tiles shift and grow between passes. Small tiles reduce dense clusters of mixed points and sites in parallel.
    Once the search radius reaches `metres`, only endpoints deferred at a tile boundary or beyond a frontier carry over.
    """
    if metres <= 0:
        raise ValueError("the matching distance must be positive")
    point_endpoints = points.selectExpr(
        "false AS is_site", "point_id AS id", "lon", "lat"
    )
    unmatched = checkpoint(
        point_endpoints.union(sites.selectExpr("true", "site_id", "lon", "lat"))
    )
    search_radius_m = _initial_search_radius_m(unmatched, metres)
    matches = []
    for pass_number in itertools.count():
        radius_m = min(search_radius_m, metres)
        side = _tile_side(search_radius_m)
        tiles = checkpoint(_assign_tiles(unmatched, radius_m, side, pass_number))
        if has_dense_tiles := not tiles.where(F.col("work") > MAX_TILE_WORK).isEmpty():
            mutual_pairs, remaining = _find_mutual_nearest(unmatched, metres)
            matches.append(mutual_pairs)
            unmatched = remaining.drop("gap")
            tiles = _limit_dense_tiles(
                _assign_tiles(
                    remaining.where(F.col("gap") <= radius_m),
                    radius_m,
                    side,
                    pass_number,
                )
            )
        else:
            tiles = tiles.withColumns({"gap": F.lit(0.0), "horizon": F.lit(math.inf)})
        tile_results = checkpoint(_match_within_tiles(tiles, radius_m))
        matches.append(tile_results.where(F.isnotnull("distance_m")))
        if has_dense_tiles or search_radius_m < metres:
            unmatched = checkpoint(
                unmatched.join(_to_endpoints(matches[-1]), _ENDPOINT_KEY, "left_anti")
            )
        elif (deferred := tile_results.where(F.isnull("distance_m"))).isEmpty():
            return reduce(DataFrame.union, matches)
        else:
            unmatched = checkpoint(
                unmatched.join(_to_endpoints(deferred), _ENDPOINT_KEY, "left_semi")
            )
        if search_radius_m < metres or not has_dense_tiles:
            search_radius_m *= _TILE_GROWTH_FACTOR


def _tile_side(search_radius_m: float) -> float:
    return TILE_WIDTH * search_radius_m / EARTH_RADIUS_M


def _to_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, false, point_id, true, site_id) AS (is_site, id)"
    ).dropna()


def _candidate_pair_count() -> Column:
    return (F.count_if("is_site") * F.count_if(~F.col("is_site"))).alias("work")


def _initial_search_radius_m(unmatched: DataFrame, metres: float) -> float:
    """Return the largest candidate radius whose tiles all stay within `MAX_TILE_WORK`, or the smallest if none does."""
    radius_by_side = {
        _tile_side(metres / _TILE_GROWTH_FACTOR**step): metres
        / _TILE_GROWTH_FACTOR**step
        for step in range(_NUM_SMALLER_RADII)
    }
    tiles = group_by_side_and_cube(with_xyz(unmatched), list(radius_by_side)).agg(
        _candidate_pair_count()
    )
    dense_sides = {
        row.side
        for row in tiles.where(F.col("work") > MAX_TILE_WORK)
        .select("side")
        .distinct()
        .collect()
    }
    return max(
        (
            radius_m
            for side, radius_m in radius_by_side.items()
            if side not in dense_sides
        ),
        default=min(radius_by_side.values()),
    )


def _assign_tiles(
    ends: DataFrame, metres: float, side: float, pass_number: int
) -> DataFrame:
    """Assign endpoints to tiles (`cube`) with both points and sites, adding `work` and a halo (`on_rim`) of `metres`."""
    # Shift the grid by multiples of the golden ratio so that tile boundaries never repeat between passes.
    shift = side * (pass_number * (math.sqrt(5) - 1) / 2 % 1)
    shifted = with_xyz(ends).withColumns({axis: F.col(axis) + shift for axis in AXES})
    tiled_endpoints = explode_nearby_cubes(
        shifted, "struct(x, y, z)", "struct(x, y, z)", chord_length(metres), side
    )
    tiles_with_pairs = (
        tiled_endpoints.groupBy("cube")
        .agg(_candidate_pair_count())
        .where(F.col("work") > 0)
    )
    return (
        tiled_endpoints.join(tiles_with_pairs, "cube")
        .withColumn("on_rim", F.col("cube") != cube_id(side))
        .drop(*AXES)
    )


def _find_mutual_nearest(
    unmatched: DataFrame, metres: float
) -> tuple[DataFrame, DataFrame]:
    """Return the mutual nearest-neighbour pairs, and the other endpoints with a candidate in range, with their `gap`."""

    def find_nearest(is_site: bool) -> DataFrame:
        queries = unmatched.where(F.col("is_site") == is_site)
        candidates = unmatched.where(F.col("is_site") != is_site)
        nearest = nearest_site(
            queries, "id", candidates.withColumnRenamed("id", "partner"), "partner"
        )
        return checkpoint(
            queries.join(nearest.where(F.col("distance_m") <= metres), "id")
        )

    points, sites = run_concurrently(
        unmatched.sparkSession, find_nearest, (False, True)
    )
    nearest_pairs = points.select("id", "partner", "distance_m").toDF(*_MATCH_FIELDS)
    mutual_pairs = checkpoint(
        nearest_pairs.join(
            sites.selectExpr("partner AS point_id", "id AS site_id"),
            ["point_id", "site_id"],
        )
    )
    remaining = points.union(sites).join(
        _to_endpoints(mutual_pairs), _ENDPOINT_KEY, "left_anti"
    )
    return mutual_pairs, checkpoint(
        remaining.select(*unmatched.columns, F.col("distance_m").alias("gap"))
    )


def _limit_dense_tiles(tiles: DataFrame) -> DataFrame:
    """Keep each dense tile's lowest-gap endpoints, up to `MAX_TILE_WORK` pairs. `horizon` is the smallest excluded gap.

    The budget is split between points and sites in powers of two, choosing the split that maximizes `horizon`.
    """
    budget_bits = MAX_TILE_WORK.bit_length() - 1
    is_site = F.col("is_site")
    ranked = with_rank(tiles, "rank", ["gap", "id"], within=["cube", "is_site"])
    rank_bits = F.bit_count(F.col("rank") - 2)
    point_bits = F.col("point_bits")
    cutoffs = (
        ranked.where(
            (F.col("work") > MAX_TILE_WORK) & (F.bit_count(F.col("rank") - 1) == 1)
        )
        .where(
            F.abs(2 * rank_bits - budget_bits)
            <= min(budget_bits, _MAX_IMBALANCE_EXPONENT)
        )
        .groupBy(
            "cube",
            F.when(is_site, budget_bits - rank_bits)
            .otherwise(rank_bits)
            .alias("point_bits"),
        )
        .agg(F.min("gap").alias("horizon"))
        .groupBy("cube")
        .agg(
            F.max(
                F.struct("horizon", -F.abs(2 * point_bits - budget_bits), point_bits)
            ).alias("best")
        )
        .select("cube", "best.horizon", "best.point_bits")
    )
    max_rank = F.pow(
        F.lit(2), F.when(is_site, budget_bits - point_bits).otherwise(point_bits)
    )
    with_cutoffs = join_dimension(ranked, checkpoint(cutoffs), "cube", "id")
    return with_cutoffs.where(F.isnull("horizon") | (F.col("rank") <= max_rank)).fillna(
        {"horizon": math.inf}
    )


def _match_within_tiles(tiles: DataFrame, metres: float) -> DataFrame:
    return (
        tiles.select("cube", *_ENDPOINT_KEY, "lon", "lat", "on_rim", "gap", "horizon")
        .repartition(shuffle_partitions(tiles.sparkSession), "cube")
        .groupBy("cube")
        .applyInPandas(
            lambda tile: _settle(tile, metres),
            ", ".join(map(" ".join, _MATCH_FIELDS.items())),
        )
    )


def _settle(tile: pd.DataFrame, metres: float) -> pd.DataFrame:
    """Greedily match one tile, accepting in batches the pairs that rank first for both of their endpoints.

    A halo endpoint, or a pair at the `horizon` cutoff, may have a competing pair that is not in this tile, so the
    endpoints involved are deferred. Returns the matches, plus the deferred non-halo endpoints with a null distance.
    """
    tile = tile.sort_values(_ENDPOINT_KEY)
    ids = tile["id"].to_numpy()
    in_halo = tile["on_rim"].to_numpy()
    cutoff_m = tile["horizon"].iloc[0]
    endpoints, distances = _pairs_by_distance(
        tile, min(metres, cutoff_m + _DISTANCE_TOLERANCE_M)
    )
    # Endpoints whose gap equals the cutoff were selected in id order, so they win ties against the excluded ones.
    wins_tie = tile["gap"].to_numpy() >= cutoff_m - _DISTANCE_TOLERANCE_M
    is_ambiguous = (distances >= cutoff_m - _DISTANCE_TOLERANCE_M) & ~wins_tie[
        endpoints
    ].all(axis=0)

    matched = np.zeros(len(tile), bool)
    deferred = in_halo.copy()
    accepted = np.zeros(len(distances), bool)
    for pairs in np.array_split(
        np.arange(len(distances)), len(distances) // _PAIR_CHUNK_SIZE + 1
    ):
        while len(
            pairs := pairs[
                ~matched[endpoints[:, pairs]].any(axis=0)
                & ~deferred[endpoints[:, pairs]].all(axis=0)
            ]
        ):
            pair_endpoints = endpoints[:, pairs]
            first_pair = np.full(len(tile), len(distances))
            np.minimum.at(first_pair, pair_endpoints.ravel(), np.tile(pairs, 2))
            is_next = (
                (first_pair[pair_endpoints] == pairs) | deferred[pair_endpoints]
            ).all(axis=0)
            is_confirmed = (
                is_next & ~deferred[pair_endpoints].any(axis=0) & ~is_ambiguous[pairs]
            )
            deferred[pair_endpoints[:, is_next & ~is_confirmed]] = matched[
                pair_endpoints[:, is_confirmed]
            ] = accepted[pairs[is_confirmed]] = True

    deferred_rows = tile[deferred & ~in_halo]
    return pd.DataFrame(
        {
            "point_id": np.append(
                ids[endpoints[0, accepted]],
                np.where(deferred_rows["is_site"], None, deferred_rows["id"]),
            ),
            "site_id": np.append(
                ids[endpoints[1, accepted]],
                np.where(deferred_rows["is_site"], deferred_rows["id"], None),
            ),
            "distance_m": np.append(
                distances[accepted], np.full(len(deferred_rows), np.nan)
            ),
        }
    )


def _pairs_by_distance(
    tile: pd.DataFrame, metres: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the point-site pairs within `metres`, closest first."""
    first_site = np.count_nonzero(~tile["is_site"])
    lat, lon = (
        np.split(tile[name].to_numpy(), [first_site]) for name in ("lat", "lon")
    )
    hav_lat, hav_lon = (
        np.sin(np.radians(np.subtract.outer(*degrees)) / 2) ** 2
        for degrees in (lat, lon)
    )
    haversines = (
        hav_lat + np.outer(*(np.cos(np.radians(degrees)) for degrees in lat)) * hav_lon
    )
    distances = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversines.clip(max=1)))
    point_indices, site_indices = np.nonzero(distances <= metres)
    order = np.argsort(distances[point_indices, site_indices], kind="stable")
    return (
        np.stack([point_indices, first_site + site_indices])[:, order],
        distances[point_indices, site_indices][order],
    )
