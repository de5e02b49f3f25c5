"""Compare the spatial and graph operators with brute force, using low thresholds to force their distributed paths."""

import numpy as np
import pyarrow as pa
import pytest

from gridops.functions.geo import EARTH_RADIUS_M
from gridops.operators import components, matching, proximity
from tests.support import collect_tuples


def generate_point_cluster(rng, lon, lat, spread, count):
    return np.array([lon, lat]) + rng.uniform(-spread, spread, (count, 2))


def make_points_df(spark, id_column, coords):
    columns = {
        id_column: [f"{i:04}" for i in range(len(coords))],
        "lon": coords[:, 0],
        "lat": coords[:, 1],
    }
    return spark.createDataFrame(pa.table(columns))


def pairwise_distances(a, b):
    """Return the haversine distance matrix in metres. Degrees are subtracted first so symmetric points tie exactly."""
    delta_lon, delta_lat = np.radians(b.T[:, None] - a.T[..., None])
    cosines = np.outer(np.cos(np.radians(a[:, 1])), np.cos(np.radians(b[:, 1])))
    haversine = np.sin(delta_lat / 2) ** 2 + cosines * np.sin(delta_lon / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(max=1)))


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    for _ in range(len(adjacency)):
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    return labels


def greedy_nearest_match(distances, max_distance):
    matches = {}
    for _, point, site in sorted(
        (d, point, site)
        for (point, site), d in np.ndenumerate(distances)
        if d <= max_distance
    ):
        if point not in matches and site not in matches.values():
            matches[point] = site
    return [(f"{point:04}", f"{site:04}") for point, site in sorted(matches.items())]


def test_nearest_site_is_exact_in_dense_areas_at_poles_and_across_date_line(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 8)
    monkeypatch.setattr(proximity, "TOP_CUBES", 8)
    rng = np.random.default_rng(0)
    dense_sites = generate_point_cluster(rng, -106, 41, 0.05, 200)
    date_line_sites = generate_point_cluster(rng, 179.5, 0, 0.4, 20)
    polar_sites = generate_point_cluster(rng, 20, 89, 0.9, 9)
    sites = np.vstack([dense_sites, date_line_sites, polar_sites, [[5, 5]] * 30])
    global_points = rng.uniform([-180, -90], [180, 90], (100, 2))
    nearby_points = [
        generate_point_cluster(rng, -106, 41, 0.2, 100),
        generate_point_cluster(rng, -179.9, 0, 0.1, 9),
        [[-160, 89.9], [5, 5]],
    ]
    points = np.vstack([*nearby_points, global_points])

    result = collect_tuples(
        proximity.nearest_site(
            make_points_df(spark, "p", points),
            "p",
            make_points_df(spark, "s", sites),
            "s",
        )
    )
    distances = pairwise_distances(points, sites)
    assert [int(site) for _, site, _ in result] == list(distances.argmin(axis=1))
    assert [distance for _, _, distance in result] == pytest.approx(
        distances.min(axis=1)
    )


def test_clusters_match_brute_force_single_linkage(spark, monkeypatch):
    monkeypatch.setattr(proximity, "SITES_PER_CUBE", 8)
    rng = np.random.default_rng(1)
    date_line_chain = [
        [(179.9 + 0.00449 * step + 180) % 360 - 180, 0] for step in range(60)
    ]
    just_beyond_threshold = [[10 + 0.0045 * step, 0] for step in range(5)]
    dense_groups = [
        generate_point_cluster(rng, 0, lat, 0.0004, 60) for lat in (0, 0.0053)
    ]
    scattered = generate_point_cluster(rng, -106, 41, 0.03, 150)
    points = np.vstack(
        [date_line_chain, just_beyond_threshold, *dense_groups, scattered, [[7, 7]] * 9]
    )

    clustered_df = proximity.with_cluster(make_points_df(spark, "p", points), "p", 500)
    labels = [label for _, label in collect_tuples(clustered_df, "p", "cluster")]
    assert [labels.index(label) for label in labels] == list(
        label_connected_components(pairwise_distances(points, points) <= 500)
    )


def test_connected_components_are_complete_when_graph_exceeds_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    nodes = np.random.default_rng(2).permutation(300)
    path_edges = list(zip(nodes[:199], nodes[1:200]))
    star_edges = [(nodes[200], leaf) for leaf in nodes[201:260]]
    edges = np.array(path_edges + star_edges + list(zip(nodes[260::2], nodes[261::2])))
    adjacency = np.zeros((300, 300), dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = True

    result = components.connected_components(
        spark.createDataFrame(pa.table({"a": edges[:, 0], "b": edges[:, 1]}))
    )
    assert collect_tuples(result) == list(
        enumerate(label_connected_components(adjacency | adjacency.T))
    )


@pytest.mark.parametrize(
    ("max_tile_work", "tile_width"), [(10**7, 16), (10**7, 1), (200, 2)]
)
def test_matching_greedily_picks_closest_unmatched_pair(
    spark, monkeypatch, max_tile_work, tile_width
):
    monkeypatch.setattr(matching, "MAX_TILE_WORK", max_tile_work)
    monkeypatch.setattr(matching, "TILE_WIDTH", tile_width)
    rng = np.random.default_rng(3)
    equidistant_points = [[30.03125, 0], [29.96875, 0]]
    depot_sites = generate_point_cluster(rng, 179.97, 0, 0.001, 25)
    points = [
        generate_point_cluster(rng, 0, 50, 0.5, 250),
        [[0.01, 50]] * 4,
        [[9, 9]],
        equidistant_points,
        generate_point_cluster(rng, -179.98, 0, 0.001, 30),
    ]
    sites = [
        [[0.011, 50]] * 3,
        generate_point_cluster(rng, 0.05, 50, 0.5, 200),
        [[30, 0]],
        depot_sites,
    ]
    points = np.vstack(points)
    sites = np.vstack(sites)

    result = matching.match_closest_first(
        make_points_df(spark, "point_id", points),
        make_points_df(spark, "site_id", sites),
        12_000,
    )
    assert collect_tuples(result, "point_id", "site_id") == greedy_nearest_match(
        pairwise_distances(points, sites), 12_000
    )


@pytest.mark.parametrize("spread", [0.01, 0])
def test_matching_adjacent_dense_clusters_respects_tile_work_limit(
    spark, monkeypatch, spread
):
    original_settle = matching._settle
    max_pairs = 2**10

    def settle_with_limit_check(tile, metres):
        if tile["is_site"].sum() * (~tile["is_site"]).sum() > max_pairs:
            raise OverflowError("a tile has too many combinations")
        return original_settle(tile, metres)

    monkeypatch.setattr(matching, "MAX_TILE_WORK", max_pairs)
    monkeypatch.setattr(matching, "_settle", settle_with_limit_check)
    rng = np.random.default_rng(4)
    points = generate_point_cluster(rng, -106, 41, spread, 45)
    sites = generate_point_cluster(rng, -106, 41.08, spread, 42)
    result = matching.match_closest_first(
        make_points_df(spark, "point_id", points),
        make_points_df(spark, "site_id", sites),
        16_000,
    )
    assert collect_tuples(result, "point_id", "site_id") == greedy_nearest_match(
        pairwise_distances(points, sites), 16_000
    )
