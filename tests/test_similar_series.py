"""Tests that the correlated series search matches brute-force pairwise correlation."""

import numpy as np
import pyarrow as pa
import pytest

from gridops import jobs
from gridops.functions.spectra import iter_candidate_pairs
from gridops.operators import correlation, similar_series
from gridops.operators.similar_series import correlated_pairs
from tests.support import assert_same_rows


def make_series_df(spark, matrix):
    axis = {
        "bins": np.arange(matrix.shape[1]),
        "first_bin": 0,
        "last_bin": matrix.shape[1] - 1,
    }
    rows = [
        {"name": f"{index:04}", "points": axis | {"values": values}}
        for index, values in enumerate(matrix)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def reference_correlated_pairs(matrix, threshold):
    non_constant = np.flatnonzero(np.ptp(matrix, axis=1) > 1e-9)
    coefficients = (
        np.corrcoef(matrix[non_constant]) if len(non_constant) else np.zeros((0, 0))
    )
    pairs = np.argwhere(np.triu(np.abs(coefficients) >= threshold - 1e-9, 1))
    return [
        {
            "a": f"{non_constant[i]:04}",
            "b": f"{non_constant[j]:04}",
            "coefficient": coefficients[i, j],
        }
        for i, j in pairs
    ]


def generate_correlated_series(rng, count, width):
    """Generate scaled, negated and noisy copies of random walks, white noise and impulses, plus some constant series."""
    bases = np.vstack(
        [
            rng.normal(size=(9, width)).cumsum(axis=1),
            rng.normal(size=(9, width)),
            np.eye(3, width),
        ]
    )
    sampled = bases[rng.integers(len(bases), size=count)]
    noise_scale = rng.choice([0, 0.1, 0.25, 0.5], (count, 1)) * sampled.std(
        axis=1, keepdims=True
    )
    return 240 + rng.choice([-3, -1, 0, 1, 50], (count, 1)) * (
        sampled + noise_scale * rng.normal(size=sampled.shape)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"),
    [(120, 0.95, 1), (31, 0.6, 7), (64, 1.0, None), (2, 0.9, 40), (1, 0.9, None)],
)
def test_correlated_pairs_match_brute_force(spark, width, threshold, block_size):
    matrix = generate_correlated_series(np.random.default_rng(width), 350, width)
    pairs_df = correlated_pairs(
        make_series_df(spark, matrix), "name", threshold, block_size
    )
    assert_same_rows(pairs_df, reference_correlated_pairs(matrix, threshold))


def test_most_block_pairs_are_pruned_for_smooth_series(spark, monkeypatch):
    rng = np.random.default_rng(1)
    time = np.arange(48) * np.pi / 24
    candidate_ratios = []
    near_blocks = similar_series.near_blocks
    matrix = sum(
        rng.normal(size=(4000, 1)) * wave(k * time)
        for k in (1, 2)
        for wave in (np.sin, np.cos)
    )

    def near_blocks_spy(blocks, count, threshold):
        pairs_df = near_blocks(blocks, count, threshold)
        candidate_ratios.append(pairs_df.count() / (count * (count + 1) / 2))
        return pairs_df

    monkeypatch.setattr(similar_series, "near_blocks", near_blocks_spy)
    assert_same_rows(
        correlated_pairs(make_series_df(spark, matrix), "name", 0.995, 8),
        reference_correlated_pairs(matrix, 0.995),
    )
    assert candidate_ratios[0] < 0.2


def test_task_reads_at_most_two_bands_regardless_of_block_pair_count(
    spark, monkeypatch
):
    matrix = generate_correlated_series(np.random.default_rng(3), 350, 31)
    pairs_in_tile = similar_series.pairs_in_tile
    series_per_band = 40

    def checked_pairs_in_tile(tile, threshold):
        batches = list(tile)
        names = [
            name
            for batch in batches
            for name in batch["members"].flatten().field("name").to_pylist()
        ]
        if not len(set(names)) == len(names) <= 2 * series_per_band:
            raise ValueError(f"a task read {len(names)} series")
        return pairs_in_tile(batches, threshold)

    monkeypatch.setattr(similar_series, "_MOST_CELLS_PER_BAND", series_per_band * 30)
    monkeypatch.setattr(similar_series, "pairs_in_tile", checked_pairs_in_tile)
    assert_same_rows(
        correlated_pairs(make_series_df(spark, matrix), "name", 0.3, 4),
        reference_correlated_pairs(matrix, 0.3),
    )


def test_correlation_bound_prunes_nearly_all_noise_pairs():
    noise = np.random.default_rng(2).normal(size=(1000, 119))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    assert (
        sum(
            len(i)
            for i, _ in iter_candidate_pairs(noise, noise, 0.95, within_block=True)
        )
        < 500
    )


def test_tiled_correlation_of_explicit_tags_matches_per_meter_correlation(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(correlation, "SERIES_PER_BLOCK", 3)
    expected = [
        row
        for row in awkward_data.specified("tag_correlation")
        if row["tag"].startswith("M2-")
    ]
    assert_same_rows(
        jobs.tag_correlation(
            spark, str(awkward_data), tags=[row["tag"] for row in expected]
        ),
        expected,
    )
