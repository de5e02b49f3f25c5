"""Tests that simplified tracks stay within tolerance using the minimum number of points."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridops import jobs
from gridops.operators import simplification
from gridops.operators.simplification import simplify_lines
from tests.support import assert_same_rows, collect_rows

TOLERANCE = 0.0002


def max_deviation(points):
    """Return the maximum distance from any point to the segment joining the first and last points."""
    offsets = points - points[0]
    segment = points[-1] - points[0]
    projection = (
        (offsets * segment.conjugate()).real / abs(segment) ** 2 if segment else 0
    )
    return np.abs(offsets - np.clip(projection, 0, 1) * segment).max()


def min_point_count(points, tolerance):
    min_counts = [1]
    for end in range(1, len(points)):
        min_counts.append(
            1
            + min(
                min_counts[start]
                for start in range(end)
                if max_deviation(points[start : end + 1]) <= tolerance
            )
        )
    return min_counts[-1]


def assert_within_tolerance(points, kept_indices):
    assert kept_indices == sorted({0, *kept_indices, len(points) - 1})
    assert all(
        max_deviation(points[start : end + 1]) <= TOLERANCE + 1e-12
        for start, end in itertools.pairwise(kept_indices)
    )


def run_simplification(spark, lines):
    """Simplify each line from duplicated, reverse-ordered input and return its retained point indices."""
    rows = [
        {"name": name, "place": index, "lon": point.real, "lat": point.imag}
        for name, line in lines.items()
        for index, point in enumerate(line)
    ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(rows[::-1] * 2))
    result = collect_rows(simplify_lines(points_df, ["name"], ["place"], TOLERANCE))
    assert {row["name"]: row["point_count"] for row in result} == {
        name: len(line) for name, line in lines.items()
    }
    indices_by_line = {
        row["name"]: [point["place"] for point in row["kept"]] for row in result
    }
    for name, line in lines.items():
        assert_within_tolerance(line, indices_by_line[name])
    return indices_by_line


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data", "empty_data"])
def test_each_journey_slice_retains_minimum_events(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    events_by_slice = defaultdict(list)
    for event in sorted(
        data.specified("unique_truck_events"),
        key=lambda e: (e["event_time"], e["telemetry_id"]),
    ):
        event_time = event["event_time"]
        if event["has_position"]:
            slice_start = event_time.replace(
                minute=event_time.minute // 10 * 10, second=0, microsecond=0
            )
            events_by_slice[
                event["vehicle_id"], event["journey_id"], slice_start
            ].append(event)
    for row in collect_rows(jobs.track_simplification(spark, str(data))):
        events = events_by_slice.pop(
            (row["vehicle_id"], row["journey_id"], row["slice_start"])
        )
        points, ids = np.array([complex(e["lon"], e["lat"]) for e in events]), [
            e["telemetry_id"] for e in events
        ]
        kept_indices = list(map(ids.index, row["kept_ids"]))
        assert_within_tolerance(points, kept_indices)
        assert row["points"] == [
            [point.real, point.imag] for point in points[kept_indices]
        ]
        assert (row["event_count"], row["start_time"]) == (
            len(events),
            events[0]["event_time"],
        )
        assert row["end_time"] == events[-1]["event_time"]
        assert len(events) > 100 or len(kept_indices) <= min_point_count(
            points, TOLERANCE - 1e-12
        )
    assert not events_by_slice


def test_stationary_backtracking_and_closed_lines_retain_minimum_points(spark):
    rng = np.random.default_rng(3)
    steps = [0, 0, 1, -1, 1j, -1j, 3, -3, 2 + 1j]
    lines = {
        n: -96 + 41j + 0.00013 * rng.choice(steps, rng.integers(1, 25)).cumsum()
        for n in range(300)
    }
    lines[None] = np.exp(2j * np.pi * np.arange(151) / 150) / 500
    for name, kept_indices in run_simplification(spark, lines).items():
        assert len(kept_indices) == min_point_count(lines[name], TOLERANCE)


def test_chunked_simplification_does_not_accumulate_error_or_boundary_points(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    time = np.linspace(0, 1, 500)
    jitter = rng.uniform(-1, 1, (500, 2)) @ (1, 1j) * TOLERANCE
    lines = {
        "parked": jitter / 9,
        "straight": time * (1 + 1j) + jitter / 4,
        "bend": np.exp(1j * time) / 20,
    }
    lines |= {"wild": 30 * jitter, "short": jitter[:5]}
    unchunked = run_simplification(spark, lines)
    monkeypatch.setattr(simplification, "PIECE_POINTS", 24)
    chunked = run_simplification(spark, lines)
    assert len(chunked["parked"]) == len(chunked["straight"]) == 2
    assert all(len(chunked[name]) <= 1.5 * len(unchunked[name]) for name in lines)


def test_result_is_independent_of_partitioning_and_arrow_batch_size(
    spark, awkward_data
):
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.shuffle.partitions", 3)
    tuned_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    results = (
        collect_rows(
            jobs.track_simplification(session, str(awkward_data), tolerance=0.05)
        )
        for session in (spark, tuned_session)
    )
    assert_same_rows(*results)
