"""Tests that compare sketch-based approximations with exact values."""

import math

import pytest

from gridops import jobs
from tests.support import collect_rows


@pytest.fixture(params=["large_sample_data", "awkward_data", "empty_data"])
def paired(spark, request):
    """Return a function that pairs a job's rows with the exact SQL results by key."""
    data = request.getfixturevalue(request.param)

    def pair_by_key(job, spec_name, *key_columns):
        results = collect_rows(job(spark, str(data))), data.specified(spec_name)
        actual_by_key, exact_by_key = (
            {tuple(map(row.get, key_columns)): row for row in rows} for rows in results
        )
        assert actual_by_key.keys() == exact_by_key.keys()
        return [(actual_by_key[key], exact_by_key[key]) for key in exact_by_key]

    return pair_by_key


def assert_percentile(estimate, sorted_values, quantile, rank_error):
    if not sorted_values:
        assert estimate is None
        return
    ranks = (
        math.floor((quantile - rank_error) * len(sorted_values)),
        math.ceil((quantile + rank_error) * len(sorted_values)) + 1,
    )
    low, high = (
        sorted_values[min(max(rank, 1), len(sorted_values)) - 1] for rank in ranks
    )
    assert low <= estimate <= high


def test_latency_percentile_rank_error_is_within_a_tenth_of_a_percent(paired):
    for actual, exact in paired(
        jobs.ingest_latency_percentiles, "sorted_delays", "source_system", "stage"
    ):
        delays = exact["ordered"]
        assert (actual["row_count"], actual["min_seconds"], actual["max_seconds"]) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for percentile in (50, 95, 99):
            assert_percentile(
                actual[f"p{percentile}_seconds"], delays, percentile / 100, 0.001
            )


def test_voltage_percentile_rank_error_is_within_one_percent(paired):
    for actual, exact in paired(
        jobs.feeder_power_quality, "sorted_feeder_voltages", "feeder_id"
    ):
        for count_column in ("reading_count", "high_voltage_thd", "high_current_thd"):
            assert actual[count_column] == exact[count_column]
        for percentile in (5, 50, 95):
            assert_percentile(
                actual[f"p{percentile:02}_voltage"],
                exact["ordered"],
                percentile / 100,
                0.01,
            )


def test_meter_estimates_are_within_five_percent(paired):
    key_columns = ("look_back_minutes", "firmware_version")
    for actual, exact in paired(
        jobs.reporting_meters_estimate, "reporting_meters_exact", *key_columns
    ):
        assert actual["reading_count"] == exact["reading_count"]
        assert actual["meter_estimate"] == pytest.approx(exact["meters"], rel=0.05)
