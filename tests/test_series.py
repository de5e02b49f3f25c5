"""Tests for the time series reports against naive reference implementations."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gridops import jobs
from gridops.timeframe import SeriesWindow
from tests.support import (
    assert_same_rows,
    time_at,
    make_reading,
    collect_rows,
    make_truck_event,
    collect_tuples,
)


def group_by_series(rows, key):
    series = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["bin_start"]):
        series[row[key]].append(row)
    return series


def find_anomalies(values, period):
    """Return `values` with every non-anomalous entry replaced by None."""
    if len(values) < 3 or None in values:
        return [None] * len(values)
    time = np.arange(len(values))
    residual = values - np.polyval(np.polyfit(time, values, 1), time)
    for phase in range(period):
        residual[phase::period] -= residual[phase::period].mean()
    low, high = np.percentile(residual, [10, 90])
    margin = 1.5 * (high - low) + 1e-9
    return [
        None if low - margin <= r <= high + margin else value
        for value, r in zip(values, residual)
    ]


def make_power_series(meter_id, values):
    return [
        make_reading(meter_id, time_at(minute - 120), active_power_kw=float(value))
        for minute, value in enumerate(values)
    ]


def detect_periods(spark, data):
    return dict(
        collect_tuples(
            jobs.meter_series_report(spark, str(data))
            .select("meter_id", "period")
            .distinct()
        )
    )


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_meter_report_flags_outliers_after_removing_trend_and_seasonality(
    spark, request, dataset
):
    data = request.getfixturevalue(dataset)
    rows = collect_rows(jobs.meter_series_report(spark, str(data)))
    columns = ["tag", "bin_start", "meter_id", "metric", "series_value"]
    expected = [
        row
        for row in data.specified("tag_minute_grid")
        if row["metric"] in ("active_power_kw", "voltage_volts")
    ]
    assert_same_rows(
        *(
            [{name: row[name] for name in columns} for row in table]
            for table in (rows, expected)
        )
    )

    assert {(row["anomaly"] is None, row["anomaly_indicator"]) for row in rows} == {
        (True, ""),
        (False, "●"),
    }
    for series in group_by_series(rows, "tag").values():
        (period,) = {row["period"] for row in series}
        assert period == 0 or 2 <= period <= len(series) / 2
        assert [row["anomaly"] for row in series] == find_anomalies(
            [row["series_value"] for row in series], period
        )


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_vehicle_report_interpolates_both_metrics_on_shared_time_axis(
    spark, request, dataset
):
    data = request.getfixturevalue(dataset)
    series_by_vehicle = group_by_series(
        collect_rows(jobs.vehicle_series_report(spark, str(data))), "vehicle_id"
    )
    bins_by_vehicle = group_by_series(data.specified("truck_bins"), "vehicle_id")
    assert series_by_vehicle.keys() == bins_by_vehicle.keys()

    for vehicle_id, series in series_by_vehicle.items():
        bins = {
            row["bin_start"].timestamp(): row for row in bins_by_vehicle[vehicle_id]
        }
        axis = np.arange(min(bins), max(bins) + 1, 5)
        assert [row["bin_start"].timestamp() for row in series] == list(axis)
        for n in "12":
            observed = {
                time: row[f"metric{n}"]
                for time, row in bins.items()
                if row[f"metric{n}"] is not None
            }
            values = [row[f"metric{n}"] for row in series]
            expected = (
                list(np.interp(axis, list(observed), list(observed.values())))
                if observed
                else [None] * len(axis)
            )
            assert values == pytest.approx(expected)
            assert [row[f"anomalies{n}"] for row in series] == find_anomalies(
                values, series[0][f"period{n}"]
            )


def test_detects_exact_period_of_noiseless_sine_waves(spark, data):
    rng = np.random.default_rng(0)
    cases = [
        (length, period)
        for length in (121, 120, 31, 12, 6, 4)
        for period in range(2, length // 2 + 1)
    ]
    sines = {
        f"{length}/{period}/{trial}": np.sin(
            2 * math.pi * np.arange(length) / period + rng.uniform(0.3, 2.8)
        )
        + rng.uniform(-1, 1) * np.arange(length)
        for length, period in cases
        for trial in range(2)
    }
    data.add(
        meter_readings=[
            row
            for name, values in sines.items()
            for row in make_power_series(name, 240 + values)
        ]
    )
    assert detect_periods(spark, data) == {
        name: int(name.split("/")[1]) for name in sines
    }


def test_detects_period_only_for_periodic_signals(spark, data):
    rng = np.random.default_rng(0)
    time = np.arange(121)
    signals = {
        "pulses": (time % 20 == 3, 20),
        "square": (time % 14 < 7, 14),
        "strong overtone": (
            np.sin(2 * math.pi * time / 12) + 1.2 * np.sin(2 * math.pi * time / 6),
            12,
        ),
        "noisy sine": (np.sin(2 * math.pi * time / 15) + rng.normal(0, 0.3, 121), 15),
        "sine with a spike": (np.sin(2 * math.pi * time / 10) + 40 * (time == 50), 10),
        "noise": (rng.normal(size=121), 0),
        "line": (0.1 * time, 0),
        "constant": (np.full(121, 240.1), 0),
    }
    data.add(
        meter_readings=[
            row
            for name, (values, _) in signals.items()
            for row in make_power_series(name, values)
        ]
    )
    assert detect_periods(spark, data) == {
        name: period for name, (_, period) in signals.items()
    }


@pytest.mark.parametrize(
    ("aggregation", "expected"),
    [
        ("avg", [2, 5, 8]),
        ("count", [3, 2, 1]),
        ("count_distinct", [2, 1.5, 1]),
        ("sum", [6, 7, 8]),
        ("max", [4, 6, 8]),
    ],
)
def test_meter_report_supports_single_tag_custom_range_and_aggregation(
    spark, data, aggregation, expected
):
    samples = [(-10, 1.0), (-9.5, 1.0), (-9, 4.0), (-8, None), (-6, 8.0), (-1, 99.0)]
    for meter_id in ("A-1", "B"):
        data.add(
            meter_readings=[
                make_reading(meter_id, time_at(minute), current_amps=amps)
                for minute, amps in samples
            ]
        )
    window = SeriesWindow(
        "*custom*", "1sec", max_bins=3, start=time_at(-10), end=time_at(-4)
    )
    report_df = jobs.meter_series_report(
        spark,
        str(data),
        tags="A-1-current_amps",
        window=window,
        aggregation=aggregation,
    )
    assert collect_tuples(report_df, "meter_id", "bin_start", "series_value") == [
        ("A-1", time_at(minute), value)
        for minute, value in zip((-10, -8, -6), expected)
    ]


def test_chart_returns_max_value_per_panel_line_and_time(spark, data):
    data.add(
        meter_readings=[
            make_reading("A", time_at(), active_power_kw=1.0, voltage_volts=9.0)
        ]
    )
    data.add(meter_readings=[make_reading("B", time_at(), active_power_kw=2.0)])
    chart_df = jobs.meter_series_chart(
        spark, str(data), split_by="none", colour_by="metric"
    )
    points = collect_tuples(chart_df, "panel", "line", "series_value")
    assert points == [("", "active_power_kw", 2.0), ("", "voltage_volts", 9.0)]


@pytest.mark.parametrize("second", ["*none*", "tire_pressure"])
def test_missing_or_duplicate_second_metric_returns_null_series(spark, data, second):
    tires = [("1", 30.0), ("2", 34.0), ("3", None)]
    data.add(
        vehicle_telemetry=[
            make_truck_event(vehicle_id, time_at(), tire_pressure=tires)
            for vehicle_id in ("T1", "T2")
        ]
    )
    report_df = jobs.vehicle_series_report(
        spark, str(data), vehicles="T1", metric1="tire_pressure", metric2=second
    )
    assert collect_tuples(report_df) == [
        ("T1", time_at(), 32.0, None, 0, 0, None, None)
    ]


def test_explicit_tags_are_correlated_across_meters(spark, data):
    data.add(
        meter_readings=make_power_series("A", [1, 2])
        + make_power_series("B", [-2, -4])
        + make_power_series("C", [5])
    )
    tag_a = "A-active_power_kw"
    tag_b = "B-active_power_kw"
    pairs = collect_tuples(jobs.tag_correlation(spark, str(data), tags=[tag_b, tag_a]))
    assert pairs == [
        (tag_a, tag_a, pytest.approx(1)),
        (tag_a, tag_b, pytest.approx(-1)),
        (tag_b, tag_b, pytest.approx(1)),
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("meter_series_report", {"aggregation": "median"}),
        ("meter_series_report", {"tags": "M-no_such_metric"}),
        ("meter_series_report", {"window": SeriesWindow("1hour", "3sec")}),
        ("meter_series_chart", {"split_by": "feeder"}),
        ("vehicle_series_report", {"metric1": "journey_id"}),
        ("metric_trend_by_minute", {"metrics": ["voltage_volts", "reading_id"]}),
        ("tag_series_stats", {"step": timedelta(0)}),
        ("exploration_report_refresh", {"metrics": "reading_id"}),
    ],
)
def test_invalid_options_raise_value_error(spark, empty_data, job, options):
    with pytest.raises(ValueError):
        getattr(jobs, job)(spark, str(empty_data), **options)
