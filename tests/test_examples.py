"""Small test cases with hand-computed results for the most error-prone rules and options."""

import json

import pytest

from gridops import jobs
from gridops.plans.meters.exploration import MeterFilter
from gridops.timeframe import DAY, SeriesWindow
from tests.support import (
    make_alert,
    time_at,
    frame,
    make_reading,
    collect_rows,
    make_square_ring,
    make_truck_event,
    collect_tuples,
    make_rain_zone,
)


def test_meter_is_unresponsive_after_more_than_two_minute_boundaries(spark, data):
    data.add(
        meters=[{"meter_id": meter_id} for meter_id in ("in time", "quiet", "never")],
        meter_readings=[
            make_reading("in time", time_at(-2), energy_net_kwh=-0.125),
            make_reading("quiet", time_at(-2, -1)),
        ],
    )
    summary_df = jobs.class_feeder_summary(spark, str(data))
    assert collect_tuples(
        summary_df,
        "feeder_name",
        "meter_count",
        "unresponsive_meter_count",
        "energy_net_kwh",
    ) == [(None, 3, 2, -0.13)]


def test_drill_path_filters_all_facets(spark, data):
    data.add(
        feeders=[
            {"feeder_id": name, "feeder_name": name, "substation_id": "S"}
            for name in ("F1", "F2")
        ],
        transformers=[
            {"transformer_id": f"T{n}", "feeder_id": f"F{n}"} for n in (1, 2)
        ],
        meters=[
            {"meter_id": f"M{n}", "transformer_id": f"T{n}", "city": f"C{n}"}
            for n in (1, 2)
        ],
        meter_readings=[make_reading("M1", time_at()), make_reading("M2", time_at())],
    )
    facets_df = jobs.exploration_facets(
        spark, str(data), service_classes=None, drill_path=["S", "F2"]
    )
    assert collect_tuples(facets_df, "facet", "facet_value", "meter_count") == [
        ("all", None, 1),
        ("city", "C2", 1),
        ("feeder_name", "F2", 1),
        ("service_class", "x", 1),
    ]


def test_custom_range_is_binned_by_a_widened_step(spark, data):
    data.add(
        meter_readings=[
            make_reading("M", time_at(minute), active_power_kw=-minute)
            for minute in (-301, -300, -297, -60)
        ]
    )
    bins_df = jobs.series_window_steps(
        spark,
        str(data),
        start=time_at(-300),
        end=time_at(-60),
        preferred_steps="g - 1MIN",
        bin_limits=[100],
    )
    assert collect_tuples(
        bins_df, "bin_start", "step_seconds", "widened", "avg_power_kw"
    ) == [
        (time_at(-300), 300, True, 298.5),
        (time_at(-60), 300, True, 60.0),
    ]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("vehicle_tracking_feed", ["enqueued_time", "vehicle_id"]),
        ("vehicle_fleet_roster", ["vehicle_id"]),
    ],
)
def test_vehicle_lists_are_sorted_descending(spark, awkward_data, job, order):
    sort_keys = [
        [row[column] for column in order]
        for row in collect_rows(getattr(jobs, job)(spark, str(awkward_data)))
    ]
    assert len(sort_keys) > 5
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_truck_with_invalid_latest_position_can_be_dispatched_but_is_not_closest(
    spark, data
):
    data.add(
        transformers=[{"transformer_id": "T"}],
        meters=[{"meter_id": "M", "transformer_id": "T"}],
        meter_alerts=[make_alert("M", time_at())],
        vehicle_telemetry=[
            make_truck_event("near", time_at(-2), lat="0.01", lon="0"),
            make_truck_event("near", time_at(-1), lat="999.0", lon="0"),
            make_truck_event("far", time_at(-9), lat="1", lon="0"),
        ],
    )
    closest_df = jobs.closest_vehicle_per_transformer(spark, str(data))
    assert collect_tuples(closest_df, "vehicle_id", "distance_miles") == [
        ("far", pytest.approx(69.0934, abs=1e-4))
    ]
    assert collect_tuples(jobs.crew_dispatch(spark, str(data)), "vehicle_id") == [
        ("near",)
    ]


def test_returns_no_storm_zones_when_latest_frame_is_empty(spark, data):
    data.add(
        weather_frames=[
            frame(
                "2024-06-01T02:59:00+02:00", [make_rain_zone(make_square_ring(0, 0, 1))]
            ),
            frame(time_at(), []),
        ]
    )
    assert collect_rows(jobs.latest_storm_zones(spark, str(data))) == []


def test_line_intersects_storm_zone_that_contains_none_of_its_vertices(spark, data):
    lines = [[[-9, -9], [9, 9]], [[-9, -8.9], [9, 9.1]]]
    features = [
        {"geometry": {"type": "LineString", "coordinates": points}} for points in lines
    ]
    data.add(
        weather_frames=[
            frame(
                time_at(), [make_rain_zone(make_square_ring(3.3, 3.31, 0.02), rate=4.0)]
            )
        ],
        line_files=[
            {"file_name": "a", "file_text": json.dumps({"features": features})}
        ],
    )
    assert collect_tuples(jobs.lines_in_storm(spark, str(data))) == [
        ("a", 0, None, 1, 4.0)
    ]


def test_restoration_requires_a_strictly_later_reading_with_outage_flag_false(
    spark, data
):
    outage_flags = {-10: False, -9: None, -8: True, -4: False, -3: False}
    data.add(
        meters=[{"meter_id": "M"}, {"meter_id": "unaffected"}],
        meter_alerts=[
            make_alert("M", time_at(-10), outage_id="O1"),
            make_alert("M", time_at(-9), outage_id="O2"),
        ],
        meter_readings=[
            make_reading("M", time_at(minute), power_outage=flag)
            for minute, flag in outage_flags.items()
        ],
    )
    assert collect_tuples(
        jobs.outage_restoration(spark, str(data)), "outage_id", "minutes_out"
    ) == [("O1", 6), ("O2", 5)]
    assert collect_tuples(jobs.feeder_reliability(spark, str(data))) == [
        (None, 2, 1, 0.5, 3.0, 6.0)
    ]


@pytest.fixture
def grid(data):
    """Add one feeder with meters A and B on transformer T1 and C on T2, plus meter D on an unknown transformer."""
    return data.add(
        substations=[{"substation_id": "S", "capacity_mva": 0}],
        feeders=[{"feeder_id": "F", "substation_id": "S", "max_load_kw": 8}],
        transformers=[
            {"transformer_id": transformer_id, "feeder_id": "F", "kva_rating": 10}
            for transformer_id in ("T1", "T2")
        ],
        meters=[
            {
                "meter_id": meter_id,
                "transformer_id": transformer_id,
                "city": f"{meter_id}ville",
            }
            for meter_id, transformer_id in zip("ABCD", ("T1", "T1", "T2", "T9"))
        ],
    )


def test_counts_outages_without_last_gasp_or_outage_id_and_merges_overlaps(spark, grid):
    grid.add(
        meter_alerts=[
            make_alert("B", time_at(-20)),
            make_alert("C", time_at(-16), outage_id="one"),
            make_alert("C", time_at(-12), outage_id="two"),
        ],
        meter_readings=[
            *(
                make_reading("A", time_at(minute), power_outage=True)
                for minute in (-40, -30)
            ),
            *(
                make_reading(meter_id, time_at(-10), power_outage=False)
                for meter_id in "ABC"
            ),
        ],
    )
    meters_out = dict(
        collect_tuples(
            jobs.outage_timeline(spark, str(grid)), "bin_start", "meters_out"
        )
    )
    assert meters_out == {
        time_at(minute): 1 + (minute >= -20) + (minute >= -16)
        for minute in range(-40, -10)
    }
    reliability_df = jobs.feeder_reliability(spark, str(grid)).filter("feeder_id = 'F'")
    assert collect_tuples(reliability_df, "saifi", "saidi_minutes") == [
        (1.0, pytest.approx((30 + 10 + 6) / 3))
    ]


def test_peak_loading_averages_per_meter_before_summing_per_asset(spark, grid):
    loads = [
        ("A", time_at(-2), 4.0),
        ("A", time_at(-2, 30), 8.0),
        ("B", time_at(-2), 6.0),
        ("A", time_at(-1), 10.0),
        ("D", time_at(-1), 99.0),
    ]
    grid.add(
        meter_readings=[
            make_reading(m, t, apparent_power_kva=kva, active_power_kw=kva / 2)
            for m, t, kva in loads
        ]
    )
    assert collect_tuples(jobs.asset_peak_loading(spark, str(grid))) == [
        ("feeder", "F", 8, 6, 5.5, 0.75, 0),
        ("substation", "S", 0, 12, 11, None, 2),
        ("transformer", "T1", 10, 12, 11, 1.2, 1),
    ]


def test_outage_is_traced_to_lowest_common_ancestor_of_its_registered_meters(
    spark, grid
):
    meters_by_outage = {
        "one": ("A", "stranger"),
        "two": ("A", "C"),
        "three": ("C", "D"),
    }
    alerts = [
        make_alert(meter, time_at(), outage_id=outage)
        for outage, meters in meters_by_outage.items()
        for meter in meters
    ]
    grid.add(
        meter_alerts=alerts * 2,
        outage_events=[{"outage_id": "quiet", "start_time": time_at()}],
    )
    correlation_df = jobs.outage_gasp_correlation(spark, str(grid))
    assert collect_tuples(
        correlation_df, "outage_id", "gasp_count", "component_id", "served_meters"
    ) == [
        ("one", 2, "T1", 2),
        ("quiet", 0, None, None),
        ("three", 2, None, None),
        ("two", 2, "F", 3),
    ]


def test_storm_exposure_ends_at_next_frame_or_after_five_minutes(spark, data):
    overlapping_zones = [
        make_rain_zone(make_square_ring(0, 0, 0.1), rate=2.0),
        make_rain_zone(make_square_ring(0, 0, 0.2), rate=5.0),
    ]
    event_times = (
        time_at(-30, -1),
        time_at(-30),
        time_at(-25),
        time_at(-25, 1),
        time_at(-10),
        time_at(-9),
    )
    data.add(
        weather_frames=[
            frame(time_at(-30), overlapping_zones),
            frame(time_at(-10), overlapping_zones[:1]),
            frame(time_at(-9), []),
        ],
        vehicle_telemetry=[
            make_truck_event("V", time, lat="0", lon=" 0 ") for time in event_times
        ],
    )
    assert collect_tuples(jobs.vehicle_storm_exposure(spark, str(data))) == [
        ("V", "heavy", 3, time_at(-30), time_at(-10), 5.0)
    ]


def test_deviation_is_measured_to_the_nearest_point_of_any_segment(spark, data):
    route = {"route_id": "7", "points": [[0, 0], [0, 10], [10, 10]]}
    positions = [("0", "5"), ("1", "5"), ("-3", "-4"), ("999.0", "0")]
    data.add(
        route_files=[{"file_name": "a.json", "file_text": json.dumps([route])}],
        vehicle_telemetry=[
            make_truck_event("Truck7", time_at(), lat=lat, lon=lon)
            for lat, lon in positions
        ],
    )
    assert collect_tuples(jobs.route_deviation(spark, str(data))) == [
        ("Truck7", "7", 3, 2.0, 5.0, 2)
    ]


def test_rollup_distinguishes_subtotals_from_orphaned_meters(spark, grid):
    energy_readings = [("A", 1.0), ("A", 2.0), ("D", 4.0), ("stranger", 8.0)]
    grid.add(
        meter_readings=[
            make_reading(meter, time_at(), energy_net_kwh=energy)
            for meter, energy in energy_readings
        ]
    )
    top_levels_df = jobs.hierarchy_rollup(spark, str(grid)).filter("depth <= 1")
    assert collect_tuples(
        top_levels_df,
        "depth",
        "substation_id",
        "meter_count",
        "reporting_meters",
        "energy_net_kwh",
    ) == [
        (0, None, 4, 2, 7.0),
        (1, None, 1, 1, 4.0),
        (1, "S", 3, 1, 3.0),
    ]


def test_ledger_deduplicates_resends_fills_gaps_and_reconciles_reading_counts(
    spark, grid, output_dir
):
    def make_interval_reading(
        meter_id, minute, energy_kwh, interval_minutes=60.0, **fields
    ):
        return make_reading(
            meter_id,
            time_at(minute),
            energy_net_kwh=energy_kwh,
            interval_minutes=interval_minutes,
            **fields,
        )

    def run_ledger():
        ledger_df = jobs.hourly_energy_ledger(spark, str(grid), output_dir=output_dir)
        return [
            row[1:]
            for row in collect_tuples(ledger_df, "hour_start", "energy_kwh", "quality")
        ]

    future_reading = make_interval_reading("A", 11, 1.0, enqueued_time=time_at())
    invalid_readings = [
        make_interval_reading("X", 0, 1.0),
        make_interval_reading("A", 0, None),
        make_interval_reading("A", 0, 1.0, 0.0),
        future_reading,
    ]
    grid.add(
        meter_readings=[
            make_interval_reading("A", -120, 9.0),
            make_interval_reading("A", -120, 2.0),
            make_interval_reading("A", 0, 3.0, 30.0),
            *invalid_readings,
        ]
    )
    assert run_ledger() == [(2.0, "measured"), (4.0, "estimated"), (6.0, "scaled")]
    grid.add(
        meter_readings=[make_interval_reading("A", -60, 5.0, enqueued_time=time_at(30))]
    )
    assert run_ledger() == [(2.0, "measured"), (5.0, "measured"), (6.0, "scaled")]
    assert collect_tuples(spark.read.parquet(f"{output_dir}/energy_ledger/totals")) == [
        (3, 1, 4)
    ]
    reject_reasons = collect_tuples(
        spark.read.parquet(f"{output_dir}/energy_ledger/rejected_readings"),
        "reject_reason",
    )
    assert reject_reasons == [
        ("no_energy",),
        ("no_interval",),
        ("unregistered_meter",),
        ("wrong_clock",),
    ]


def test_response_time_uses_first_truck_in_range_after_outage_start(spark, grid):
    positions = [
        ("early", -1, "0"),
        ("far", 1, "0.0091"),
        ("Y", 3, "0.0089"),
        ("X", 3, "0"),
        ("late", 121, "0"),
    ]
    grid.add(
        meter_alerts=[
            make_alert("A", time_at(), outage_id="O"),
            make_alert("B", time_at(2), outage_id="O"),
        ],
        vehicle_telemetry=[
            make_truck_event(truck, time_at(minute), lat=lat, lon="0")
            for truck, minute, lat in positions
        ],
    )
    assert collect_tuples(jobs.crew_response_times(spark, str(grid))) == [
        ("O", "T1", 2, time_at(), 2, "X", time_at(3), 3.0)
    ]
    closest_df = jobs.closest_vehicle_per_transformer(
        spark, str(grid), transformers="T2"
    )
    assert collect_tuples(closest_df, "transformer_id", "vehicle_id") == [("T2", "X")]


def test_meter_filter_applies_to_report_trend_and_map(spark, grid):
    grid.add(
        meter_readings=[
            make_reading(meter, time_at(), energy_net_kwh=2.0**n)
            for n, meter in enumerate("ABCD")
        ]
    )
    filter_kwargs = {"meters": MeterFilter(substation_ids="S", hidden_cities="Aville")}
    report_df = jobs.exploration_report_refresh(
        spark, str(grid), metrics="energy_net_kwh", **filter_kwargs
    )
    assert (
        collect_tuples(report_df, "meter_count", "energy_net_kwh", "avg_energy_net_kwh")
        == [(2, 6.0, 3.0)] * 3
    )
    assert collect_tuples(
        jobs.energy_map_points(spark, str(grid), **filter_kwargs), "energy_net_kwh"
    ) == [(6.0,)]
    trend_df = jobs.metric_trend_by_minute(
        spark, str(grid), metrics="energy_net_kwh", **filter_kwargs
    )
    assert collect_tuples(trend_df, "avg_value") == [(3.0,)]


def test_long_range_widens_report_step_but_not_fixed_step(spark, grid):
    power_by_meter = {"A": (1.0, 3.0), "C": (2.0, 6.0)}
    grid.add(
        meter_readings=[
            make_reading(meter, time_at(minute), active_power_kw=power)
            for meter in power_by_meter
            for minute, power in zip((-2000, -1), power_by_meter[meter])
        ]
    )
    tag_a, tag_c = (f"{meter}-active_power_kw" for meter in power_by_meter)
    job_kwargs = {
        "tags": [tag_a, tag_c],
        "window": SeriesWindow("30days", "1min", max_bins=100),
    }
    report_df = jobs.tag_comparison_report(spark, str(grid), **job_kwargs)
    assert collect_tuples(
        report_df, "tag", "tag1", "step_seconds", "correlation_coefficient", "avg_value"
    ) == [
        (tag_a, tag_a, 43200, 1.0, 1.0),
        (tag_a, tag_c, 43200, pytest.approx(1), None),
        (tag_c, tag_c, 43200, 1.0, 2.0),
    ]
    assert collect_tuples(
        jobs.tag_series_stats(spark, str(grid), **job_kwargs), "bin_count"
    ) == [(4,), (4,)]
    assert jobs.tag_correlation(spark, str(grid), **job_kwargs).count() == 3
    assert collect_tuples(
        jobs.load_period_detection(spark, str(grid), span=2 * DAY), "bin_count"
    ) == [(2000,), (2000,)]
