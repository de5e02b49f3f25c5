"""End-to-end tests from the message bus to the jobs, named queries and dashboards."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridops import jobs
from gridops.functions.timestamps import parse_iso_time
from gridops.plans.catalog import register_map_queries
from gridops.sources.tables import Tables
from gridops.spec_sql import spec_sql
from gridops.streaming.digests import LAST_SEEN_DIGEST, DigestStore
from gridops.streaming.job import StreamOptions
from gridops.streaming.store import EVENT_TOPICS
from gridops.timeframe import up_to
from tests.support import (
    DataFolder,
    make_alert,
    assert_same_rows,
    time_at,
    make_bus_message,
    frame,
    make_meter_message,
    make_reading,
    collect_rows,
    corrupt_files,
    make_square_ring,
    make_truck_event,
    collect_tuples,
    make_rain_zone,
)


def make_truck_message(event_time, lon):
    event = {
        "VehicleID": "V",
        "DriverID": "D",
        "timestamp": event_time.isoformat(),
        "lat": 0.0,
        "lon": lon,
    }
    return make_bus_message("vehicle", json.dumps(event))


def make_weather_message(frame_time, lon, rate):
    feature = {
        "geometry": {"coordinates": [make_square_ring(lon, 0, 0.1)]},
        "properties": {"rainfall_rate_mm_per_hour": rate},
    }
    return make_bus_message(
        "weather",
        json.dumps(
            {"properties": {"timestamp": frame_time.isoformat()}, "features": [feature]}
        ),
    )


@pytest.fixture
def grid(data):
    """Add two transformers one degree apart. The tables put the outage, truck and storm at T0; bus messages move them to T1."""
    return data.add(
        transformers=[
            {"transformer_id": f"T{n}", "feeder_id": "F", "longitude": float(n)}
            for n in (0, 1)
        ],
        meters=[
            {"meter_id": f"M{n}", "transformer_id": f"T{n}", "longitude": float(n)}
            for n in (0, 1)
        ],
        meter_alerts=[make_alert("M0", time_at(-5))],
        vehicle_telemetry=[make_truck_event("V", time_at(1), lat="0.5", lon="0")],
        weather_frames=[
            frame(time_at(-1), [make_rain_zone(make_square_ring(0, 0, 0.1), rate=3.0)])
        ],
        bus_messages=[
            make_meter_message(
                "M0", time_at(1), "interval_reading", power_outage=False
            ),
            make_meter_message("M1", time_at(2), "outage_last_gasp"),
            make_truck_message(time_at(1), lon=1.0),
            make_weather_message(time_at(3), lon=1, rate=9.0),
            # Intentionally truncated JSON.
            make_bus_message("meter", '{"telemetry":'),
        ],
    )


def test_ingested_messages_reach_downstream_jobs_exactly_once(spark, grid, output_dir):
    for _ in range(2):
        jobs.telemetry_store_ingest(spark, str(grid), stream=StreamOptions(output_dir))
    cells_df = jobs.service_area_cells(spark, output_dir, now=time_at(10))
    assert collect_tuples(cells_df, "cell_id", "cell_status") == [
        ("7:0:0", "healthy"),
        ("7:50:0", "outage"),
    ]
    assert collect_tuples(
        jobs.vehicle_positions(spark, output_dir), "lon", "driver_id"
    ) == [(1.0, "D")]
    assert collect_tuples(
        jobs.latest_storm_zones(spark, output_dir), "rainfall_rate"
    ) == [(9.0,)]
    assert Tables(spark, output_dir)["meter_alerts"].count() == 2
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/rejected_messages"), "reject_reason"
    ) == [("bad_json",)]


def test_named_queries_match_job_specs(spark, awkward_data):
    session = spark.newSession()
    register_map_queries(session, str(awkward_data))
    queries_by_job = {
        "service_area_cells": "healthy_cells() UNION ALL SELECT * FROM outage_cells()",
        "vehicle_positions": "vehicles()",
        "vehicle_tracks": "tracks()",
        "latest_storm_zones": "weather()",
        "storm_affected_assets": "storm_transformers(9999) UNION ALL SELECT * FROM storm_feeders(9999)",
    }
    for job, query in queries_by_job.items():
        assert_same_rows(
            session.sql(f"SELECT * FROM {query}"), awkward_data.specified(job)
        )


def test_named_queries_reflect_new_messages_without_reregistration(spark, grid):
    rows = collect_tuples(jobs.live_map_queries(spark.newSession(), str(grid)))
    assert [row[1:] for row in rows if row[0] == "stored"] == [
        ("healthy_cells", "7:50:0", 1),
        ("outage_cells", "7:0:0", 1),
        ("storm_feeders", "F", 3),
        ("storm_transformers", "T0", 3),
        ("tracks", "V", 1),
        ("vehicles", "V", 0.5),
        ("weather", "heavy", 3),
    ]
    assert [row[1:] for row in rows if row[0] == "live"] == [
        ("healthy_cells", "7:0:0", 1),
        ("outage_cells", "7:50:0", 1),
        ("storm_feeders", "F", 9),
        ("storm_transformers", "T1", 9),
        ("tracks", "V", 2),
        ("vehicles", "V", 0),
        ("weather", None, 9),
    ]


def test_map_queries_read_only_files_added_since_last_catch_up(spark, grid, output_dir):
    session = spark.newSession()
    store = DataFolder(Path(output_dir))

    def corrupt_files_and_query_outages(folder):
        for table in ("meter_readings", "meter_alerts"):
            # Leave the first file intact because Spark SQL infers the schema from it.
            corrupt_files(sorted(folder.path.glob(f"{table}.parquet/**/*.parquet"))[1:])
        return collect_tuples(session.sql("FROM outage_cells()"), "cell_id")

    jobs.telemetry_store_ingest(spark, str(grid), stream=StreamOptions(output_dir))
    views = register_map_queries(session, output_dir, now=time_at(4))
    assert corrupt_files_and_query_outages(store) == [("7:50:0",)]
    grid.add(bus_messages=[make_meter_message("M0", time_at(5), "outage_last_gasp")])
    jobs.telemetry_store_ingest(spark, str(grid), stream=StreamOptions(output_dir))
    views.catch_up(time_at(10))
    assert corrupt_files_and_query_outages(store) == [("7:0:0",), ("7:50:0",)]

    register_map_queries(session, str(grid))
    assert corrupt_files_and_query_outages(grid) == [("7:0:0",)]
    grid.add(meter_readings=[make_reading("M0", time_at(-1), power_outage=False)])
    assert session.sql("FROM outage_cells()").isEmpty()


def test_outage_board_reflects_new_messages_and_as_of_time(spark, grid, output_dir):
    def refresh_board(now):
        jobs.live_outage_board(spark, str(grid), now=now, output_dir=output_dir)
        return collect_tuples(spark.read.parquet(f"{output_dir}/outage_board"))

    assert refresh_board(time_at()) == [("T0", "F", 1, 1, time_at(-5), 3.0, None, None)]
    assert refresh_board(time_at(10)) == [("T1", "F", 1, 1, time_at(2), 9.0, "V", 0.0)]
    grid.add(
        bus_messages=[
            make_meter_message(
                "M1", time_at(4), "interval_reading", power_outage=False
            ),
            make_truck_message(time_at(5), 0.0),
        ]
    )
    closest_df = jobs.live_closest_truck(
        spark, str(grid), transformers="T0", output_dir=output_dir
    )
    assert collect_tuples(closest_df) == [("T0", "V", 0.0)]
    assert refresh_board(time_at(10)) == []


def test_outage_board_matches_batch_specs_on_ingested_data(
    spark, sample_data, data, output_dir
):
    jobs.telemetry_store_ingest(
        spark, str(sample_data), stream=StreamOptions(output_dir)
    )
    store = Tables(spark, output_dir)
    snapshot = {name: store[name] for name in ("meters", "transformers")}
    snapshot |= {
        name: store[name].filter(up_to(time_at(10)))
        for name in EVENT_TOPICS
        if name != "weather_frames"
    }
    snapshot["weather_frames"] = store["weather_frames"].filter(
        F.expr(parse_iso_time("props.frame_time")) <= time_at(10)
    )
    expected = data.add(
        **{name: collect_rows(df) for name, df in snapshot.items()}
    ).query(
        f"""
        WITH dark AS (
            SELECT meter_id, max(event_time) AS last_signal FROM ({spec_sql("outage_signals")}) s
            WHERE NOT EXISTS (FROM meter_readings r
                              WHERE r.meter_id = s.meter_id AND NOT power_outage AND r.event_time > s.event_time)
            GROUP BY meter_id
        )
        SELECT transformer_id, feeder_id, count(*) AS served_meters, count(last_signal) AS meters_out,
               max(last_signal) AS last_signal, rain_rate, vehicle_id, distance_m
        FROM transformers JOIN meters USING (transformer_id) LEFT JOIN dark USING (meter_id)
        JOIN ({spec_sql("closest_vehicle_per_transformer")}) USING (transformer_id)
        LEFT JOIN ({spec_sql("storm_affected_assets")}) ON asset_type = 'transformer' AND asset_id = transformer_id
        GROUP BY ALL HAVING meters_out > 0"""
    )
    assert expected
    assert_same_rows(jobs.live_outage_board(spark, str(sample_data)), expected)


def test_digest_does_not_reread_processed_files(spark, data, output_dir):
    data.add(
        meter_readings=[
            make_reading("M", time_at(minute)) for minute in (-9, -8, -7, 30)
        ]
    )
    digest_store = DigestStore(Tables(spark, str(data)), output_dir)
    assert collect_tuples(*digest_store.as_of(time_at(), LAST_SEEN_DIGEST)) == [
        ("M", time_at(-7)),
        ("M", time_at(30)),
    ]
    corrupt_files(data.path.glob("meter_readings.parquet/*"))
    data.add(meter_readings=[make_reading("N", time_at(1))])
    assert collect_tuples(*digest_store.as_of(time_at(1), LAST_SEEN_DIGEST)) == [
        ("M", time_at(-7)),
        ("M", time_at(30)),
        ("N", time_at(1)),
    ]


def test_outage_board_does_not_reread_processed_messages(spark, grid, output_dir):
    jobs.live_outage_board(spark, str(grid), output_dir=output_dir)
    corrupt_files(Path(output_dir).glob("*.parquet/batch=1/**/*.parquet"))
    grid.add(bus_messages=[make_meter_message("M0", time_at(6), "outage_last_gasp")])
    board_df = jobs.live_outage_board(spark, str(grid), output_dir=output_dir)
    assert collect_tuples(board_df, "transformer_id", "last_signal", "rain_rate") == [
        ("T0", time_at(6), None),
        ("T1", time_at(2), 9.0),
    ]


def test_feeder_balance_compares_rated_feeders_with_their_substation(spark, data):
    ratings = {"A": 100, "B": 300, "C": 0}
    loads = {"A": 50.0, "B": 30.0, "C": 7.0}
    data.add(
        feeders=[
            {"feeder_id": name, "substation_id": "S", "max_load_kw": kw}
            for name, kw in ratings.items()
        ],
        transformers=[{"transformer_id": name, "feeder_id": name} for name in ratings],
        meters=[
            {"meter_id": name, "transformer_id": name[0]}
            for name in (*ratings, "A quiet")
        ],
        meter_readings=[make_reading("A quiet", time_at(8, -1), active_power_kw=999.0)],
        bus_messages=[
            make_meter_message(name, time_at(8), "interval_reading", active_power_kw=kw)
            for name, kw in loads.items()
        ],
    )
    assert collect_tuples(jobs.feeder_balance_refresh(spark, str(data))) == [
        ("A", "S", 2, 1, 50.0, 0.5, pytest.approx(0.3)),
        ("B", "S", 1, 0, 30.0, 0.1, pytest.approx(-0.1)),
        ("C", "S", 1, 0, 7.0, None, None),
    ]
