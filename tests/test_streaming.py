"""Tests for streaming job output and the state visible to readers between micro-batches."""

import json
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gridops import jobs
from gridops.streaming.dashboard import read_tile
from gridops.streaming.job import StreamOptions
from gridops.streaming.minutes import compute_run_totals
from gridops.streaming.storms import read_storm_table
from tests.support import (
    make_alert,
    assert_same_rows,
    time_at,
    make_bus_message,
    frame,
    make_reading,
    collect_rows,
    make_square_ring,
    collect_tuples,
    make_rain_zone,
)


def make_message_with_id(message_type, **telemetry):
    fields = {
        "meter_id": "M",
        "timestamp": "2024-06-01T01:09:00",
        "message_type": message_type,
        **telemetry,
    }
    return make_bus_message(
        "meter", json.dumps({"messageId": "id", "telemetry": fields})
    )


def read_raw_rows(spark, path):
    """Read a table as plain Parquet, as an external consumer would, dropping the `batch` column."""
    return collect_tuples(spark.read.parquet(path).drop("batch"))


def make_thd_reading(minute, thd_percent, arrives=None):
    return make_reading(
        "M",
        time_at(minute),
        thd_current_percent=thd_percent,
        enqueued_time=time_at(arrives or minute),
    )


def test_meter_ingest_writes_typed_tables_and_batch_metrics(spark, data, output_dir):
    # The truncated JSON body is synthetic test data.
    valid_messages = [
        make_message_with_id("last_gasp", signal_strength_dbm=-80, retry_attempts=3),
        make_message_with_id("interval_reading"),
    ]
    valid_messages.append(
        make_message_with_id("battery_warning", signal_strength_dbm=-80.7)
    )
    data.add(
        bus_messages=[
            *valid_messages,
            make_bus_message("meter", '{"telemetry": {'),
            make_bus_message("vehicle", "{}"),
        ]
    )
    jobs.meter_stream_ingest(spark, str(data), stream=StreamOptions(output_dir))

    last_gasp_df = spark.read.parquet(f"{output_dir}/last_gasp")
    assert collect_tuples(
        last_gasp_df, "signal_strength_dbm", "retry_attempts", "enqueued_time"
    ) == [(-80, 3, time_at())]
    assert dict(last_gasp_df.dtypes)["signal_strength_dbm"] == "int"
    assert last_gasp_df.first().processed_time is not None
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/battery_warning"), "signal_strength_dbm"
    ) == [(None,)]
    quarantine_df = spark.read.parquet(f"{output_dir}/meter_quarantine")
    assert collect_tuples(quarantine_df, "body", "reject_reason") == [
        ('{"telemetry": {', "bad_json")
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/meter_batches"),
        "batch",
        "total",
        "accepted",
        "rejected",
    ) == [(0, 4, 3, 1)]


def test_sustained_alert_is_appended_once_after_late_data_can_no_longer_retract_it(
    spark, data, output_dir
):
    def ingest_and_get_final_and_open_alerts(*readings):
        data.add(meter_readings=list(readings))
        result = collect_tuples(
            jobs.thd_sustained_alert_stream(
                spark, str(data), stream=StreamOptions(output_dir)
            )
        )
        tables = [
            read_raw_rows(spark, f"{output_dir}/{prefix}sustained_alerts")
            for prefix in ("", "open_")
        ]
        assert result == tables[0] + tables[1]
        return tables

    retracted_alert = ("M", time_at(0), time_at(10), 9.0)
    final_alert = ("M", time_at(6), time_at(60), 9.5)
    assert ingest_and_get_final_and_open_alerts(
        make_thd_reading(0, 8.0), make_thd_reading(6, 8.5), make_thd_reading(10, 9.0)
    ) == [[], [retracted_alert]]
    assert ingest_and_get_final_and_open_alerts(
        make_thd_reading(3, 7.5, arrives=12), make_reading("other", time_at(50))
    ) == [[], []]
    assert ingest_and_get_final_and_open_alerts(
        make_thd_reading(60, 9.5), make_thd_reading(90, 11.0)
    ) == [[final_alert], []]
    assert ingest_and_get_final_and_open_alerts(make_thd_reading(200, 12.0)) == [
        [final_alert],
        [],
    ]


def test_sustained_alert_supports_custom_metric_threshold_and_duration(spark, data):
    data.add(
        meter_readings=[
            make_reading("M", time_at(minute), voltage_volts=250.0 + minute)
            for minute in range(5)
        ]
    )
    alerts_df = jobs.thd_sustained_alert_stream(
        spark,
        str(data),
        metric="voltage_volts",
        threshold=250,
        duration=timedelta(minutes=2),
    )
    assert collect_tuples(
        alerts_df, "episode_start", "alert_time", "voltage_volts"
    ) == [(time_at(1), time_at(3), 253.0)]


def test_reporting_gap_is_emitted_while_open_and_closed_when_meter_resumes(
    spark, data, output_dir
):
    def detect_gaps(now):
        return collect_tuples(
            jobs.unresponsive_meter_stream(
                spark, str(data), now=now, stream=StreamOptions(output_dir)
            )
        )

    data.add(
        meter_readings=[
            make_reading("M", time_at(-20, 59)),
            make_reading("M", time_at(-17)),
        ]
    )
    assert detect_gaps(time_at(-14, -1)) == []
    assert detect_gaps(time_at(-14)) == [("M", time_at(-17), time_at(-14), None)]
    data.add(meter_readings=[make_reading("M", time_at(-1))])
    assert detect_gaps(time_at()) == [("M", time_at(-17), time_at(-14), time_at(-1))]


def test_restart_with_later_now_reports_no_spurious_gaps(spark, data, output_dir):
    data.add(
        meter_readings=[make_reading("M", time_at(minute)) for minute in range(-5, 11)]
    )
    for now in (time_at(), time_at(10)):
        assert jobs.unresponsive_meter_stream(
            spark, str(data), now=now, stream=StreamOptions(output_dir)
        ).isEmpty()


def test_late_file_is_processed_rejected_or_quarantined_but_never_dropped(
    spark, data, output_dir
):
    def ingest_and_detect_gaps(*minutes, **options):
        data.add(
            meter_readings=[make_reading("M", time_at(minute)) for minute in minutes]
        )
        stream = StreamOptions(
            output_dir, max_disorder=timedelta(minutes=30), **options
        )
        return collect_tuples(
            jobs.unresponsive_meter_stream(spark, str(data), stream=stream), "last_seen"
        )

    assert ingest_and_detect_gaps(-90, -1) == [(time_at(-90),)]
    assert ingest_and_detect_gaps(-30) == [(time_at(-90),), (time_at(-30),)]
    with pytest.raises(
        StreamingQueryException, match="1 new messages belong to a time"
    ):
        ingest_and_detect_gaps(-70)
    assert ingest_and_detect_gaps(set_aside_disorder=True) == [
        (time_at(-90),),
        (time_at(-30),),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/set_aside_silences"), "event_time"
    ) == [(time_at(-70),)]


def test_dedup_fails_on_duplicate_enqueued_before_emitted_message(
    spark, data, output_dir
):
    def ingest_and_deduplicate(enqueued_time):
        data.add(
            bus_messages=[
                make_bus_message("meter", '{"messageId": "m"}', enqueued_time)
            ]
        )
        return collect_tuples(
            jobs.message_dedup_stream(
                spark, str(data), stream=StreamOptions(output_dir)
            ),
            "enqueued_time",
        )

    assert ingest_and_deduplicate(time_at(5)) == [(time_at(5),)]
    with pytest.raises(StreamingQueryException, match="out of order"):
        ingest_and_deduplicate(time_at(4))


def test_late_event_merges_outage_episodes_which_close_once_both_sources_advance(
    spark, data, tmp_path
):
    output_dir = str(tmp_path / "my output")

    def detect_episodes():
        return collect_tuples(
            jobs.outage_episodes_stream(
                spark, str(data), stream=StreamOptions(output_dir)
            )
        )

    data.add(meter_alerts=[make_alert("M", time_at(0)), make_alert("M", time_at(4))])
    assert len(detect_episodes()) == 2
    data.add(
        meter_readings=[
            make_reading("M", time_at(2), power_outage=True, enqueued_time=time_at(9))
        ]
    )
    assert detect_episodes() == [("M", time_at(0), time_at(4), 3, 2)]
    assert read_raw_rows(spark, f"{output_dir}/outage_episodes") == []
    data.add(meter_readings=[make_reading("M", time_at(17), power_outage=False)])
    assert (
        detect_episodes()
        and read_raw_rows(spark, f"{output_dir}/outage_episodes") == []
    )
    data.add(meter_alerts=[make_alert("other", time_at(17), "battery_warning")])
    assert (
        detect_episodes()
        == read_raw_rows(spark, f"{output_dir}/outage_episodes")
        == [("M", time_at(0), time_at(4), 3, 2)]
    )


def test_stream_joins_with_max_lateness_evict_old_state(spark, data, output_dir):
    def make_messages(outage_id, event_time):
        return {
            "outage_events": [{"outage_id": outage_id, "start_time": event_time}],
            "meter_alerts": [make_alert("M", event_time, outage_id=outage_id)],
            "weather_frames": [
                frame(event_time, [make_rain_zone(make_square_ring(0, 0, 0.01))])
            ],
        }

    data.add(meters=[{"meter_id": "M"}], **make_messages("old", time_at(-300))).add(
        **make_messages("new", time_at())
    )
    for job, query_name in (
        (jobs.outage_gasp_stream_join, "gasp-matches"),
        (jobs.outage_weather_stream, "gasps-in-rain"),
    ):
        assert (
            job(
                spark,
                str(data),
                max_lateness=timedelta(hours=1),
                stream=StreamOptions(output_dir),
            ).count()
            == 2
        )
        for side in ("left", "right"):
            state_df = (
                spark.read.format("statestore")
                .option("joinSide", side)
                .load(f"{output_dir}/checkpoints/{query_name}")
            )
            buffered_df = state_df.select("value.*")
            time_column = next(
                column for column, dtype in buffered_df.dtypes if dtype == "timestamp"
            )
            assert set(collect_tuples(buffered_df, time_column)) == {(time_at(),)}


def test_late_weather_frame_updates_its_minute_in_both_storm_tables(
    spark, data, output_dir
):
    data.add(
        transformers=[
            {"transformer_id": f"T{n}", "feeder_id": "F", "longitude": float(n)}
            for n in (0, 1)
        ],
        meters=[{"meter_id": f"M{n}", "transformer_id": f"T{n}"} for n in (0, 1)],
        weather_frames=[
            frame(time_at(minute, 10), [make_rain_zone(make_square_ring(0, 0, 0.1))])
            for minute in (0, 1)
        ],
    )
    jobs.storm_outage_stream(spark, str(data), stream=StreamOptions(output_dir))
    data.add(
        weather_frames=[
            frame(time_at(0, 20), [make_rain_zone(make_square_ring(1, 0, 0.1))]),
            frame(time_at(1, 20), []),
        ]
    )
    outages_df = jobs.storm_outage_stream(
        spark, str(data), stream=StreamOptions(output_dir)
    )

    meters_df = read_storm_table(spark, output_dir, "storm_outage_meters")
    meters_df = meters_df.join(outages_df, ["minute_start", "outage_id"], "left")
    assert collect_tuples(meters_df, "minute_start", "component_id", "meter_id") == [
        (time_at(0), "F", "M0"),
        (time_at(0), "F", "M1"),
        (time_at(0), "T1", "M1"),
    ]


def test_counters_process_backlog_in_batches_and_compute_run_totals(spark, data):
    data.add(
        meter_readings=[make_reading("A", time_at(0)), make_reading("A", time_at(1))],
        meter_alerts=[make_alert("A", time_at(0), "last_gasp")],
    )
    data.add(
        meter_readings=[
            make_reading("A", time_at(0, 30)),
            make_reading("B", time_at(0, 30)),
        ]
    )
    counters_df = jobs.cycle_counters_stream(
        spark, str(data), stream=StreamOptions(files_per_batch=2)
    )
    assert collect_tuples(
        counters_df, "minute_start", "reading_count", "active_meters"
    ) == [(time_at(0), 3, 2), (time_at(1), 1, 1)]
    totals = collect_tuples(
        compute_run_totals(counters_df),
        "minutes",
        "reading_count",
        "failure_count",
        "message_count",
    )
    assert totals == [(2, 4, 1, 5)]


def test_dashboard_tiles_match_standalone_queries(
    spark, awkward_data, data, output_dir
):
    table_names = ("meter_readings", "meters", "transformers", "feeders")
    data.add(
        **{name: awkward_data.query(f"SELECT * FROM {name}") for name in table_names}
    )
    jobs.meter_dashboard_refresh(spark, str(data), now=time_at(), output_dir=output_dir)
    job_by_tile = {
        "totals": "meter_totals",
        "class_minute": "class_minute_energy",
        "cell_status": "cell_status_map",
    }
    for tile, job in job_by_tile.items():
        assert_same_rows(read_tile(spark, output_dir, tile), data.specified(job))


def test_dashboard_keeps_refreshing_without_new_messages(spark, data):
    data.add(
        meters=[{"meter_id": "M"}],
        bus_messages=[make_message_with_id("interval_reading", energy_net_kwh=2.5)],
    )
    one_second = timedelta(seconds=1)
    tile_df = jobs.meter_dashboard_refresh(
        spark,
        str(data),
        now=time_at(11, 59),
        refresh_interval=one_second,
        repeat_for=one_second,
    )
    assert collect_tuples(tile_df, "unresponsive_meter_count", "energy_net_kwh") == [
        (1, 2.5)
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, data, output_dir):
    session, results = spark.newSession(), []
    options = StreamOptions(output_dir, interval=timedelta(milliseconds=200))
    job_thread = threading.Thread(
        target=lambda: results.append(
            jobs.reading_enrichment_stream(session, str(data), stream=options)
        )
    )
    job_thread.start()
    while job_thread.is_alive() and not session.streams.active:
        time.sleep(0.05)
    (query,) = session.streams.active
    try:
        for meter_id in "AB":
            data.add(meter_readings=[make_reading(meter_id, time_at())])
            query.processAllAvailable()
    finally:
        query.stop()
        job_thread.join()
    assert sorted(row["meter_id"] for row in collect_rows(results[0])) == ["A", "B"]
