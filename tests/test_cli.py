from datetime import timedelta

import pytest

from gridops import cli, jobs
from gridops.streaming.job import StreamOptions
from gridops.timeframe import SeriesWindow
from tests.support import time_at, make_reading, make_truck_event, collect_tuples


def parse_job_arguments(command_line):
    args = cli.build_parser().parse_args(command_line.split())
    return cli.build_job_kwargs(getattr(jobs, args.job), args)


def test_parses_options_into_typed_arguments():
    alert_kwargs = parse_job_arguments(
        "thd_sustained_alert_stream in --threshold 9 --duration 5min --interval 10sec --output-dir out"
    )
    assert alert_kwargs == {
        "metric": "thd_current_percent",
        "threshold": 9.0,
        "duration": timedelta(minutes=5),
        "stream": StreamOptions("out", interval=timedelta(seconds=10)),
    }
    report_kwargs = parse_job_arguments(
        "meter_series_report in --tags A-power_factor B-power_factor --period 1day --now 2024-06-01"
    )
    assert report_kwargs["tags"] == ["A-power_factor", "B-power_factor"]
    assert report_kwargs["window"] == SeriesWindow("1day", "1min", now=time_at(-60))
    assert (
        parse_job_arguments("load_reference_tables in --overwrite")["overwrite"] is True
    )
    assert parse_job_arguments("series_window_steps in --bin-limits 200 500")[
        "bin_limits"
    ] == [200, 500]


@pytest.mark.parametrize(
    "command_line",
    ["no_such_job in", "meter_summary in --span soon", "score_failure_risk in"],
)
def test_rejects_invalid_command_lines(command_line):
    with pytest.raises(SystemExit):
        parse_job_arguments(command_line)


@pytest.fixture
def run(spark, data, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_and_read(job, options):
        cli.main([job, str(data), "--save-as", output_dir, *options.split()])
        return spark.read.parquet(output_dir)

    return run_and_read


def test_reading_details_filters_by_meter_and_time_range(run, data):
    data.add(
        meter_readings=[
            make_reading(meter_id, time_at(minute))
            for meter_id in "ABC"
            for minute in (-300, -200, 0)
        ]
    )
    result_df = run(
        "reading_details",
        "--meters A C --start 2024-05-31T21:00 --end 2024-05-31T22:00",
    )
    assert collect_tuples(result_df, "meter_id", "event_time") == [
        ("A", time_at(-200)),
        ("C", time_at(-200)),
    ]


def test_tracking_feed_filters_by_vehicle_without_lookback(run, data):
    data.add(
        vehicle_telemetry=[
            make_truck_event(vehicle_id, time_at(minute))
            for vehicle_id in ("T1", "T2")
            for minute in (-70, -30)
        ]
    )
    result_df = run("vehicle_tracking_feed", "--vehicles T2 --look-back none")
    assert collect_tuples(result_df, "vehicle_id", "event_time") == [
        ("T2", time_at(-30))
    ]
