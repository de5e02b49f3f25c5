"""Micro-batch boundaries, restarts and crashes must not change a streaming job's output."""

import random

import pytest

from gridops import jobs
from gridops.streaming.job import StreamOptions
from tests.awkward_grid import generate_edge_case_tables
from tests.support import (
    DataFolder,
    assert_same_rows,
    time_at,
    delete_last_commit,
    collect_rows,
    run_concurrently,
    get_selected_cases,
)

# Job name -> (streaming source tables, whether the job requires rows in arrival order).
STREAM_JOBS = {
    "thd_sustained_alert_stream": (["meter_readings"], True),
    "storm_outage_stream": (["weather_frames"], False),
    "outage_weather_stream": (["meter_alerts", "weather_frames"], False),
    "outage_gasp_stream_join": (["meter_alerts", "outage_events"], False),
    "outage_episodes_stream": (["meter_readings", "meter_alerts"], True),
    "unresponsive_meter_stream": (["meter_readings"], True),
    "minute_energy_stream": (["meter_readings"], True),
    "message_dedup_stream": (["bus_messages"], True),
    "cycle_counters_stream": (["meter_readings", "meter_alerts"], False),
    "meter_dashboard_refresh": (["bus_messages"], False),
    "feeder_balance_refresh": (["bus_messages"], False),
    "telemetry_store_ingest": (["bus_messages"], False),
    "meter_stream_ingest": (["bus_messages"], False),
    "vehicle_stream_ingest": (["bus_messages"], False),
    "weather_stream_ingest": (["bus_messages"], False),
    "latest_reading_upsert": (["bus_messages"], False),
    "reading_enrichment_stream": (["meter_readings"], False),
    "late_reading_split": (["meter_readings"], False),
    "long_range_rollups": (["meter_readings", "bus_messages"], False),
    "message_relay_stream": (["meter_readings", "meter_alerts"], False),
}
# These jobs get a different salt count on each run, as they would after a cluster resize.
SALTED_JOBS = ("outage_weather_stream", "outage_gasp_stream_join")
SPLIT_TIMES = (time_at(-61), time_at(-24))
# The alert stream first lags far behind the reading stream, then runs ahead of it.
ALERT_SPLIT_TIMES = (time_at(-200), time_at(-3))


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    tables = generate_edge_case_tables(seed=2)

    def run_job(session, name):
        source_tables, requires_order = STREAM_JOBS[name]
        rng = random.Random(name)
        output_dir = root / name / "output"
        batches = [
            {table: [] for table in source_tables} for _ in range(len(SPLIT_TIMES) + 1)
        ]
        for table in source_tables:
            split_times = ALERT_SPLIT_TIMES if table == "meter_alerts" else SPLIT_TIMES
            for row in tables[table]:
                batch = (
                    sum(row["enqueued_time"] > cutoff for cutoff in split_times)
                    if requires_order
                    else rng.randrange(len(batches))
                )
                batches[batch][table].append(row)

        static_tables = {
            table: rows for table, rows in tables.items() if table not in source_tables
        }
        data = DataFolder.empty(root / name / "data").add(**static_tables)
        job_options = {"stream": StreamOptions(str(output_dir))}
        if name.endswith("_refresh"):
            job_options = {"output_dir": str(output_dir)}
        for run_index, batch in enumerate(batches):
            if name in SALTED_JOBS:
                job_options["salts"] = 2 + 3 * run_index
            result = getattr(jobs, name)(session, str(data.add(**batch)), **job_options)
            if run_index == 1:
                delete_last_commit(output_dir)
        return collect_rows(result), data.specified(name)

    cases = get_selected_cases(request, test_result_survives_stops_and_a_replayed_batch)
    return run_concurrently(spark, run_job, [case["name"] for case in cases])


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_survives_stops_and_a_replayed_batch(outcomes, name):
    result, expected = outcomes[name].result()
    assert expected
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def backlog_outcomes(spark, request, tmp_path_factory):
    tables = generate_edge_case_tables(seed=3)
    data = DataFolder(tmp_path_factory.mktemp("backlog"))
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    for file_index in range(2):
        data.add(**{name: rows[file_index::2] for name, rows in tables.items()})

    def run_job(session, name):
        result = getattr(jobs, name)(
            session, str(data), stream=StreamOptions(files_per_batch=1)
        )
        return collect_rows(result), data.specified(name)

    cases = get_selected_cases(
        request, test_backlog_in_unordered_files_loses_nothing_in_bounded_batches
    )
    return run_concurrently(spark, run_job, [case["name"] for case in cases])


@pytest.mark.parametrize(
    "name",
    [name for name, (_, requires_order) in STREAM_JOBS.items() if requires_order],
)
def test_backlog_in_unordered_files_loses_nothing_in_bounded_batches(
    backlog_outcomes, name
):
    assert_same_rows(*backlog_outcomes[name].result())
