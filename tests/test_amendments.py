"""Tests that late-arriving messages amend finalized results, regardless of file arrival order."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from gridops import jobs
from gridops.operators import skew
from gridops.sources.sinks import AppendTable
from gridops.sources.tables import Tables
from gridops.streaming.amendments import DependencyWindow, ReprocessingScope
from gridops.streaming.job import StreamOptions
from gridops.streaming.ordered import read_finalized
from gridops.timeframe import MINUTE
from tests.awkward_grid import generate_edge_case_tables
from tests.support import (
    DataFolder,
    make_alert,
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_reading,
    collect_rows,
    run_concurrently,
    corrupt_files,
    collect_tuples,
)

AMENDING_JOBS = (
    "outage_episodes_stream",
    "unresponsive_meter_stream",
    "minute_energy_stream",
)


def make_outage_readings(meter_id, *minutes):
    return [
        make_reading(meter_id, time_at(minute), power_outage=True) for minute in minutes
    ]


def read_appended_rows(spark, output_dir, table):
    return collect_tuples(spark.read.parquet(f"{output_dir}/{table}").drop("batch"))


def test_late_alert_from_idle_source_merges_only_adjacent_finalized_episodes(
    spark, data, output_dir
):
    options = StreamOptions(output_dir, idle_after=5 * MINUTE)
    data.add(
        meter_readings=[
            *make_outage_readings("M", -200, -90, -86, -60, 0),
            *make_outage_readings("other", -88, 0),
        ]
    )
    jobs.outage_episodes_stream(spark, str(data), stream=options)
    initial_rows = read_appended_rows(spark, output_dir, "outage_episodes")
    data.add(meter_alerts=[make_alert("M", time_at(-88))] * 2)
    with pytest.raises(StreamingQueryException, match="amend_disorder"):
        jobs.outage_episodes_stream(spark, str(data), stream=options)

    for _ in range(2):
        episodes_df = jobs.outage_episodes_stream(
            spark, str(data), stream=replace(options, amend_disorder=True)
        )
        assert_same_rows(episodes_df, data.specified("outage_episodes_stream"))
        delete_last_commit(output_dir)
    expected_retractions = [
        ("M", time_at(minute), time_at(minute), 1, 0) for minute in (-90, -86)
    ]
    assert (
        read_appended_rows(spark, output_dir, "retracted_outage_episodes")
        == expected_retractions
    )
    assert read_appended_rows(spark, output_dir, "outage_episodes") == sorted(
        [*initial_rows, ("M", time_at(-90), time_at(-86), 3, 1)]
    )


def test_finalized_episode_is_reopened_and_extended(
    spark, data, output_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    options = StreamOptions(output_dir, idle_after=0 * MINUTE, amend_disorder=True)
    for readings in (
        [*make_outage_readings("M", -13), make_reading("other", time_at())],
        make_outage_readings("M", -11),
        make_outage_readings("M", -9, 30),
    ):
        episodes_df = jobs.outage_episodes_stream(
            spark, str(data.add(meter_readings=readings)), stream=options
        )
    assert collect_tuples(episodes_df) == [
        ("M", time_at(-13), time_at(-9), 3, 0),
        ("M", time_at(30), time_at(30), 1, 0),
    ]
    assert read_appended_rows(spark, output_dir, "retracted_outage_episodes") == [
        ("M", time_at(-13), time_at(-13), 1, 0)
    ]


def test_late_readings_close_gap_without_scanning_earlier_partitions(
    spark, data, tmp_path, output_dir
):
    store = Tables(spark, str(tmp_path / "store"))
    options = StreamOptions(output_dir, amend_disorder=True)

    def ingest_and_collect_gaps(batch_id, minutes):
        batch = DataFolder(tmp_path / f"{batch_id}").add(
            meter_readings=[make_reading("M", time_at(m)) for m in minutes]
        )
        store.day_table("meter_readings").append(
            batch_id, Tables(spark, str(batch))["meter_readings"]
        )
        gaps_df = jobs.unresponsive_meter_stream(spark, store.data_dir, stream=options)
        return collect_tuples(gaps_df, "last_seen", "resumed_time")

    assert len(ingest_and_collect_gaps(0, (-5000, -50, -44, 0))) == 3
    corrupt_files(
        (tmp_path / "store").glob(f"*/*/event_date={time_at(-5000).date()}/*.parquet")
    )
    assert ingest_and_collect_gaps(1, (-48, -46)) == [
        (time_at(-5000), time_at(-50)),
        (time_at(-44), time_at()),
    ]


def test_readings_are_counted_once_when_watermark_splits_their_minute(
    spark, data, output_dir
):
    options = StreamOptions(output_dir, amend_disorder=True)
    for event_times in (
        [time_at(-11), time_at(-10), time_at(0, 30)],
        [time_at(-11, 59), time_at(-10, 20), time_at(-10, 40)],
    ):
        data.add(
            meter_readings=[
                make_reading("M", event_time, energy_net_kwh=1.0)
                for event_time in event_times
            ]
        )
        minute_energy_df = jobs.minute_energy_stream(spark, str(data), stream=options)
    assert collect_tuples(minute_energy_df, "minute_start", "energy_net_kwh") == [
        (time_at(-11), 2),
        (time_at(-10), 3),
        (time_at(), 1),
    ]
    assert [
        row[1:3]
        for row in read_appended_rows(spark, output_dir, "retracted_feeder_minutes")
    ] == [(time_at(-11), 1)]


def test_time_filter_is_pushed_down_to_finalized_and_retracted_scans(
    spark, output_dir, capsys
):
    spans = [("M", time_at(minute), time_at(minute + 5)) for minute in (-90, -60, -30)]
    spans_df = spark.createDataFrame(
        spans, "meter_id string, since timestamp, until timestamp"
    )
    AppendTable(spark, f"{output_dir}/spans").append(1, spans_df)
    AppendTable(spark, f"{output_dir}/retracted_spans").append(
        1, spans_df.filter(spans_df.since == time_at(-30))
    )
    finalized_df = read_finalized(spark, output_dir, "spans", spans_df.schema)
    late_df = spark.createDataFrame(
        [("M", time_at(-54))], "meter_id string, event_time timestamp"
    )
    outdated_df = ReprocessingScope(
        DependencyWindow("meter_id", "since", "until", dict, slack=MINUTE),
        late_df,
        finalized_df,
    ).outdated(finalized_df)
    outdated_df.explain("formatted")
    assert capsys.readouterr().out.count("GreaterThanOrEqual(since,") == 2
    assert collect_tuples(outdated_df) == spans[1:2]


def test_out_of_order_files_match_batch_result(spark, tmp_path):
    static_tables = generate_edge_case_tables(seed=4)
    streaming_tables = {
        table: static_tables.pop(table) for table in ("meter_readings", "meter_alerts")
    }

    def run_job(session, job_name):
        rng = random.Random(job_name)
        data = DataFolder.empty(tmp_path / job_name / "data").add(**static_tables)
        options = StreamOptions(
            str(tmp_path / job_name / "output"), amend_disorder=True
        )
        shuffled_tables = {
            table: rng.sample(rows, len(rows))
            for table, rows in streaming_tables.items()
        }
        for batch_index in range(3):
            data.add(
                **{
                    table: rows[batch_index::3]
                    for table, rows in shuffled_tables.items()
                }
            )
            assert_same_rows(
                collect_rows(
                    getattr(jobs, job_name)(session, str(data), stream=options)
                ),
                data.specified(job_name),
            )
        return session.read.parquet(f"{options.output_dir}/retracted_*").count()

    assert all(
        future.result() > 0
        for future in run_concurrently(spark, run_job, AMENDING_JOBS).values()
    )
