"""Tests for watermarks across sources that advance at different rates, and for processing backlogs in batches."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from gridops import jobs
from gridops.streaming.frontiers import Frontiers
from gridops.streaming.job import StreamOptions
from gridops.streaming.lateness import CLOCK_SKEW_TOLERANCE
from gridops.streaming.ordered import read_frontiers
from gridops.timeframe import MICROSECOND, MINUTE
from tests.support import (
    make_alert,
    assert_same_rows,
    time_at,
    make_bus_message,
    make_reading,
    collect_tuples,
)


def run_episodes_stream(spark, data, options, **tables):
    """Append rows to the input tables, run the stream and return (all episodes, finalized episodes)."""
    all_episodes = collect_tuples(
        jobs.outage_episodes_stream(spark, str(data.add(**tables)), stream=options)
    )
    return all_episodes, collect_tuples(
        spark.read.parquet(f"{options.output_dir}/outage_episodes").drop("batch")
    )


def test_first_alert_file_can_arrive_long_after_readings(spark, data, output_dir):
    options = StreamOptions(output_dir)
    readings = [
        make_reading("M", time_at(minute), power_outage=True) for minute in (-47, -43)
    ] + [make_reading("M", time_at())]
    all_episodes, finalized_episodes = run_episodes_stream(
        spark, data, options, meter_readings=readings
    )
    assert (len(all_episodes), finalized_episodes) == (2, [])
    assert collect_tuples(read_frontiers(spark, output_dir, "outage_episodes")) == [
        ("meter_alerts", None, None, None),
        ("meter_readings", time_at(), 0, None),
    ]

    merged_episodes = [("M", time_at(-47), time_at(-43), 3, 1)]
    alerts = [
        make_alert("M", time_at(-45)),
        make_alert("other", time_at(-20), "battery_warning"),
    ]
    assert run_episodes_stream(spark, data, options, meter_alerts=alerts) == (
        merged_episodes,
        merged_episodes,
    )
    slowest_source, _ = collect_tuples(
        read_frontiers(spark, output_dir, "outage_episodes")
    )
    assert slowest_source == ("meter_alerts", time_at(-20), 1200, time_at(-30))


def test_idle_source_delays_results_only_until_idle_timeout(spark, data, output_dir):
    options = StreamOptions(output_dir, idle_after=30 * MINUTE)
    readings = [
        make_reading("M", time_at(minute), power_outage=True) for minute in (-90, -25)
    ] + [make_reading("M", time_at())]
    assert run_episodes_stream(spark, data, options, meter_readings=readings)[1] == [
        ("M", time_at(-90), time_at(-90), 1, 0)
    ]
    all_episodes, _ = run_episodes_stream(
        spark, data, options, meter_alerts=[make_alert("M", time_at(-26))]
    )
    assert all_episodes[1] == ("M", time_at(-26), time_at(-25), 2, 1)
    with pytest.raises(StreamingQueryException, match="idle_after"):
        run_episodes_stream(
            spark, data, options, meter_alerts=[make_alert("M", time_at(-89))]
        )


@given(st.lists(st.dictionaries(st.sampled_from("abc"), st.integers(0, 10**10))))
def test_watermark_tracks_slowest_source_and_is_monotonic(updates):
    frontiers = Frontiers.at_start("abc")
    for source_times in updates:
        previous = frontiers
        frontiers = frontiers.advanced(source_times, StreamOptions())
        assert frontiers.settled >= previous.settled
    max_times = [
        max((update[source] for update in updates if source in update), default=None)
        for source in "abc"
    ]
    expected = (
        Frontiers({}).settled
        if None in max_times
        else min(max_times) - CLOCK_SKEW_TOLERANCE // MICROSECOND
    )
    assert frontiers.settled == expected


def test_dedup_processes_backlog_in_bounded_batches_in_arrival_order(
    spark, data, output_dir
):
    for minute in (3, 1, 2):
        message_ids = ("everywhere", f"only {minute}", f"only {minute}")
        data.add(
            bus_messages=[
                make_bus_message(
                    "meter", f'{{"messageId": "{message_id}"}}', time_at(minute)
                )
                for message_id in message_ids
            ]
        )
    data.add(
        bus_messages=[make_bus_message("meter", "{}", time_at()) for _ in range(3)]
    )
    deduplicated_df = jobs.message_dedup_stream(
        spark, str(data), stream=StreamOptions(output_dir, files_per_batch=1)
    )
    assert_same_rows(deduplicated_df, data.specified("message_dedup_stream"))
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/first_deliveries"), "batch", "message_id"
    ) == [
        (1, "everywhere"),
        (1, "only 1"),
        (2, "only 2"),
        (3, "only 3"),
    ]
