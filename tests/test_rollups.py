"""Results computed from rollups must match those computed from raw readings."""

import random
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridops import jobs
from gridops.functions.timestamps import BIN_ORIGIN
from gridops.operators import rollups
from gridops.operators.rollups import split_range_by_level
from gridops.plans.series.tags import TagSelection
from gridops.streaming.job import StreamOptions
from gridops.streaming.rollups import Rollups
from gridops.timeframe import (
    CUSTOM_PERIOD,
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    STEP_OPTIONS,
    SeriesWindow,
    TimeRange,
    parse_span,
)
from tests.support import (
    DataFolder,
    assert_same_rows,
    time_at,
    make_meter_message,
    make_reading,
    collect_rows,
    collect_tuples,
)

NOW = time_at(5, 30)
POWER_TAG = TagSelection(None, "active_power_kw")
TIMESTAMP_STRATEGY = st.sampled_from([1, 10**6, 60 * 10**6, 3600 * 10**6]).flatmap(
    lambda unit: st.integers(-9000, 9000).map(
        lambda offset: time_at() + offset * unit * MICROSECOND
    )
)


@given(
    st.lists(TIMESTAMP_STRATEGY, min_size=2, max_size=2).map(sorted),
    st.sampled_from(STEP_OPTIONS).map(parse_span),
)
def test_segments_cover_range_exactly_once_and_use_raw_readings_only_for_partial_minutes(
    bounds, step
):
    segments_by_level = split_range_by_level(
        TimeRange(*bounds), step, [MINUTE, HOUR, DAY]
    )
    intervals = sorted(
        (segment.start, segment.end)
        for segments in segments_by_level.values()
        for segment in segments
    )
    assert [bounds[0], *(end for _, end in intervals)] == [
        *(start for start, _ in intervals),
        bounds[1] + MICROSECOND,
    ]
    assert (
        step < MINUTE
        or sum(
            (segment.length for segment in segments_by_level.pop(None, [])), timedelta()
        )
        < 2 * MINUTE
    )
    for level, segments in segments_by_level.items():
        aligned_spans = [
            step,
            *(segment.start - BIN_ORIGIN for segment in segments),
            *(segment.length for segment in segments),
        ]
        assert len(segments) <= 2 and not (
            level and any(span % level for span in aligned_spans)
        )


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory):
    """Build sparse readings spanning more than a year, clustered around the range boundaries, and their rollups."""
    rng = random.Random(1)
    root = tmp_path_factory.mktemp("year")
    offsets = [
        0,
        1e-6,
        -1e-6,
        *(
            rng.uniform(-max_offset, max_offset)
            for max_offset in (50, 4000, 90_000)
            for _ in range(12)
        ),
    ]
    event_times = [
        NOW - days * DAY + timedelta(seconds=offset)
        for days in (0, 7, 30, 200, 365)
        for offset in offsets
    ]
    values = [None, *(i / 64 for i in range(-50, 400, 7))]
    rows = [
        make_reading(meter_id, event_time, active_power_kw=rng.choice(values))
        for event_time in event_times
        for meter_id in "AAB"
    ]
    data = (
        DataFolder.empty(root / "data")
        .add(meter_readings=rows[::2])
        .add(meter_readings=rows[1::2])
    )
    options = StreamOptions(str(root / "output"), files_per_batch=2)
    return data, options, Rollups.kept_current(spark, str(data), options)


@pytest.mark.parametrize(
    "window",
    [
        SeriesWindow("365days", max_bins=500, now=NOW),
        SeriesWindow("365days", max_bins=100, now=NOW),
        SeriesWindow("7days", "15min", now=NOW),
        SeriesWindow("5min", now=NOW),
        SeriesWindow(
            CUSTOM_PERIOD, "3hours", start=time_at(-60) - 30 * DAY, end=time_at(-60)
        ),
    ],
    ids=lambda window: f"{window.period} by {window.step}",
)
def test_rollup_bins_match_raw_readings(year, window):
    data, _, rollup_store = year
    step = window.step.total_seconds()
    origin = BIN_ORIGIN.timestamp()
    time_range = window.time_range
    expected = data.query(
        f"""
        SELECT meter_id || '-active_power_kw' AS tag,
               to_timestamp({origin} + {step} * floor((epoch(event_time) - {origin}) / {step})) AS bin_start,
               {step:.0f} AS step_seconds, count(*) AS value_count, sum(value) AS sum_value, avg(value) AS avg_value,
               min(value) AS min_value, max(value) AS max_value
        FROM (SELECT *, active_power_kw AS value FROM meter_readings)
        WHERE value IS NOT NULL AND event_time BETWEEN '{time_range.start}' AND '{time_range.end}' GROUP BY ALL"""
    )
    assert expected
    assert_same_rows(rollup_store.tag_bins(POWER_TAG, window), expected)


@pytest.mark.parametrize("aggregation", ["avg", "count", "min"])
def test_one_year_report_matches_raw_readings(spark, year, aggregation):
    data, options, _ = year
    report_options = {
        "tags": "A-active_power_kw",
        "window": SeriesWindow("365days", now=NOW),
        "aggregation": aggregation,
    }
    expected = collect_rows(
        jobs.meter_series_report(spark, str(data), **report_options)
    )
    assert len(expected) > 700
    assert_same_rows(
        jobs.long_range_series_report(
            spark, str(data), stream=options, **report_options
        ),
        expected,
    )


def test_late_reading_updates_every_rollup_level_and_compaction_merges_files(
    spark, data, output_dir
):
    past_day_start = time_at(-60) - 100 * DAY

    def ingest_and_get_bins(**tables):
        rollup_store = Rollups.kept_current(
            spark,
            str(data.add(**tables)),
            StreamOptions(output_dir, batches_per_merge=3),
        )
        day_bounds = {
            "start": past_day_start,
            "end": past_day_start + DAY - MICROSECOND,
        }
        windows = (
            SeriesWindow(CUSTOM_PERIOD, step, 1500, **day_bounds)
            for step in ("1min", "1hour", "1day")
        )
        bin_dfs = [rollup_store.tag_bins(POWER_TAG, window) for window in windows]
        assert not any(
            "meter_readings" in path for df in bin_dfs for path in df.inputFiles()
        )
        return {
            (len(df.inputFiles()), *collect_tuples(df.drop("tag", "step_seconds")))
            for df in bin_dfs
        }

    def make_late_messages(power):
        return [
            make_meter_message(
                "M",
                past_day_start + MINUTE / 2,
                "interval_reading",
                active_power_kw=power,
            )
        ]

    initial_readings = [make_reading("M", past_day_start, active_power_kw=4.0)]
    assert ingest_and_get_bins(meter_readings=initial_readings) == {
        (1, (past_day_start, 1, 4.0, 4.0, 4.0, 4.0))
    }
    assert ingest_and_get_bins(bus_messages=make_late_messages(1.0)) == {
        (2, (past_day_start, 2, 5.0, 2.5, 1.0, 4.0))
    }
    assert ingest_and_get_bins(bus_messages=make_late_messages(7.0)) == {
        (1, (past_day_start, 3, 12.0, 4.0, 1.0, 7.0))
    }


def make_events_df(spark, key_expr):
    time_expr = "timestamp_seconds(nullif(id % 1000, 0) * 200) AS event_time"
    return spark.range(0, 3000, numPartitions=4).selectExpr(
        f"{key_expr} AS key", time_expr, "nullif(id % 7, 0) / 4 AS value"
    )


def test_summaries_preserve_partitioning_at_every_level(spark, monkeypatch):
    monkeypatch.setattr(rollups, "EVENTS_PER_TASK", 300)
    assignment_columns = (
        "key",
        F.expr("unix_seconds(event_time) DIV 86400"),
        F.spark_partition_id(),
    )
    with rollups.dealt(make_events_df(spark, "id % 40"), "key", DAY) as events:
        partition_assignments = set(collect_tuples(events.rows, *assignment_columns))
        assert len({partition_id for *_, partition_id in partition_assignments}) == 10
        for level in (MINUTE, HOUR, DAY):
            assert (
                set(
                    collect_tuples(
                        events.summaries(["value"], level), *assignment_columns
                    )
                )
                == partition_assignments
            )


@pytest.mark.parametrize("busy", ["0", "NULL"])
def test_hot_key_is_split_across_partitions_with_one_summary_per_bin(
    spark, monkeypatch, busy
):
    monkeypatch.setattr(rollups, "EVENTS_PER_TASK", 300)
    df = make_events_df(spark, f"if(id % 3 > 0, {busy}, id % 40)")
    with rollups.dealt(df, "key", DAY) as events:
        assert max(
            collect_tuples(events.rows.groupBy(F.spark_partition_id()).count(), "count")
        ) < (500,)
        for level in (MINUTE, DAY):
            expected_df = rollups.merged(
                rollups.to_summaries(df, "key", ["value"]), "key", ["value"], level
            )
            assert_same_rows(
                events.summaries(["value"], level), collect_rows(expected_df)
            )


def test_report_for_meter_split_across_partitions_matches_raw_readings(
    spark, data, monkeypatch
):
    monkeypatch.setattr(rollups, "EVENTS_PER_TASK", 40)
    rows = [
        make_reading("A" if i % 9 else "B", time_at(-7 * i), active_power_kw=i / 4)
        for i in range(150)
    ]
    data_dir = str(data.add(meter_readings=rows))
    window = SeriesWindow("30days", now=NOW)
    expected = collect_rows(
        jobs.meter_series_report(
            spark, data_dir, metrics="active_power_kw", window=window
        )
    )
    assert {row["meter_id"] for row in expected} == {"A", "B"}
    assert_same_rows(
        jobs.long_range_series_report(
            spark, data_dir, metrics="active_power_kw", window=window
        ),
        expected,
    )


def test_count_distinct_is_rejected_as_non_additive(spark, empty_data):
    with pytest.raises(ValueError, match="unknown aggregation"):
        jobs.long_range_series_report(
            spark, str(empty_data), aggregation="count_distinct"
        )
