"""Tests that compaction rewrites a store's files without changing the data that readers see."""

import shutil
from collections import Counter
from datetime import date
from fnmatch import fnmatchcase
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridops import jobs
from gridops.plans.catalog import register_named_queries
from gridops.sources import days
from gridops.sources.filesystem import FileSystem, numeric_globs_from
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.store import EVENT_TOPICS
from gridops.timeframe import DAY, MINUTE, TimeRange
from tests.support import (
    DataFolder,
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_meter_message,
    make_reading,
    collect_rows,
    corrupt_files,
    collect_tuples,
)

YESTERDAY = date(2024, 5, 31)
TODAY = date(2024, 6, 1)


class FakeReadingStore:
    """A meter readings store that writes batches without Spark, so tests can create hundreds quickly."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.ids = []
        self.tables = Tables(spark, str(folder))
        self.tables.day_table("meter_readings").create()

    def append(self, *event_times):
        """Append one single-row batch for each of the `event_times`."""
        for row in (make_reading("M", event_time) for event_time in event_times):
            self.ids.append((row["reading_id"],))
            batch_dir = self.folder / f"meter_readings.parquet/batch={len(self.ids)}"
            DataFolder(batch_dir).add(meter_readings=[row])
            (batch_dir / "meter_readings.parquet").rename(
                batch_dir / f"event_date={row['event_time'].date()}"
            )

    def compact(self, **options):
        report_df = jobs.compact_store(
            self.spark, str(self.folder), tables="meter_readings", **options
        )
        return collect_tuples(
            report_df,
            "event_date",
            "files_before",
            "rows_before",
            "files_after",
            "rows_after",
        )

    def stored_ids(self):
        return collect_tuples(self.tables["meter_readings"], "reading_id")

    def files(self):
        return set(self.tables["meter_readings"].inputFiles())

    def streamed_ids(self, consumer, **options):
        job = StreamJob(
            self.spark,
            str(self.folder),
            "copy",
            StreamOptions(f"{self.folder}/{consumer}", **options),
        )
        return collect_tuples(
            job.append_to("copy", job.source("meter_readings").select("reading_id"))
        )

    def expire(self):
        for _, folder in collect_tuples(
            jobs.superseded_folders(self.spark, str(self.folder))
        ):
            shutil.rmtree(folder.removeprefix("file:"))


@pytest.fixture
def store(spark, tmp_path):
    return FakeReadingStore(spark, tmp_path / "my store")


@given(st.integers(0, 1200), st.integers(0, 12_000))
def test_numeric_globs_match_each_number_from_start_exactly_once(start, number):
    assert sum(
        fnmatchcase(str(number), pattern) for pattern in numeric_globs_from(start)
    ) == (number >= start)


def test_compacts_to_one_file_per_day_and_late_rows_rewrite_only_their_partition(store):
    store.append(*(time_at(-minutes) for minutes in range(200)))
    assert store.compact() == [(YESTERDAY, 139, 139, 1, 139), (TODAY, 61, 61, 1, 61)]
    compacted_files = store.files()
    assert len(compacted_files) == 2 and store.stored_ids() == store.ids

    store.append(time_at(-300))
    assert store.compact(min_batches=2) == [] and store.stored_ids() == store.ids
    assert store.compact() == [(YESTERDAY, 2, 140, 1, 140)]
    assert [str(TODAY) in path for path in store.files() & compacted_files] == [True]
    assert (
        store.compact() == []
        and len(store.files()) == 2
        and store.stored_ids() == store.ids
    )
    assert len(store.tables.since("meter_readings", time_at(-30)).inputFiles()) == 1


def test_single_batch_partition_is_not_rewritten_until_it_gets_more_rows(store):
    store.append(time_at(-100), time_at(), time_at(1))
    store.compact()
    store.expire()
    assert sorted("batch=1/" in path for path in store.files()) == [False, True]
    store.append(time_at(-101))
    assert store.stored_ids() == store.streamed_ids("consumer") == store.ids
    assert (
        collect_tuples(
            store.spark.sql(
                f"SELECT reading_id FROM {store.tables.sql('meter_readings')}"
            )
        )
        == store.ids
    )
    assert (
        store.compact() == [(YESTERDAY, 2, 2, 1, 2)] and store.stored_ids() == store.ids
    )


def test_streams_read_rows_exactly_once_across_starts_restarts_and_crashes(store):
    store.append(time_at(-100), time_at(), time_at())
    assert store.streamed_ids("early") == store.ids
    store.compact()
    store.append(time_at(-101))
    assert (
        store.streamed_ids("late")
        == store.streamed_ids("slow", files_per_batch=2)
        == store.ids
    )
    delete_last_commit(store.folder / "late")
    store.append(time_at(-102), time_at(1))
    store.compact()
    store.append(time_at(2))
    assert (
        store.streamed_ids("early")
        == store.streamed_ids("late")
        == store.streamed_ids("slow")
        == store.ids
    )

    store.expire()
    assert len(list(store.folder.glob("meter_readings.parquet/**/*.parquet"))) == 4
    store.append(time_at(3))
    assert (
        store.stored_ids()
        == store.streamed_ids("early")
        == store.streamed_ids("newcomer")
        == store.ids
    )


def test_caught_up_stream_stops_listing_compacted_batches(store):
    store.append(time_at())
    store.streamed_ids("consumer")
    store.append(time_at(1))
    store.compact()
    store.streamed_ids("consumer")
    # If the stream still listed the first batch directory, it would ingest this file as new data.
    DataFolder(store.folder / "meter_readings.parquet/batch=1").add(
        meter_readings=[make_reading("stray", time_at())]
    )
    assert store.streamed_ids("consumer") == store.ids


def test_compaction_crash_before_rename_leaves_data_unchanged_and_can_be_retried(
    store, monkeypatch
):
    def simulate_crash(*_):
        raise SystemExit

    store.append(time_at(-100), time_at(), time_at())
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(FileSystem, "rename", simulate_crash)
        store.compact()
    assert list(
        store.folder.glob("meter_readings.parquet/_days/.staging-*/event_date=*")
    )
    assert store.stored_ids() == store.streamed_ids("consumer") == store.ids
    assert len(store.compact()) == 2
    assert store.stored_ids() == store.streamed_ids("consumer") == store.ids


def test_splits_large_partition_evenly_but_merges_tiny_batches_into_one_file(
    spark, store, monkeypatch
):
    monkeypatch.setattr(days, "FILE_BYTES", 100_000)
    store.append(*[time_at(-100)] * 40)
    table = store.tables.day_table("meter_readings")
    bulk_df = spark.range(30_000).selectExpr(
        "id AS reading_id", "timestamp_seconds(1717200000 + id) AS event_time"
    )
    table.append(
        41, bulk_df.unionByName(table.read_batches(), allowMissingColumns=True)
    )
    (_, _, _, small_day_files, _), (_, _, _, large_day_files, _) = store.compact()
    assert small_day_files == 1 and large_day_files > 2
    assert (
        max(row_count for (row_count,) in collect_tuples(table.files(), "row_count"))
        < 1.2 * 30_000 / large_day_files
    )


def test_full_size_files_are_never_rewritten_and_stay_visible_to_all_readers(
    spark, store, monkeypatch
):
    monkeypatch.setattr(days, "FILE_BYTES", 100_000)
    table = store.tables.day_table("meter_readings")
    bulk_df = spark.range(-30_000, 0).selectExpr(
        "id AS reading_id", "timestamp_seconds(1717200000 + id) AS event_time"
    )
    table.append(
        1,
        bulk_df.unionByName(table.read_batches(), allowMissingColumns=True).repartition(
            40
        ),
    )
    store.ids += [(reading_id,) for reading_id in range(-30_000, 0)]
    store.compact()
    full_size_files = store.files()
    assert store.streamed_ids("early") == store.ids

    store.append(time_at(-100), time_at(-101))
    assert store.compact() == [(YESTERDAY, 2, 2, 1, 2)]
    store.append(time_at(-102))
    assert store.compact() == [(YESTERDAY, 2, 3, 1, 3)]
    assert store.streamed_ids("early") == store.ids
    store.expire()
    assert (
        full_size_files < store.files()
        and len(store.files()) == len(full_size_files) + 1
    )
    assert store.stored_ids() == store.streamed_ids("newcomer") == store.ids
    assert (
        collect_tuples(
            spark.sql(f"SELECT reading_id FROM {store.tables.sql('meter_readings')}")
        )
        == store.ids
    )
    assert store.tables.since("meter_readings", time_at()).inputFiles() == []


def test_compaction_does_not_affect_ingest_or_named_queries(
    spark, awkward_data, tmp_path, output_dir
):
    data = DataFolder(Path(shutil.copytree(awkward_data.path, tmp_path / "data")))
    jobs.telemetry_store_ingest(spark, str(data), stream=StreamOptions(output_dir))
    store = Tables(spark, output_dir)
    sessions = [spark.newSession(), spark.newSession()]

    def snapshot_event_tables():
        return {
            name: Counter(map(repr, collect_rows(store[name]))) for name in EVENT_TOPICS
        }

    rows_before = snapshot_event_tables()
    register_named_queries(sessions[0], output_dir)
    assert None in dict(
        collect_tuples(
            jobs.compact_store(spark, output_dir), "event_date", "table_name"
        )
    )
    register_named_queries(sessions[1], output_dir)
    assert snapshot_event_tables() == rows_before
    assert (
        len(
            {
                tuple(collect_tuples(session.sql("FROM recent_meters(60)")))
                for session in sessions
            }
        )
        == 1
    )

    data.add(
        bus_messages=[
            make_meter_message(
                "latecomer", time_at(-5), "interval_reading", energy_net_kwh=1.5
            )
        ]
    )
    summary_df = jobs.telemetry_store_ingest(
        spark, str(data), stream=StreamOptions(output_dir)
    )
    assert_same_rows(summary_df, data.specified("telemetry_store_ingest"))
    jobs.compact_store(spark, output_dir)
    for session in sessions:
        assert ("latecomer", time_at(-5)) in collect_tuples(
            session.sql("FROM recent_meters(60)")
        )


@pytest.mark.parametrize("is_compacted", [False, True])
def test_prunes_partitions_between_two_time_ranges(store, is_compacted):
    event_times = [time_at() - days_ago * DAY for days_ago in (300, 100, 0)]
    store.append(*event_times, time_at(-30))
    if is_compacted:
        store.compact()
    corrupt_files(store.folder.glob(f"**/event_date={event_times[1].date()}/*.parquet"))
    in_range_df = store.tables.during(
        "meter_readings", *(TimeRange.last(MINUTE, time) for time in event_times[::2])
    )
    assert collect_tuples(in_range_df, "reading_id") == store.ids[::2]
