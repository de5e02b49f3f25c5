"""Streaming jobs compact the small files in their output tables without changing the rows."""

import shutil
from pathlib import Path

import pytest

from gridops import jobs
from gridops.sources.days import OutputTable
from gridops.sources.schemas import SCHEMAS
from gridops.streaming.job import StreamOptions, read_output
from tests.awkward_grid import generate_edge_case_tables
from tests.support import (
    DataFolder,
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_reading,
    collect_rows,
    run_concurrently,
    get_selected_cases,
    collect_tuples,
)

# Job name -> (streaming source table, one of its append-mode output tables).
JOBS = {
    "meter_stream_ingest": ("bus_messages", "interval_reading"),
    "vehicle_stream_ingest": ("bus_messages", "vehicle_events"),
    "weather_stream_ingest": ("bus_messages", "radar_frames"),
    "message_dedup_stream": ("bus_messages", "first_deliveries"),
    "late_reading_split": ("meter_readings", "untimely_readings"),
    "minute_energy_stream": ("meter_readings", "feeder_minutes"),
}


def expire(spark, output_dir):
    folders = [
        folder
        for _, folder in collect_tuples(jobs.superseded_folders(spark, str(output_dir)))
    ]
    for folder in folders:
        shutil.rmtree(folder.removeprefix("file:"))
    return folders


def test_compaction_leaves_one_file_per_day_plus_uncompacted_batches(
    spark, tmp_path, output_dir
):
    table = OutputTable(
        spark, f"{output_dir}/copies", SCHEMAS["meter_readings"], every=99
    )
    rows = [make_reading("M", time_at(-minute)) for minute in range(200)]
    for batch_id, row in enumerate(rows):
        batch_path = (
            DataFolder(tmp_path / str(batch_id)).add(meter_readings=[row, row]).path
            / "meter_readings.parquet"
        )
        shutil.copytree(batch_path, table.folder(batch_id))
        table.compact_if_due(batch_id)
    expected = sorted((row["reading_id"],) for row in rows * 2)
    assert collect_tuples(spark.read.parquet(table.path), "reading_id") == expected
    assert len(expire(spark, output_dir)) > 190
    compacted_df = read_output(spark, output_dir, "copies")
    assert compacted_df.columns == SCHEMAS["meter_readings"].names
    assert (
        len(compacted_df.inputFiles()),
        collect_tuples(compacted_df, "reading_id"),
    ) == (4, expected)


def test_batch_replay_retries_failed_compaction_of_rows_without_timestamp(
    spark, output_dir, monkeypatch
):
    df = spark.range(5, numPartitions=5)
    table = OutputTable(spark, output_dir, df.schema, every=2)
    table.append(0, df.limit(0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_written", lambda *_: 1 / 0)
        table.append(1, df)
    assert (len(table.rows().inputFiles()), table.rows().count()) == (6, 5)
    table.append(1, df)
    assert (len(table.rows().inputFiles()), collect_tuples(table.rows())) == (
        1,
        collect_tuples(df),
    )


def test_compaction_interval_must_be_positive():
    with pytest.raises(ValueError, match="batches_per_merge"):
        StreamOptions(batches_per_merge=0)


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("merged")
    tables = generate_edge_case_tables(seed=5)

    def run_job(session, name):
        (source_table, output_table), options = JOBS[name], StreamOptions(
            str(root / name / "output"), batches_per_merge=1
        )
        data = DataFolder.empty(root / name / "data").add(**tables | {source_table: []})
        enqueued_times = sorted(row["enqueued_time"] for row in tables[source_table])
        split_times = [
            enqueued_times[len(enqueued_times) * tercile // 3] for tercile in (1, 2)
        ]
        for batch_index in range(3):
            rows = [
                row
                for row in tables[source_table]
                if sum(row["enqueued_time"] > cutoff for cutoff in split_times)
                == batch_index
            ]
            result = getattr(jobs, name)(
                session, str(data.add(**{source_table: rows})), stream=options
            )
            expire(session, options.output_dir)
            if batch_index == 1:
                delete_last_commit(options.output_dir)
        return (
            collect_rows(result),
            data.specified(name),
            read_output(session, options.output_dir, output_table).inputFiles(),
        )

    cases = get_selected_cases(
        request, test_result_survives_merges_expiry_and_a_replayed_batch
    )
    return run_concurrently(spark, run_job, [case["name"] for case in cases])


@pytest.mark.parametrize("name", JOBS)
def test_result_survives_merges_expiry_and_a_replayed_batch(outcomes, name):
    result, expected, files = outcomes[name].result()
    assert_same_rows(result, expected)
    partitions = [Path(file).parent.name for file in files]
    assert (
        partitions
        and len(set(partitions)) == len(partitions)
        and all(partition.startswith("event_date=") for partition in partitions)
    )
