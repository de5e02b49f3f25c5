from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridops.sources.schemas import LONG, struct
from gridops.sources.sinks import (
    AppendTable,
    IncrementalAggregateTable,
    OverwriteTable,
    SnapshotTable,
    register_external_table,
)
from tests.support import collect_rows

SCHEMA = struct(id=LONG)


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


@pytest.fixture
def numbers(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1)


def test_append_is_idempotent_for_replayed_batch(spark, numbers, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA)
    assert ids(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(batch_id, numbers(2 * batch_id, 2 * batch_id + 2))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_failed_replace_leaves_snapshot_unchanged(spark, numbers, output_dir):
    table = SnapshotTable(spark, output_dir)
    table.replace(numbers(0, 2))
    with pytest.raises(PySparkException):
        table.replace(
            numbers(0, 5).selectExpr("if(id < 4, id, raise_error('no')) AS other")
        )
    assert ids(table.read()) == [0, 1]
    assert [path.name for path in Path(output_dir).iterdir()] == ["version=1"]


def test_snapshot_reader_is_isolated_from_replace(spark, numbers, output_dir):
    table = SnapshotTable(spark, output_dir)
    table.replace(numbers(0, 1))
    old_snapshot_df = table.read()
    table.replace(numbers(5, 6))
    assert (ids(old_snapshot_df), ids(SnapshotTable(spark, output_dir).read())) == (
        [0],
        [5],
    )


def test_snapshot_writer_expires_only_its_own_versions(spark, numbers, output_dir):
    SnapshotTable(spark, output_dir).replace(numbers(0, 1))
    second_writer = SnapshotTable(spark, output_dir, retention=timedelta(0))
    for _ in range(3):
        second_writer.replace(numbers(0, 1))
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "version=1",
        "version=3",
        "version=4",
    ]


def test_reading_missing_snapshot_raises_file_not_found(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, output_dir).read()


def test_incremental_aggregate_table_reads_bounded_number_of_parts(
    spark, numbers, output_dir, monkeypatch
):
    monkeypatch.setattr(IncrementalAggregateTable, "BATCHES_PER_BASE", 2)
    table = IncrementalAggregateTable(spark, output_dir, SCHEMA, retention=timedelta(0))
    for batch_id, value in [(0, 9), (1, 1), (2, 2), (2, 2), (3, 3), (4, 4), (5, 5)]:
        table.merge(
            batch_id, numbers(0, value + 1), lambda df: df.agg(F.max("id").alias("id"))
        )
    assert ids(table.parts()) == [5, 9]
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        f"batch={number}" for number in range(2, 6)
    ]


def test_overwrite_table_exposes_last_successful_write_and_expires_only_its_own(
    spark, numbers, tmp_path
):
    OverwriteTable(spark, f"{tmp_path}/table").replace(numbers(0, 1))
    second_writer = OverwriteTable(spark, f"{tmp_path}/table", retention=timedelta(0))
    for start in (1, 2):
        second_writer.replace(numbers(start, start + 1))
    with pytest.raises(PySparkException):
        second_writer.replace(
            numbers(0, 5).selectExpr("if(id < 4, id, raise_error('no')) AS id")
        )
    assert ids(spark.read.parquet(f"{tmp_path}/table")) == [2]
    assert ids(spark.read.parquet(f"{tmp_path}/_replaced/table")) == [0]


def test_overwrite_table_recovers_from_crash_between_renames(spark, numbers, tmp_path):
    OverwriteTable(spark, f"{tmp_path}/table").replace(numbers(0, 1))
    (tmp_path / "table").rename(tmp_path / "_replaced/table/at=1")
    assert ids(OverwriteTable(spark, f"{tmp_path}/table").read()) == [0]


def test_register_external_table_does_not_replace_managed_table(
    spark, numbers, output_dir
):
    numbers(0, 1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "somebody_elses", output_dir, SCHEMA)
    assert ids(spark.table("somebody_elses")) == [0]
