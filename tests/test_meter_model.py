"""Tests for the meter model, which buckets readings and meters identically so they join without a shuffle."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from gridops import jobs
from gridops.operators import skew
from gridops.plans.assets.model import enrich_readings
from gridops.sources.buckets import BucketSpec
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamOptions
from tests.support import (
    assert_same_rows,
    time_at,
    delete_last_commit,
    make_reading,
    collect_tuples,
)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with broadcast joins disabled for dimension tables."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def model_dir(spark, awkward_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "my model")
    jobs.meter_model_refresh(
        spark, str(awkward_data), buckets=5, stream=StreamOptions(path)
    )
    return path


def test_enrichment_join_scans_each_table_once_without_shuffle(
    session, model_dir, capsys
):
    enrich_readings(
        Tables(session, model_dir), "feeder_name", period=time_at(-30)
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count(") Scan parquet") == plan.count("Bucketed: true") == 2
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-06-01", plan)


@pytest.mark.parametrize(
    "name",
    [
        "metric_trend_by_minute",
        "electrical_consistency",
        "metric_correlation_matrix",
        "class_feeder_summary",
    ],
)
def test_jobs_return_same_results_on_bucketed_model(
    session, model_dir, awkward_data, name
):
    assert_same_rows(
        getattr(jobs, name)(session, model_dir), awkward_data.specified(name)
    )


def test_refresh_splits_newly_skewed_meter_and_adds_new_meter(
    session, data, output_dir
):
    def refresh_and_verify(buckets, **tables):
        options = {"buckets": buckets, "stream": StreamOptions(output_dir)}
        result = jobs.meter_model_refresh(session, str(data.add(**tables)), **options)
        assert_same_rows(result, data.specified("meter_supply_quality"))

    meter_ids = [f"M{i}" for i in range(400)]
    meters = [{"meter_id": meter_id, "voltage": 240} for meter_id in meter_ids]
    refresh_and_verify(
        8,
        meters=meters[:-1],
        meter_readings=[
            make_reading(meter_id, time_at(), voltage_volts=250.0)
            for meter_id in meter_ids * 10
        ],
    )
    delete_last_commit(output_dir)
    refresh_and_verify(
        3,
        meters=meters[-1:],
        meter_readings=[
            make_reading("M0", time_at(), voltage_volts=200.0) for _ in range(2000)
        ],
    )

    joined_df = enrich_readings(Tables(session, output_dir), "voltage")
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 6000) and max(
        partition_sizes
    ) < 6000 / 5


def test_compaction_merges_within_buckets_and_keeps_join_shuffle_free(
    session, data, output_dir, monkeypatch
):
    def refresh_and_verify(*event_times, **options):
        for event_time in event_times:
            data.add(
                meter_readings=[
                    make_reading(meter_id, event_time, voltage_volts=200.0)
                    for meter_id in meter_ids + ["M0"] * 200
                ]
            )
        stream = StreamOptions(output_dir, files_per_batch=1)
        result = jobs.meter_model_refresh(
            session, str(data), buckets=4, stream=stream, **options
        )
        assert_same_rows(result, data.specified("meter_supply_quality"))

    def rewrite_in_job_group(*args, original_rewrite=BucketSpec.rewrite):
        session.sparkContext.setJobGroup(output_dir, "rewrite")
        original_rewrite(*args)
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    meter_ids = [f"M{i}" for i in range(100)]
    model = Tables(session, output_dir)
    data.add(meters=[{"meter_id": meter_id, "voltage": 240} for meter_id in meter_ids])
    refresh_and_verify(time_at(-100), time_at(-101), time_at())
    pre_compaction_df = enrich_readings(model, "voltage")
    with monkeypatch.context() as patch:
        patch.setattr(BucketSpec, "rewrite", rewrite_in_job_group)
        report = jobs.compact_store(session, output_dir)
    assert collect_tuples(report, "files_before", "files_after", "rows_after") == [
        (4, 4, 300),
        (8, 4, 600),
    ]
    tracker = session.sparkContext.statusTracker()
    assert [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(output_dir)
    ] == [1]

    refresh_and_verify(time_at(-102), compact_every=1)
    assert pre_compaction_df.count() == 900
    for _, folder in collect_tuples(jobs.superseded_folders(session, output_dir)):
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(model["meter_readings"].inputFiles()) == 8
    assert session.sql(f"FROM {model.sql('meter_readings')}").count() == 1200
    assert_same_rows(
        jobs.meter_supply_quality(session, output_dir),
        data.specified("meter_supply_quality"),
    )
    plan = (
        enrich_readings(model, "voltage")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
