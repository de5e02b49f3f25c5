"""Tests for code paths and query plans that only matter on large or skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gridops import jobs
from gridops.functions.timestamps import utc_wall_time
from gridops.operators import correlation, proximity, skew
from gridops.operators.ordering import with_rank
from gridops.plans.catalog import register_named_queries
from gridops.session import get_shared_dir
from gridops.sources import tables
from gridops.sources.tables import Tables
from tests.support import (
    DataFolder,
    assert_same_rows,
    collect_rows,
    run_concurrently,
    get_selected_cases,
    collect_tuples,
)

JOBS_THAT_SPLIT_HOT_KEYS = [
    "thd_sustained_alert_stream",
    "thd_episodes",
    "outage_restoration",
    "outage_areas",
    "vehicle_tracks",
    "route_deviation",
    "electrical_consistency",
    "metric_trend_by_minute",
    "neighbour_voltage_correlation",
    "transformer_storm_exposure",
    "outage_weather_correlation",
    "lines_in_storm",
    "crew_response_times",
    "tag_comparison_report",
    "reading_enrichment_stream",
    "minute_energy_stream",
    "outage_weather_stream",
    "hierarchy_rollup",
    "meter_context_card",
    "hourly_energy_ledger",
    "message_dedup_stream",
    "correlated_tag_search",
]


@pytest.fixture(scope="module")
def outcomes_as_if_large(spark, request, awkward_data):
    def run_job(session, name):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        return collect_rows(getattr(jobs, name)(session, str(awkward_data)))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(skew, "ROWS_PER_PIECE", 2)
        patch.setattr(tables, "SPLIT_BYTES", 0)
        patch.setattr(proximity, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(correlation, "SERIES_PER_BLOCK", 2)
        cases = get_selected_cases(
            request,
            test_result_is_the_same_when_keys_are_split_and_nothing_is_broadcast,
        )
        return run_concurrently(spark, run_job, [case["name"] for case in cases])


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_HOT_KEYS)
def test_result_is_the_same_when_keys_are_split_and_nothing_is_broadcast(
    outcomes_as_if_large, awkward_data, name
):
    assert_same_rows(outcomes_as_if_large[name].result(), awkward_data.specified(name))


@pytest.mark.parametrize("hot", [0, None])
def test_skew_join_distributes_hot_key_across_partitions(spark, monkeypatch, hot):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    fact_df = spark.range(12_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id") % 1000)
    )
    joined_df = skew.skew_join(
        fact_df, spark.range(900).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 12_000 / 5


@pytest.mark.parametrize("words", [1, 2**21])
def test_sparse_dimension_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    fact_df = spark.range(300).selectExpr("id", "nullif(id % 100, 0) AS key")
    dimension_df = spark.range(0, 200, 7).selectExpr("id AS key", "-id AS found")
    for how in ("left", "inner"):
        joined_df = skew.join_sparse_dimension(
            fact_df, dimension_df, "key", "id", how, history=fact_df
        )
        assert collect_tuples(joined_df) == collect_tuples(
            fact_df.join(dimension_df, "key", how)
        )


def test_subsecond_burst_is_split_into_contiguous_time_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 100)
    event_micros = F.when(
        F.col("id") < 1000, 1_800_000_000 + F.col("id") * 1000
    ).otherwise((F.col("id") - 1000) * 70_000_000)
    df = spark.range(1050).select(
        F.lit("M").alias("key"), F.timestamp_micros(event_micros).alias("event_time")
    )
    slices = [
        slice_id
        for _, slice_id in collect_tuples(
            skew.with_time_slice(df, "key"), "event_time", "time_slice"
        )
    ]
    assert slices == sorted(slices) and max(map(slices.count, set(slices))) <= 100


def test_time_slicing_skips_join_when_no_hour_is_skewed(spark):
    df = spark.range(3).select(
        F.lit("M").alias("key"),
        F.timestamp_seconds(F.col("id") * 2000).alias("event_time"),
    )
    sliced_df = skew.with_time_slice(df, "key")
    assert collect_tuples(sliced_df, "time_slice") == [(0,), (0,), (3_600_000_000,)]
    assert "Join" not in sliced_df._jdf.queryExecution().optimizedPlan().toString()


def test_prefiltering_meters_on_large_table_preserves_thd_episodes(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(tables, "SPLIT_BYTES", 0)
    assert_same_rows(
        jobs.thd_episodes(spark, str(awkward_data)),
        awkward_data.specified("thd_episodes"),
    )


def test_pre_deduplicate_removes_duplicates_within_each_partition(spark):
    df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    remaining_ids = [
        row_id for (row_id,) in collect_tuples(skew.pre_deduplicate(df, "id"))
    ]
    assert remaining_ids == [-1] * 3 + [row_id for row_id in range(9000) if row_id % 3]


def test_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(500).withColumn("kind", F.col("id") % 5 == 0)
    ranks = dict(
        collect_tuples(
            with_rank(df, "rank", [F.desc("id")], within=["kind"]), "id", "rank"
        )
    )
    for kind in (True, False):
        ordered_ids = [
            row_id for row_id in reversed(range(500)) if (row_id % 5 == 0) == kind
        ]
        assert [ranks[row_id] for row_id in ordered_ids] == list(
            range(1, len(ordered_ids) + 1)
        )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_tag_filter_is_pushed_down_to_scan(spark, sample_data, capsys):
    plan = get_query_plan(
        jobs.meter_series_report(spark, str(sample_data), tags="M7-current_amps"),
        capsys,
    )
    assert "EqualTo(meter_id,M7)" in plan and "GreaterThanOrEqual(event_time" in plan
    assert (
        "ReadSchema: struct<meter_id:string,event_time:timestamp,current_amps:double>"
        in plan
    )


def test_date_partitioning_preserves_results_and_enables_partition_pruning(
    spark, awkward_data, tmp_path, capsys
):
    readings_df = Tables(spark, str(awkward_data))["meter_readings"]
    dated_df = readings_df.withColumn(
        "event_date", utc_wall_time(F.col("event_time")).cast("date")
    )
    dated_df.write.partitionBy("event_date").parquet(
        f"{tmp_path}/meter_readings.parquet"
    )
    for name in ("load_period_detection", "meter_latest_reading", "late_reading_split"):
        assert_same_rows(
            getattr(jobs, name)(spark, str(tmp_path)), awkward_data.specified(name)
        )
    session = spark.newSession()
    register_named_queries(
        session, str(DataFolder(tmp_path).add(meters=[], vehicle_telemetry=[]))
    )
    steps_df = jobs.series_window_steps(spark, str(tmp_path), periods="1hour")
    for last_hour_df in (
        jobs.meter_summary(spark, str(tmp_path)),
        steps_df,
        session.sql("SELECT * FROM recent_meters(60)"),
    ):
        assert re.search(
            r"PartitionFilters: .*event_date#\d+ >= 2024-06-01",
            get_query_plan(last_hour_df, capsys),
        )


def test_latest_row_is_selected_before_shuffle(spark, sample_data, capsys):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(jobs.meter_latest_reading(spark, str(sample_data)), capsys),
    )


def test_nested_series_udfs_use_single_python_evaluation(spark, sample_data, capsys):
    assert (
        len(
            re.findall(
                r"\) ArrowEvalPython",
                get_query_plan(jobs.tag_anomaly_scan(spark, str(sample_data)), capsys),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "closest_vehicle_per_transformer",
        "vehicle_storm_exposure",
        "meter_type_shares",
        "named_query_catalog",
    ],
)
def test_plan_has_no_cartesian_product(spark, sample_data, capsys, name):
    plan = get_query_plan(getattr(jobs, name)(spark, str(sample_data)), capsys)
    assert "Cartesian" not in plan
    # Spark plans an argument passed between SQL table functions as a join with a single constant row.
    assert plan.count(") BroadcastNestedLoopJoin") == plan.count(
        ") Scan OneRowRelation"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
