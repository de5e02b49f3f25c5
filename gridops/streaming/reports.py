"""Live reports: named queries that include new bus messages, and tables that are refreshed every minute."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridops.functions.common import Selection
from gridops.functions.timestamps import time_literal
from gridops.plans.catalog import register_report_queries
from gridops.plans.meters.exploration import (
    DEFAULT_LOOK_BACK,
    REPORT_FILTER,
    REPORT_METRICS,
    MeterFilter,
    replace_exploration_report,
)
from gridops.session import checkpoint, run_concurrently
from gridops.sources.sinks import OverwriteTable
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.store import TelemetryStore
from gridops.timeframe import DEFAULT_LIVE_NOW, DEFAULT_NOW, MINUTE, ticks

# SQL fragments that select the ID, time and value of each report's rows for `live_report_queries`.
_REPORT_QUERIES = {
    "latest": "meter_id, event_time, active_power_kw FROM meter_latest_reading()",
    "summary": "meter_id, timestamp(NULL), energy_net_kwh FROM meter_summary({now})",
    "tags": "tag, max(event_time), double(count(*)) FROM tag_telemetry() GROUP BY tag",
    "bin_step": "'1hour', timestamp(NULL), double(step_seconds) FROM bin_step({now}, '1hour', 'Auto', 100)",
    "series": "tag, bin_start, series_value FROM meter_series_report({now}, '1hour', 'Auto', 100)",
    "exploration": "visual, minute_start, energy_net_kwh FROM exploration_report({now}) WHERE visual != 'map'",
}


def live_report_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_now: datetime = DEFAULT_NOW,
    live_now: datetime = DEFAULT_LIVE_NOW,
) -> DataFrame:
    """Return each report's rows before (stage `stored`) and after (stage `live`) ingesting the bus messages.

    The queries are registered once and remain available in the session.
    """
    job = StreamJob(spark, data_dir, "live-reports", StreamOptions())
    store = TelemetryStore(job, ["meter_readings"])
    register_report_queries(spark, data_dir, job.folder, live_now)

    def run_reports(stage: str, now: datetime) -> list[DataFrame]:
        def run_query(name: str) -> DataFrame:
            sql_fragment = _REPORT_QUERIES[name].format(now=time_literal(now))
            return checkpoint(spark.sql(f"SELECT '{stage}', '{name}', {sql_fragment}"))

        return run_concurrently(spark, run_query, _REPORT_QUERIES)

    stored_results = run_reports("stored", stored_now)
    store.take_in_messages()
    combined = reduce(DataFrame.union, stored_results + run_reports("live", live_now))
    return combined.toDF("stage", "query_name", "item_id", "item_time", "item_value")


def live_exploration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: MeterFilter = REPORT_FILTER,
    metrics: Selection = REPORT_METRICS,
    now: datetime = DEFAULT_LIVE_NOW,
    look_back: timedelta = DEFAULT_LOOK_BACK,
    refresh_interval: timedelta = MINUTE,
    repeat_for: timedelta = timedelta(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new bus readings, then overwrite the `card`, `trend` and `map` tables of `exploration_report`.

    Repeats every `refresh_interval` for the duration of `repeat_for`, advancing `now` by the elapsed time. Each refresh
    builds all three tables from the same readings and `now`, and publishes them atomically. Returns the last refresh.
    """
    job = StreamJob(spark, data_dir, "live-exploration", StreamOptions(output_dir))
    store = TelemetryStore(job, ["meter_readings"])
    report = OverwriteTable(spark, job.path("exploration_report"))
    for elapsed in ticks(refresh_interval, repeat_for):
        store.take_in_messages()
        visuals = replace_exploration_report(
            report, store.tables, meters, metrics, now + elapsed - look_back
        )
    return visuals
