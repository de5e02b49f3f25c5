"""Register shared queries as SQL table functions and views for dashboards and other jobs."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gridops.functions.timestamps import time_literal
from gridops.plans.assets.context import context_table, meter_context
from gridops.plans.fleet.tracking import vehicle_positions, vehicle_tracks
from gridops.plans.live_queries import (
    TableSql,
    define_functions,
    layer_queries,
    storm_queries,
    worst_hit_queries,
)
from gridops.plans.maps.layers import service_area_cells
from gridops.plans.meters.dashboard import meter_latest_reading, meter_summary
from gridops.plans.report_queries import define_report_functions
from gridops.plans.series.reports import OPTION_LISTS, option_table
from gridops.plans.series.tags import tag_metadata, tag_telemetry
from gridops.plans.weather.zones import latest_storm_zones
from gridops.session import checkpoint, run_concurrently
from gridops.sources.tables import Tables
from gridops.streaming.digest_views import MAP_DIGESTS, REPORT_DIGESTS, DigestViews
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.store import TelemetryStore
from gridops.timeframe import DEFAULT_LIVE_NOW, DEFAULT_NOW

# The ID column and value column that `live_map_queries` selects from each map query.
_MAP_ITEMS = {
    "healthy_cells": ("cell_id", "meter_count"),
    "outage_cells": ("cell_id", "meter_count"),
    "vehicles": ("vehicle_id", "lat"),
    "tracks": ("vehicle_id", "point_count"),
    "weather": ("intensity_level", "rainfall_rate"),
    "storm_transformers": ("asset_id", "rain_rate"),
    "storm_feeders": ("asset_id", "rain_rate"),
}
_DASHBOARD_CALLS = (
    "recent_meters(5)",
    "recent_meters(60)",
    "silent_meters(60)",
    "latest_reading()",
    "recent_vehicles(10)",
)


def register_named_queries(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> None:
    """Register `recent_meters`, `recent_vehicles`, `latest_reading` and `silent_meters` in the session.

    Each call reads the current data. Registering again replaces the earlier definitions.
    """
    tables = Tables(spark, data_dir)
    lookback_range = (
        f"timestampadd(SECOND, -60L * minutes, {time_literal(now)})",
        time_literal(now),
    )

    def build_last_seen_sql(key: str, source_sql: str) -> str:
        return f"SELECT {key}, max(event_time) AS last_time FROM {source_sql} GROUP BY {key}"

    queries = {
        "recent_meters(minutes INT)": build_last_seen_sql(
            "meter_id", tables.sql("meter_readings", lookback_range)
        ),
        "recent_vehicles(minutes INT)": build_last_seen_sql(
            "vehicle_id", tables.sql("vehicle_telemetry", lookback_range)
        ),
        "latest_reading()": build_last_seen_sql(
            "meter_id", tables.sql("meter_readings")
        ),
        "silent_meters(minutes INT)": f"""
            SELECT meter_id, CAST(NULL AS TIMESTAMP) AS last_time
            FROM {tables.sql("meters")} LEFT ANTI JOIN recent_meters(minutes) USING (meter_id)""",
    }
    define_functions(spark, queries)


def register_map_queries(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    messages_dir: str | None = None,
) -> DigestViews:
    """Register the map layers and the storm's worst-hit assets as SQL table functions in the session.

    They are `healthy_cells()`, `outage_cells()`, `vehicles()`, `tracks()`, `weather()`, `storm_transformers(n)`,
    `storm_feeders(n)` and, with fewer columns, `worst_hit_transformers(n)` and `worst_hit_feeders(n)`. Each
    call reads the current data in `data_dir` and in `messages_dir`, the output directory of a message bus
    ingestion job. Registering again replaces the earlier definitions.

    Existing events are scanned once, at registration, and are assumed to be immutable. Each call reads a
    precomputed digest of them plus any files added since. Call `catch_up` on the returned object periodically
    to limit the number of such files and to advance `now`.
    """

    def register_functions(table_sql: TableSql, as_of: datetime) -> None:
        define_functions(
            spark,
            layer_queries(table_sql, as_of)
            | storm_queries(table_sql)
            | worst_hit_queries(table_sql),
        )

    return DigestViews(
        Tables(spark, data_dir, messages_dir), MAP_DIGESTS, register_functions, now
    )


def register_report_queries(
    spark: SparkSession, data_dir: str, output_dir: str, now: datetime = DEFAULT_NOW
) -> DigestViews:
    """Register the dashboard, series and exploration reports as SQL table functions in the session.

    - ``meter_summary(now, minutes)``, ``meter_latest_reading()`` and ``meter_context()``
    - ``meter_status(now, level)``: each registered meter's latest reading, its age in minutes, and its hex cell
    - ``tag_telemetry(tags, metrics)`` and ``tag_metadata()``
    - ``bin_step(now, look_back, preferred_step, max_bins, range_start, range_end)``
    - ``meter_series_report(...)``: the same arguments, then `tags`, `metrics` and `aggregation`
    - ``exploration_report(now, look_back, cities, feeder_names, service_classes, hidden_cities, hidden_feeder_names)``

    All arguments are optional and can be passed by name. Each call reads the current readings in `data_dir` and in
    `output_dir`, the output directory of a message bus ingestion job, along with that directory's current
    `meter_context`, which is created if missing. Registering again replaces the earlier definitions. Latest
    readings and tag metadata come from digests, as in `register_map_queries`.
    """
    tables = Tables(spark, data_dir, output_dir)
    if not (context := context_table(spark, output_dir)).exists():
        context.replace(meter_context(tables))
    return DigestViews(
        tables,
        REPORT_DIGESTS,
        partial(define_report_functions, spark, context.path),
        now,
    )


def register_views(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> list[str]:
    """Register the queries shared by reports and maps as temporary views, and return their names.

    The views are not materialized, but input files are listed only once. Register again to pick up new files,
    or use `register_map_queries` and `register_report_queries`.
    """
    views = {
        "meter_context": meter_context(Tables(spark, data_dir)),
        "meter_summary": meter_summary(spark, data_dir, now=now),
        "meter_latest_reading": meter_latest_reading(spark, data_dir),
        "tag_telemetry": tag_telemetry(spark, data_dir),
        "tag_metadata": tag_metadata(spark, data_dir),
        "service_area_cells": service_area_cells(spark, data_dir, now=now),
        "vehicle_positions": vehicle_positions(spark, data_dir),
        "vehicle_tracks": vehicle_tracks(spark, data_dir, now=now),
        "latest_storm_zones": latest_storm_zones(spark, data_dir),
        **{f"option_{name}": option_table(spark, name) for name in OPTION_LISTS},
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def named_query_catalog(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Register the named queries and return the results of all dashboard calls, labeled by call."""
    register_named_queries(spark, data_dir, now)
    queries = (
        f"SELECT '{call}' AS call_text, * FROM {call}" for call in _DASHBOARD_CALLS
    )
    return spark.sql(" UNION ALL ".join(queries)).toDF(
        "call_text", "entity_id", "last_time"
    )


def live_map_queries(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_LIVE_NOW
) -> DataFrame:
    """Return each map query's results before (`stored`) and after (`live`) ingesting the bus messages.

    The queries are registered once and remain in the session.
    """
    job = StreamJob(spark, data_dir, "live-map", StreamOptions())
    store = TelemetryStore(job)
    register_map_queries(spark, data_dir, now, job.folder)

    def run_map_queries(stage: str) -> list[DataFrame]:
        def run_query(name: str) -> DataFrame:
            id_col, value_col = _MAP_ITEMS[name]
            return checkpoint(
                spark.sql(
                    f"SELECT '{stage}', '{name}', {id_col}, double({value_col}) FROM {name}()"
                )
            )

        return run_concurrently(spark, run_query, _MAP_ITEMS)

    stored_dfs = run_map_queries("stored")
    store.take_in_messages()
    return reduce(DataFrame.union, stored_dfs + run_map_queries("live")).toDF(
        "stage", "query_name", "item_id", "item_value"
    )
