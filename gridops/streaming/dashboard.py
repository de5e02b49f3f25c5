"""End-to-end pipeline for the meter status dashboard, from bus messages to tile tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridops.plans.meters.dashboard import (
    cell_status_tile,
    class_feeder_tile,
    class_minute_tile,
    summarise_meters,
    totals_tile,
)
from gridops.session import cached, run_concurrently
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.streaming.digests import LAST_SEEN_DIGEST, LiveDigests
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.store import TelemetryStore
from gridops.timeframe import DEFAULT_LIVE_NOW, HOUR, SECOND, ticks


def _replace_tiles(
    target: OverwriteTable,
    recent_readings: DataFrame,
    last_seen: DataFrame,
    tables: Tables,
    now: datetime,
) -> None:
    """Publish all tiles as one version. Input files are already listed, so every tile reads the same snapshot."""
    with cached(summarise_meters(recent_readings, now)) as summary:
        tiles = {
            "class_feeder": class_feeder_tile(summary, tables),
            "totals": totals_tile(summary),
            "class_minute": class_minute_tile(recent_readings, tables),
            "cell_status": cell_status_tile(last_seen, tables, now),
        }

        def write_tiles(folder: str) -> None:
            run_concurrently(
                tables.spark,
                lambda name: tiles[name].write.parquet(f"{folder}/{name}"),
                tiles,
            )

        target.replace_with(write_tiles)


def read_tile(spark: SparkSession, output_dir: str, tile: str) -> DataFrame:
    """Read the current `class_feeder`, `totals`, `class_minute` or `cell_status` tile."""
    return spark.read.parquet(f"{output_dir}/tiles/{tile}")


def meter_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_LIVE_NOW,
    span: timedelta = HOUR,
    refresh_interval: timedelta = 10 * SECOND,
    repeat_for: timedelta = timedelta(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Append new bus readings to the job's store, then rebuild all `tiles` from the new and stored readings.

    With `repeat_for`, refreshes run every `refresh_interval` for that duration and `now` advances in real time. They
    run even when the bus is idle, since that is when meters become unresponsive. Refreshes after the first read
    only new files and the last `span`, never the full history. Returns the `class_feeder` tile.
    """
    job = StreamJob(spark, data_dir, "meter-dashboard", StreamOptions(output_dir))
    store = TelemetryStore(job, ["meter_readings"])
    tiles_table = OverwriteTable(spark, job.path("tiles"))
    digests = LiveDigests(
        job, store, [LAST_SEEN_DIGEST], lasting=bool(output_dir or repeat_for)
    )
    for elapsed in ticks(refresh_interval, repeat_for):
        (last_seen,) = digests.refresh(now + elapsed)
        recent_readings = store.tables.recent("meter_readings", span, now + elapsed)
        _replace_tiles(
            tiles_table, recent_readings, last_seen, job.tables, now + elapsed
        )
    return read_tile(spark, job.folder, "class_feeder")
