"""Control room dashboards refreshed from the message bus: transformer outages and feeder load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.common import Selection, is_selected
from gridops.functions.timestamps import count_minute_boundaries
from gridops.plans.assets.context import context_table, meter_context
from gridops.plans.meters.dashboard import UNRESPONSIVE_MINUTES
from gridops.plans.outages.response import with_closest_truck
from gridops.plans.outages.signals import meters_without_power
from gridops.plans.weather.impact import affected_transformers
from gridops.plans.weather.zones import latest_zones_from_frames
from gridops.session import checkpoint
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.streaming.digests import (
    FRAMES_DIGEST,
    POWER_DIGEST,
    TRUCKS_DIGEST,
    LiveDigests,
)
from gridops.streaming.job import StreamJob, StreamOptions
from gridops.streaming.readings import LatestReadingsTable
from gridops.streaming.store import TelemetryStore
from gridops.timeframe import DEFAULT_LIVE_NOW, SECOND, as_utc, ticks, up_to


def _create_board_digests(job: StreamJob, lasting: bool) -> LiveDigests:
    return LiveDigests(
        job, TelemetryStore(job), (POWER_DIGEST, TRUCKS_DIGEST, FRAMES_DIGEST), lasting
    )


def _build_outage_board(
    tables: Tables,
    power_signals: DataFrame,
    truck_events: DataFrame,
    frames: DataFrame,
    now: datetime,
) -> DataFrame:
    outages = checkpoint(
        tables["meters"]
        .join(
            meters_without_power(power_signals.filter(up_to(now))), "meter_id", "left"
        )
        .groupBy("transformer_id")
        .agg(
            F.count("*").alias("served_meters"),
            F.count("last_signal").alias("meters_out"),
            F.max("last_signal").alias("last_signal"),
        )
        .filter("meters_out > 0")
        .join(
            tables["transformers"].select(
                "transformer_id", "feeder_id", "longitude", "latitude"
            ),
            "transformer_id",
        )
    )
    rainfall = affected_transformers(
        tables,
        latest_zones_from_frames(frames.filter(F.col("frame_time") <= as_utc(now))),
    )
    output_columns = [
        "feeder_id",
        "served_meters",
        "meters_out",
        "last_signal",
        "rain_rate",
        "vehicle_id",
        "distance_m",
    ]
    return (
        with_closest_truck(outages, truck_events.filter(up_to(now)))
        .join(rainfall.drop("feeder_id"), "transformer_id", "left")
        .select("transformer_id", *output_columns)
    )


def live_outage_board(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_LIVE_NOW,
    refresh_interval: timedelta = 10 * SECOND,
    repeat_for: timedelta = timedelta(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite `outage_board` with each transformer that has meter outages, its rain rate and its closest truck.

    Each refresh ingests new bus messages, then computes all three from those messages and the stored tables
    as of the same `now`. With `repeat_for`, refreshes continue for that duration and `now` advances in real time.
    """
    job = StreamJob(spark, data_dir, "outage-board", StreamOptions(output_dir))
    digests = _create_board_digests(job, lasting=bool(output_dir or repeat_for))
    board_table = OverwriteTable(spark, job.path("outage_board"))
    for elapsed in ticks(refresh_interval, repeat_for):
        board_table.replace(
            _build_outage_board(
                job.tables, *digests.refresh(now + elapsed), now + elapsed
            )
        )
    return board_table.read()


def live_closest_truck(
    spark: SparkSession,
    data_dir: str,
    *,
    transformers: Selection | None = None,
    now: datetime = DEFAULT_LIVE_NOW,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the closest truck to each of the selected `transformers` from live bus data, regardless of outage status.

    Reuse the same `output_dir` to read only the messages that arrived since the previous call. The directory
    can be shared with an outage board, but not while that board is running.
    """
    job = StreamJob(spark, data_dir, "outage-board", StreamOptions(output_dir))
    _, truck_events, _ = _create_board_digests(job, lasting=bool(output_dir)).refresh(
        now
    )
    selected = job.tables["transformers"].filter(
        is_selected("transformer_id", transformers)
    )
    return with_closest_truck(selected, truck_events.filter(up_to(now))).select(
        "transformer_id", "vehicle_id", "distance_m"
    )


def _compute_feeder_balance(
    context: DataFrame, latest_readings: DataFrame, now: datetime
) -> DataFrame:
    meters = context.filter(F.isnotnull("fdr_feeder_name")).selectExpr(
        "mtr_meter_id AS meter_id",
        "trnsf_feeder_id AS feeder_id",
        "fdr_substation_id AS substation_id",
        "if(fdr_max_load_kw > 0, fdr_max_load_kw, NULL) AS rating_kw",
    )
    responsive = latest_readings.filter(
        count_minute_boundaries("event_time", now) <= UNRESPONSIVE_MINUTES
    )
    load = F.col("load_kw")
    rating = F.col("rating_kw")
    substation_window = Window.partitionBy("substation_id")
    substation_utilisation = F.sum(F.when(rating.isNotNull(), load)).over(
        substation_window
    ) / F.sum(rating).over(substation_window)
    return (
        meters.join(responsive, "meter_id", "left")
        .groupBy("feeder_id", "substation_id", "rating_kw")
        .agg(
            F.count("*").alias("meter_count"),
            F.count_if(F.isnull("event_time")).alias("unresponsive_meters"),
            F.coalesce(F.sum("active_power_kw"), F.lit(0.0)).alias("load_kw"),
        )
        .withColumns(
            {
                "utilisation": load / rating,
                "imbalance": load / rating - substation_utilisation,
            }
        )
        .drop("rating_kw")
    )


def feeder_balance_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_LIVE_NOW,
    refresh_interval: timedelta = 10 * SECOND,
    repeat_for: timedelta = timedelta(0),
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite `feeder_balance` with each feeder's current utilisation and its deviation from the substation's.

    Reads the `meter_context` and `latest_readings` tables in `output_dir`, creating them if missing, and merges
    new bus messages into `latest_readings` before each refresh. Unresponsive meters contribute no load. With
    `repeat_for`, refreshes continue for that duration and `now` advances in real time.
    """
    latest_table = LatestReadingsTable(spark, data_dir, StreamOptions(output_dir))
    context = context_table(spark, latest_table.folder)
    balance_table = OverwriteTable(spark, f"{latest_table.folder}/feeder_balance")
    if not context.exists():
        context.replace(meter_context(Tables(spark, data_dir)))
    for elapsed in ticks(refresh_interval, repeat_for):
        latest_table.merge_messages()
        balance_table.replace(
            _compute_feeder_balance(context.read(), latest_table.read(), now + elapsed)
        )
    return balance_table.read()
