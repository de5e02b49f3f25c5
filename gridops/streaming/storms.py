"""Derive per-minute outage records from weather radar frames."""

import math
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.timestamps import minute_start
from gridops.operators.skew import skew_join
from gridops.plans.assets.hierarchy import (
    count_served_meters,
    meters_with,
    explode_transformer_and_feeder,
)
from gridops.plans.weather.impact import affected_assets, severity_order
from gridops.plans.weather.zones import WORST_HIT_LIMITS, rain_zones, timed_frames
from gridops.session import cached
from gridops.sources.schemas import (
    DOUBLE,
    FRAME_CONTENT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from gridops.sources.sinks import AppendTable
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamJob, StreamOptions

_COMPONENT_KEY = ["outage_type", "component_id"]
_SCHEMAS = {
    "storm_frames": struct(
        minute_start=TIMESTAMP,
        frame_id=LONG,
        frame_time=TIMESTAMP,
        features=FRAME_CONTENT["features"],
        revision=LONG,
    ),
    "storm_outages": struct(
        minute_start=TIMESTAMP,
        outage_type=STRING,
        component_id=STRING,
        rain_rate=DOUBLE,
        priority=STRING,
        meter_count=LONG,
        outage_id=STRING,
        revision=LONG,
    ),
    "storm_outage_meters": struct(
        minute_start=TIMESTAMP, outage_id=STRING, meter_id=STRING, revision=LONG
    ),
}


def _get_latest_frames_per_minute(frames_df: DataFrame) -> DataFrame:
    latest_times_df = frames_df.groupBy("minute_start").agg(
        F.max("frame_time").alias("frame_time")
    )
    return frames_df.dropDuplicates(["frame_id"]).join(
        latest_times_df, ["minute_start", "frame_time"], "left_semi"
    )


def _component_key_columns() -> list[Column]:
    return [
        F.concat("asset_type", F.lit("_outage")).alias("outage_type"),
        F.col("asset_id").alias("component_id"),
    ]


def build_storm_outages(frames_df: DataFrame, tables: Tables) -> DataFrame:
    """Build outage records for the most severely affected assets in the latest frames of each `minute_start`."""
    rank = F.row_number().over(
        Window.partitionBy("minute_start", "asset_type").orderBy(*severity_order())
    )
    max_rank = F.coalesce(
        *(
            F.when(F.col("asset_type") == asset_type, limit)
            for asset_type, limit in WORST_HIT_LIMITS.items()
        )
    )
    meter_counts_df = count_served_meters(tables).select(
        *_component_key_columns(), "served_meters"
    )
    return (
        affected_assets(
            tables, rain_zones(_get_latest_frames_per_minute(frames_df)), "minute_start"
        )
        .withColumn("rank", rank)
        # The constant bound lets Spark apply a top-N limit in each task before the shuffle.
        .filter(
            (F.col("rank") <= max(WORST_HIT_LIMITS.values()))
            & (F.col("rank") <= max_rank)
        )
        .select("minute_start", *_component_key_columns(), "rain_rate")
        .join(meter_counts_df, _COMPONENT_KEY, "left")
        .select(
            "minute_start",
            *_COMPONENT_KEY,
            "rain_rate",
            F.lit("high").alias("priority"),
            F.zeroifnull("served_meters").alias("meter_count"),
            F.concat_ws("/", F.unix_seconds("minute_start"), *_COMPONENT_KEY).alias(
                "outage_id"
            ),
        )
    )


def _expand_outages_to_meters(
    outages_df: DataFrame, tables: Tables, minute_count: int
) -> DataFrame:
    """Join outages to their downstream meters.

    A component may have an outage in every minute, so the skew join splits it by its meter count times `minute_count`.
    """
    meters_df = meters_with(tables, "transformer_id", "feeder_id").select(
        "meter_id", explode_transformer_and_feeder()
    )
    component_meters_df = meters_df.select("meter_id", *_component_key_columns())
    affected_df = skew_join(
        component_meters_df,
        outages_df,
        _COMPONENT_KEY,
        "meter_id",
        partners=minute_count,
    )
    return affected_df.select("minute_start", "outage_id", "meter_id")


def read_storm_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest revision of each minute from `storm_outages` or `storm_outage_meters`."""

    def read_table(table_name: str) -> DataFrame:
        return AppendTable(
            spark, f"{output_dir}/{table_name}", _SCHEMAS[table_name]
        ).read()

    latest_revisions_df = (
        read_table("storm_frames")
        .groupBy("minute_start")
        .agg(F.max("revision").alias("revision"))
    )
    return (
        read_table(name)
        .join(latest_revisions_df, ["minute_start", "revision"], "left_semi")
        .drop("revision")
    )


def storm_outage_stream(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions = StreamOptions()
) -> DataFrame:
    """For each minute, record outages for the transformers and feeders most affected in its latest weather frames.

    Outages are written to `storm_outages`, and their downstream meters to `storm_outage_meters`. Each batch
    recomputes every minute it has frames for and appends the result as a new revision, so an arbitrarily late
    frame corrects its minute without rewriting others. Read both tables with `read_storm_table`.
    """
    job = StreamJob(spark, data_dir, "storm-outages", stream)
    sinks = {
        name: AppendTable(spark, job.path(name), schema)
        for name, schema in _SCHEMAS.items()
    }
    frame_log = sinks["storm_frames"]
    minute_ts = F.unix_seconds("minute_start")

    def get_high_water_mark(batch_id: int) -> float:
        return frame_log.note(batch_id)["newest"] if batch_id >= 0 else -math.inf

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_revision(
            name: str, df: DataFrame, metadata: dict | None = None
        ) -> None:
            versioned_df = df.withColumn("revision", F.lit(batch_id).cast("long"))
            sinks[name].append_with(batch_id, versioned_df.write.parquet, metadata)

        with cached(_get_latest_frames_per_minute(batch_df)) as new_frames_df:
            minutes_df = new_frames_df.select("minute_start").distinct()
            minute_count, min_ts, max_ts = minutes_df.agg(
                F.count("*"), F.min(minute_ts), F.max(minute_ts)
            ).first()
            # Each batch records the latest minute so far, so the backward scan can stop at the first batch that is too old.
            prior_ids = takewhile(
                lambda prior_id: minute_count
                and get_high_water_mark(prior_id) >= min_ts,
                reversed(range(batch_id)),
            )
            prior_frames_df = frame_log.read_batches(*prior_ids).join(
                minutes_df, "minute_start", "left_semi"
            )
            append_revision(
                "storm_outages",
                build_storm_outages(
                    prior_frames_df.drop("revision").unionByName(new_frames_df),
                    job.tables,
                ),
            )
            outages_df = sinks["storm_outages"].read_batches(batch_id)
            append_revision(
                "storm_outage_meters",
                _expand_outages_to_meters(outages_df, job.tables, minute_count),
            )
            # Write the frames last, because that write is what makes the revision visible to readers.
            append_revision(
                "storm_frames",
                new_frames_df,
                {
                    "newest": max(
                        get_high_water_mark(batch_id - 1),
                        max_ts if minute_count else -math.inf,
                    )
                },
            )

    frames_df = timed_frames(job.source("weather_frames"))
    job.each_batch(frames_df.select(minute_start("frame_time"), "*"), process_batch)
    return read_storm_table(spark, job.folder, "storm_outages")
