"""Incremental refresh of the meter model."""

import math

from pyspark.sql import DataFrame, SparkSession

from gridops.plans.assets.loading import ASSET_TABLES
from gridops.plans.assets.model import MeterModel
from gridops.plans.meters.power_quality import meter_supply_quality
from gridops.session import run_concurrently
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.streaming.job import StreamJob, StreamOptions

# Bytes of the meters table per bucket. Sizing by meters gives each bucket a fixed share of every day's readings.
METER_BYTES_PER_BUCKET = 2**20


def open_meter_model(
    source_tables: Tables, model_dir: str, buckets: int | None = None
) -> MeterModel:
    """Open or create the model in `model_dir` and refresh its asset tables from `source_tables`."""
    spark = source_tables.spark
    model = MeterModel(spark, model_dir)
    model_tables = Tables(spark, model_dir)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets_by_size = min(
        math.ceil(source_tables.size("meters") / METER_BYTES_PER_BUCKET), max_buckets
    )
    model.create(buckets or max(spark.sparkContext.defaultParallelism, buckets_by_size))
    run_concurrently(
        spark,
        lambda name: OverwriteTable(spark, model_tables.path(name)).replace(
            source_tables[name]
        ),
        ASSET_TABLES,
    )
    model.refresh_context()
    return model


def meter_model_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    compact_every: int = 24,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append new readings to the meter model, a data directory bucketed so readings join meters without a shuffle.

    The asset tables are copied at the start of each run. The first run fixes the number of `buckets`: by default
    one per core, or more for a large meters table. Each batch writes one file per bucket and day, and files are
    compacted within each bucket every `compact_every` batches. Returns `meter_supply_quality` computed on the model.
    """
    job = StreamJob(spark, data_dir, "meter-model", stream)
    model = open_meter_model(job.tables, job.folder, buckets)

    def append_batch(readings_df: DataFrame, batch_id: int) -> None:
        model.append(batch_id + 1, readings_df)
        model.compact(compact_every)

    job.each_batch(job.source("meter_readings"), append_batch)
    return meter_supply_quality(spark, job.folder)
