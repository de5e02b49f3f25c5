"""Delivery metrics for meter readings: ingestion latency and the number of reporting meters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, as_list, make_struct
from gridops.functions.timestamps import seconds_between
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, LOOKBACK_OPTIONS, MINUTE, parse_span, since

DELIVERY_STAGES = {
    "transit": ("event_time", "enqueued_time"),
    "processing": ("enqueued_time", "processed_time"),
    "total": ("event_time", "processed_time"),
}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_DELAY_ACCURACY = 4000
# A HyperLogLog sketch with 2**14 registers has a standard error below one percent.
_SKETCH_BITS = 14


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transit, processing and end-to-end latency statistics per source system.

    The percentiles are approximate. Latencies caused by clock skew are included so that the skew is visible.
    """

    def build_latency_stats(stage: str) -> Column:
        latency = F.col(stage)
        percentiles = F.percentile_approx(latency, [0.5, 0.95, 0.99], _DELAY_ACCURACY)
        return make_struct(
            stage=F.lit(stage),
            row_count=F.count("*"),
            min_seconds=F.min(latency),
            max_seconds=F.max(latency),
            p50_seconds=percentiles[0],
            p95_seconds=percentiles[1],
            p99_seconds=percentiles[2],
        )

    return (
        Tables(spark, data_dir)["meter_readings"]
        .withColumns(
            {
                stage: seconds_between(*time_cols)
                for stage, time_cols in DELIVERY_STAGES.items()
            }
        )
        .groupBy("source_system")
        .agg(F.array(*map(build_latency_stats, DELIVERY_STAGES)).alias("stages"))
        .select("source_system", F.inline("stages"))
    )


def reporting_meters_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    look_backs: Selection = tuple(LOOKBACK_OPTIONS)
) -> DataFrame:
    """Estimate the distinct count of reporting meters per lookback window and firmware version.

    Each reading is added only to the HyperLogLog sketch of the shortest window that contains it. Longer
    windows are unions of those sketches, so readings are scanned and hashed once.
    """
    lookback_minutes = sorted(
        {parse_span(label) // MINUTE for label in as_list(look_backs)}
    )
    shortest_lookback = F.coalesce(
        *(F.when(since(minutes * MINUTE, now), minutes) for minutes in lookback_minutes)
    )
    return (
        Tables(spark, data_dir)
        .recent("meter_readings", lookback_minutes[-1] * MINUTE, now)
        .groupBy("firmware_version", shortest_lookback.alias("shortest"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64("meter_id"), _SKETCH_BITS).alias("meters"),
        )
        .withColumn(
            "look_back_minutes",
            F.explode(
                F.filter(F.lit(lookback_minutes), lambda m: m >= F.col("shortest"))
            ),
        )
        .groupBy("look_back_minutes", "firmware_version")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meter_estimate"),
        )
    )
