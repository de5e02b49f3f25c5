"""Outage impact: affected meters and assets."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import make_struct
from gridops.plans.assets.hierarchy import count_served_meters, meters_with
from gridops.plans.outages.signals import outage_gasps, outage_signals
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR, MINUTE


def recent_signals(tables: Tables, now: datetime, span: timedelta) -> DataFrame:
    return outage_signals(
        tables.recent("meter_readings", span, now),
        tables.recent("meter_alerts", span, now),
    )


def meters_with_outage(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = HOUR,
) -> DataFrame:
    """Return all meters with a recent outage signal, including unregistered and already restored meters."""
    tables = Tables(spark, data_dir)
    by_meter = (
        recent_signals(tables, now, span)
        .drop("enqueued_time")
        .distinct()
        .groupBy("meter_id")
        .agg(
            F.count_if(~F.col("is_gasp")).alias("outage_readings"),
            F.count_if("is_gasp").alias("gasp_count"),
            F.min("event_time").alias("first_signal"),
            F.max("event_time").alias("last_signal"),
        )
    )
    return meters_with(tables, "transformer_id").join(by_meter, "meter_id", "right")


def most_impacted_transformer(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 30 * MINUTE,
    top: int = 1,
) -> DataFrame:
    """Return the `top` transformers, ranked by the number of meters with a recent outage signal."""
    tables = Tables(spark, data_dir)
    impacted = (
        recent_signals(tables, now, span)
        .select("meter_id", F.lit(True).alias("impacted"))
        .distinct()
    )
    return (
        meters_with(tables, "transformer_id")
        .join(impacted, "meter_id", "left")
        .groupBy("transformer_id")
        .agg(
            F.count("impacted").alias("impacted_meters"),
            F.count("*").alias("served_meters"),
        )
        .filter(F.col("impacted_meters") > 0)
        .orderBy(F.desc("impacted_meters"), "transformer_id")
        .limit(top)
    )


def outage_gasp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join last-gasp alerts to outage records and infer the failed asset, which the records do not include.

    The failed asset is the lowest common ancestor (transformer or feeder) of the registered meters that sent
    an alert. The full outer join keeps both outages with no alerts and alerts with no matching outage record.
    """
    tables = Tables(spark, data_dir)
    meters = meters_with(tables, "transformer_id", "feeder_id")

    def get_common_asset(asset_type: str) -> Column:
        id_col = f"{asset_type}_id"
        is_registered = F.isnotnull("transformer_id")
        is_common = (F.min(id_col) == F.max(id_col)) & ~F.bool_or(
            is_registered & F.isnull(id_col)
        )
        return F.when(
            is_common,
            make_struct(component_type=F.lit(asset_type), component_id=F.min(id_col)),
        )

    gasp_summary = (
        outage_gasps(tables["meter_alerts"])
        .filter(F.col("outage_id").isNotNull())
        .groupBy("outage_id", "meter_id")
        .agg(
            F.count_distinct("alert_id").alias("gasps"),
            F.min("event_time").alias("first_gasp"),
            F.max("event_time").alias("last_gasp"),
        )
        .join(meters, "meter_id", "left")
        .groupBy("outage_id")
        .agg(
            F.sum("gasps").alias("gasp_count"),
            F.count("*").alias("meter_count"),
            F.min("first_gasp").alias("first_gasp"),
            F.max("last_gasp").alias("last_gasp"),
            F.coalesce(
                get_common_asset("transformer"), get_common_asset("feeder")
            ).alias("component"),
        )
    )
    asset = make_struct(
        component_type=F.col("asset_type"), component_id=F.col("asset_id")
    )
    meter_counts = count_served_meters(tables).select(
        asset.alias("component"), F.col("served_meters").alias("served")
    )
    return (
        tables["outage_events"]
        .drop("priority")
        .join(gasp_summary.join(meter_counts, "component", "left"), "outage_id", "full")
        .fillna({"gasp_count": 0, "meter_count": 0})
        .select("*", "component.*", F.col("served").alias("served_meters"))
        .drop("component", "served")
    )
