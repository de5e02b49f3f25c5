"""Truck performance metrics: journey statistics and tire pressure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.plans.fleet.events import EVENT_ORDER, cast_measures
from gridops.sources.tables import Tables


def _first_and_last(name: str) -> tuple[Column, Column]:
    """Return aggregate expressions for a column's earliest and latest non-null values."""
    sort_key = F.when(F.col(name).isNotNull(), F.struct(*EVENT_ORDER))
    return F.min_by(name, sort_key), F.max_by(name, sort_key)


def journey_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance, speed, fuel use and engine temperature per journey. Refuelling can make fuel use negative."""
    events_df = (
        Tables(spark, data_dir)["vehicle_telemetry"]
        .filter(F.col("journey_id").isNotNull())
        .select(
            "vehicle_id",
            "journey_id",
            *EVENT_ORDER,
            "odometer",
            "vehicle_speed",
            "engine_temp",
            "fuel_level"
        )
    )
    first_fuel, last_fuel = _first_and_last("fuel_level")
    return (
        cast_measures(events_df)
        .distinct()
        .groupBy("vehicle_id", "journey_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            (F.max("odometer") - F.min("odometer")).alias("distance_km"),
            F.avg("vehicle_speed").alias("avg_speed"),
            F.max("vehicle_speed").alias("max_speed"),
            F.max("engine_temp").alias("max_engine_temp"),
            (first_fuel - last_fuel).alias("fuel_used"),
        )
    )


def tire_pressure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pressure statistics per tire. A drop from the first to the last value indicates a leak."""
    first_psi, last_psi = _first_and_last("psi")
    return (
        Tables(spark, data_dir)["vehicle_telemetry"]
        .select(
            "vehicle_id", *EVENT_ORDER, F.map_entries("tire_pressure").alias("tires")
        )
        .distinct()
        .select("vehicle_id", *EVENT_ORDER, F.inline("tires").alias("tire", "psi"))
        .filter(F.col("psi").isNotNull())
        .groupBy("vehicle_id", "tire")
        .agg(
            F.count("*").alias("sample_count"),
            F.min("psi").alias("min_psi"),
            F.max("psi").alias("max_psi"),
            F.avg("psi").alias("avg_psi"),
            first_psi.alias("first_psi"),
            last_psi.alias("last_psi"),
        )
    )
