"""Grid assets affected by the latest storm."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.operators.containment import lines_intersecting_zones, points_in_zones
from gridops.operators.ordering import with_rank
from gridops.operators.skew import join_dimension
from gridops.plans.assets.hierarchy import explode_transformer_and_feeder
from gridops.plans.weather.zones import WORST_HIT_LIMITS, latest_zones
from gridops.session import checkpoint
from gridops.sources.geo_files import line_parts, parse_line_files
from gridops.sources.tables import Tables

# Meters with these communication types have a battery and keep reporting during an outage.
BATTERY_BACKED = ("RF Mesh", "Cellular")


def severity_order() -> list[Column]:
    return [F.desc_nulls_last("rain_rate"), F.asc("asset_id")]


def transformers_in_zones(tables: Tables, zones: DataFrame) -> DataFrame:
    """Return one row per zone and transformer inside it, with `transformer_id` and `feeder_id`."""
    transformers = tables["transformers"].select(
        "transformer_id",
        "feeder_id",
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
    )
    return points_in_zones(transformers, "transformer_id", zones)


def affected_transformers(
    tables: Tables, zones: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the maximum `rain_rate` per transformer inside `zones`, also grouped by the zone columns `group_cols`."""
    matches = transformers_in_zones(
        tables, zones.select(*group_cols, "rain_rate", "ring")
    )
    return matches.groupBy(*group_cols, "transformer_id", "feeder_id").agg(
        F.max("rain_rate").alias("rain_rate")
    )


def affected_assets(tables: Tables, zones: DataFrame, *group_cols: str) -> DataFrame:
    """Return the affected transformers and their feeders, identified by `asset_type` and `asset_id`."""
    return (
        affected_transformers(tables, zones, *group_cols)
        .select(*group_cols, explode_transformer_and_feeder(), "rain_rate")
        .groupBy(*group_cols, "asset_type", "asset_id")
        .agg(
            F.max("rain_rate").alias("rain_rate"),
            F.count("*").alias("affected_transformers"),
        )
    )


def storm_affected_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transformers and feeders affected by the latest storm, ranked by rain rate within each asset type.

    `gridops.plans.catalog.register_map_queries` exposes the top of this ranking to SQL, computed over current data,
    as ``worst_hit_transformers(n)`` and ``worst_hit_feeders(n)``.
    """
    tables = Tables(spark, data_dir)
    ranked = with_rank(
        affected_assets(tables, latest_zones(tables)),
        "asset_rank",
        severity_order(),
        ["asset_type"],
    )
    return ranked.withColumn("asset_rank", F.col("asset_rank").cast("int"))


def _worst_hit(tables: Tables, asset_type: str, count: int) -> DataFrame:
    assets = affected_assets(tables, latest_zones(tables)).filter(
        F.col("asset_type") == asset_type
    )
    return (
        assets.orderBy(*severity_order())
        .limit(count)
        .select(F.col("asset_id").alias(f"{asset_type}_id"), "rain_rate")
    )


def worst_hit_transformers(
    spark: SparkSession, data_dir: str, *, count: int = WORST_HIT_LIMITS["transformer"]
) -> DataFrame:
    """Return the top `count` transformers by rain rate in the latest storm."""
    return _worst_hit(Tables(spark, data_dir), "transformer", count)


def worst_hit_feeders(
    spark: SparkSession, data_dir: str, *, count: int = WORST_HIT_LIMITS["feeder"]
) -> DataFrame:
    """Return the top `count` feeders by the maximum rain rate on their transformers in the latest storm."""
    return _worst_hit(Tables(spark, data_dir), "feeder", count)


def storm_downstream_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters that would lose power if the transformers or feeders affected by the latest storm failed."""
    tables = Tables(spark, data_dir)
    affected = checkpoint(affected_transformers(tables, latest_zones(tables)))
    downstream = (
        join_dimension(
            tables["transformers"],
            affected.select("feeder_id").distinct(),
            "feeder_id",
            "transformer_id",
            "inner",
        )
        .join(
            affected.select("transformer_id", F.lit("transformer").alias("reached_by")),
            "transformer_id",
            "left",
        )
        .select(
            "transformer_id",
            "feeder_id",
            F.coalesce("reached_by", F.lit("feeder")).alias("reached_by"),
        )
    )
    has_backup_power = (
        F.col("communication_type")
        .isin(*BATTERY_BACKED)
        .alias("backup_power_available")
    )
    meters = join_dimension(
        tables["meters"],
        checkpoint(downstream),
        "transformer_id",
        spread_by="meter_id",
        how="inner",
    )
    return meters.select(
        "meter_id", "transformer_id", "feeder_id", "reached_by", has_backup_power
    )


def lines_in_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transmission lines that intersect the latest storm, including those with no vertex inside it."""
    tables = Tables(spark, data_dir)
    line_keys = ["file_name", "feature_index", "object_id"]
    parts = checkpoint(
        line_parts(parse_line_files(tables.spread("line_files"))).select(
            *line_keys, "points"
        )
    )
    return (
        lines_intersecting_zones(
            parts,
            latest_zones(tables).select("frame_id", "zone_index", "rain_rate", "ring"),
        )
        .groupBy(*line_keys)
        .agg(
            F.count("*").alias("zone_count"), F.max("rain_rate").alias("max_rain_rate")
        )
    )
