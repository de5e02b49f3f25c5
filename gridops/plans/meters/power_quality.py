"""Power quality and asset loading metrics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions import electrical
from gridops.functions.common import validate_selection, make_struct
from gridops.functions.timestamps import minute_start, shift_time
from gridops.operators.episodes import threshold_episodes
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.assets.model import enrich_readings
from gridops.sources.schemas import METRICS
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, HOUR

# Accuracy for `percentile_approx`: the relative rank error of voltage percentiles is at most 1 / accuracy.
_VOLTAGE_ACCURACY = 500
_OVERLOAD_TOLERANCE = 1e-6


def electrical_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's reported values with those derived from its other fields to detect miswired sensors.

    Each ratio is 1 for a consistent reading, and null if the expected value is zero or undefined.
    """
    tables = Tables(spark, data_dir)
    active_power = F.col("active_power_kw")
    expected_kva = electrical.apparent_power_kva(active_power, F.col("power_factor"))
    expected_net_kwh = electrical.net_energy_kwh(
        F.col("energy_delivered_kwh"), F.col("energy_received_kwh")
    )
    expected_kvar = electrical.reactive_power_kvar(active_power, expected_kva)
    expected_amps = electrical.line_current_amps(
        expected_kva, F.col("voltage"), F.col("phases")
    )
    return (
        enrich_readings(tables, "voltage", "phases")
        .select(
            "reading_id",
            "meter_id",
            "event_time",
            F.try_divide("apparent_power_kva", expected_kva).alias("apparent_ratio"),
            F.try_divide("reactive_power_kvar", expected_kvar).alias("reactive_ratio"),
            F.try_divide("current_amps", expected_amps).alias("current_ratio"),
            (F.col("energy_net_kwh") - expected_net_kwh).alias("net_error_kwh"),
        )
        .distinct()
    )


def _per_unit_voltage() -> Column:
    """Return measured voltage divided by nominal voltage, or null unless both are positive (e.g. in an outage)."""
    measured = F.col("voltage_volts")
    nominal = F.col("voltage")
    return F.when((measured > 0) & (nominal > 0), measured / nominal)


def meter_supply_quality(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.05
) -> DataFrame:
    """Count readings per registered meter with overcurrent or a voltage more than `tolerance` from nominal.

    Limits come from each meter's nameplate values, so the result identifies customers with poor supply quality.
    """
    return (
        enrich_readings(
            Tables(spark, data_dir),
            "transformer_id",
            "feeder_id",
            "voltage",
            "max_amps",
        )
        .groupBy("meter_id", "transformer_id", "feeder_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(_per_unit_voltage() < 1 - tolerance).alias("low_voltage_count"),
            F.count_if(_per_unit_voltage() > 1 + tolerance).alias("high_voltage_count"),
            F.count_if(F.abs("current_amps") > F.col("max_amps")).alias(
                "overcurrent_count"
            ),
            F.min(_per_unit_voltage()).alias("min_per_unit"),
            F.max(_per_unit_voltage()).alias("max_per_unit"),
        )
    )


def feeder_power_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return THD limit violation counts and per-unit voltage percentiles for each feeder.

    Percentiles are approximated with a mergeable sketch, so no task has to hold all of a feeder's readings.
    """
    tables = Tables(spark, data_dir)
    flags = electrical.distortion_flags()
    percentiles = F.percentile_approx(
        _per_unit_voltage(), [0.05, 0.5, 0.95], _VOLTAGE_ACCURACY
    )
    return (
        enrich_readings(tables, "voltage", "feeder_id")
        .groupBy("feeder_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(flags["thd_voltage_high"]).alias("high_voltage_thd"),
            F.count_if(flags["thd_current_high"]).alias("high_current_thd"),
            percentiles[0].alias("p05_voltage"),
            percentiles[1].alias("p50_voltage"),
            percentiles[2].alias("p95_voltage"),
        )
    )


def metric_samples(readings: DataFrame, metric: str) -> DataFrame:
    """Project the non-null values of `metric` to the input schema of the episode operators.

    `reading_id` is used as the sequence number, so a resent reading supersedes the original.
    """
    validate_selection(metric, METRICS, "metric")
    return readings.filter(F.col(metric).isNotNull()).select(
        "meter_id",
        "event_time",
        F.col(metric).alias("value"),
        F.col("reading_id").alias("sequence"),
    )


def thd_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = electrical.THD_ALERT_THRESHOLD,
    duration: timedelta = electrical.THD_ALERT_DURATION,
) -> DataFrame:
    """Return each meter's episodes of current THD above `threshold`, flagging those lasting at least `duration`.

    Only a reading at or below the threshold ends an episode; a gap in the readings does not.
    """
    tables = Tables(spark, data_dir)
    samples = metric_samples(tables["meter_readings"], "thd_current_percent")
    return threshold_episodes(
        samples, "meter_id", threshold, few=tables.fits_one_task("meter_readings")
    ).select(
        "meter_id",
        "episode_start",
        "episode_end",
        F.col("sample_count").alias("reading_count"),
        F.col("peak").alias("peak_thd"),
        F.col("previous_value").alias("previous_thd"),
        "cleared_time",
        (F.col("episode_end") >= shift_time("episode_start", duration)).alias(
            "is_sustained"
        ),
    )


def asset_peak_loading(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = 2 * HOUR,
) -> DataFrame:
    """Compare the peak and average per-minute load of each transformer, feeder and substation with its rating.

    Feeders are rated in active power, transformers and substations in apparent power.
    """
    tables = Tables(spark, data_dir)
    ratings = (
        tables["transformers"]
        .select("transformer_id", "feeder_id", "kva_rating")
        .join(
            tables["feeders"].select("feeder_id", "substation_id", "max_load_kw"),
            "feeder_id",
            "left",
        )
        .join(
            tables["substations"].select("substation_id", "capacity_mva"),
            "substation_id",
            "left",
        )
    )

    def make_asset_load(asset_type: str, rating: Column, load_col: str) -> Column:
        key_fields = {
            "asset_type": F.lit(asset_type),
            "asset_id": F.col(f"{asset_type}_id"),
        }
        return make_struct(
            **key_fields, rating=rating.cast("double"), load=F.col(load_col)
        )

    asset_loads = F.array(
        make_asset_load("transformer", F.col("kva_rating"), "kva"),
        make_asset_load("feeder", F.col("max_load_kw"), "kw"),
        make_asset_load("substation", F.col("capacity_mva") * 1000.0, "kva"),
    )
    load, rating = F.col("load"), F.col("rating")
    return (
        tables.recent("meter_readings", span, now)
        .groupBy("meter_id", minute_start())
        .agg(
            F.avg("active_power_kw").alias("kw"),
            F.avg("apparent_power_kva").alias("kva"),
        )
        .join(meters_with(tables, "transformer_id"), "meter_id")
        .groupBy("transformer_id", "minute_start")
        .agg(F.sum("kw").alias("kw"), F.sum("kva").alias("kva"))
        .join(ratings, "transformer_id")
        .select("minute_start", F.inline(asset_loads))
        .filter(rating.isNotNull() & load.isNotNull())
        .groupBy("asset_type", "asset_id", "rating", "minute_start")
        .agg(F.sum(load).alias("load"))
        .groupBy("asset_type", "asset_id", "rating")
        .agg(
            F.max(load).alias("peak_load"),
            F.avg(load).alias("avg_load"),
            F.when(rating > 0, F.max(load) / rating).alias("peak_utilisation"),
            F.count_if(load > rating + _OVERLOAD_TOLERANCE).alias("overloaded_minutes"),
        )
    )
