"""Energy ledger: validated, gap-filled hourly energy per meter for billing and settlement."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.common import sort_prefix_hash
from gridops.functions.timestamps import bin_index, bin_time, has_plausible_event_time
from gridops.operators.skew import ROW_COUNT_COLUMN, join_dimension
from gridops.session import checkpoint, run_concurrently, resolve_output_dir
from gridops.sources.sinks import OverwriteTable
from gridops.sources.tables import Tables
from gridops.timeframe import HOUR

log = logging.getLogger(__name__)

_FULL_HOUR_TOLERANCE = 1e-6


def _reading_fault_reason() -> Column:
    return (
        F.when(F.isnull("energy_net_kwh"), "no_energy")
        .when(F.zeroifnull("interval_minutes") <= 0, "no_interval")
        .when(~has_plausible_event_time(), "wrong_clock")
    )


def _aggregate_by_hour(readings: DataFrame) -> DataFrame:
    """Aggregate readings by meter and `hour`, grouping invalid readings under a null `hour`.

    Readings are deduplicated by meter and event time, keeping the highest `reading_id`.
    `deliveries` is the row count before deduplication.
    """
    return (
        readings.groupBy(
            "meter_id",
            F.when(_reading_fault_reason().isNull(), F.col("event_time")).alias(
                "event_time"
            ),
        )
        .agg(
            F.max_by("energy_net_kwh", "reading_id").alias("energy"),
            F.max_by("interval_minutes", "reading_id").alias("minutes"),
            F.count("*").alias("deliveries"),
        )
        .groupBy("meter_id", bin_index("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("energy").alias("measured_kwh"),
            F.sum("minutes").alias("covered_minutes"),
            F.sum("deliveries").alias("deliveries"),
        )
    )


def _fill_missing_hours(hourly: DataFrame) -> DataFrame:
    window = Window.partitionBy(sort_prefix_hash("meter_id"), "meter_id").orderBy(
        "hour"
    )
    scaled_energy = F.col("measured_kwh") * 60 / F.col("covered_minutes")
    hour_offset = F.col("hours_later")
    delta_cols = {
        "hours_to_next": F.coalesce(
            F.lead("hour").over(window) - F.col("hour"), F.lit(1)
        ),
        "change": F.zeroifnull(F.lead(scaled_energy).over(window) - scaled_energy),
    }
    is_full_hour = F.abs(F.col("covered_minutes") - 60) <= _FULL_HOUR_TOLERANCE
    sum_cols = ("reading_count", "measured_kwh", "covered_minutes")
    return (
        hourly.withColumns(delta_cols)
        .withColumn(
            "hours_later", F.explode(F.sequence(F.lit(0), F.col("hours_to_next") - 1))
        )
        .select(
            "meter_id",
            bin_time(F.col("hour") + hour_offset, HOUR).alias("hour_start"),
            *(
                F.when(hour_offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in sum_cols
            ),
            (
                scaled_energy + F.col("change") * hour_offset / F.col("hours_to_next")
            ).alias("energy_kwh"),
            F.when(hour_offset > 0, "estimated")
            .when(is_full_hour, "measured")
            .otherwise("scaled")
            .alias("quality"),
        )
    )


def hourly_energy_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return each meter's hourly energy from its first reading to its last, with a quality flag.

    An hour is `measured` if its readings cover exactly 60 minutes, `scaled` to a full hour if they cover more
    or less, and `estimated` by linear interpolation if it has none. The `energy_ledger` directory is fully
    overwritten. It contains `hours`, `rejected_readings` with rejection reasons, and `totals`, which reconcile
    with the input row count.

    Readings are scanned twice: once for the hourly aggregates, which are then joined to the meters table,
    and once to extract the rejected rows.
    """
    tables = Tables(spark, data_dir)
    readings = tables["meter_readings"]
    registered = tables["meters"].selectExpr("meter_id", "true AS registered")
    hourly = checkpoint(
        _aggregate_by_hour(readings).join(registered, "meter_id", "left")
    )
    valid_hours = hourly.filter("registered AND hour IS NOT NULL")
    unregistered = hourly.filter(F.isnull("registered")).selectExpr(
        "meter_id", "'unregistered_meter' AS reject_reason"
    )
    row_counts = hourly.withColumnRenamed("deliveries", ROW_COUNT_COLUMN)
    flagged = join_dimension(
        readings,
        unregistered.distinct(),
        "meter_id",
        spread_by="reading_id",
        history=row_counts,
    )
    flagged = flagged.withColumn(
        "reject_reason", F.coalesce("reject_reason", _reading_fault_reason())
    )
    outputs = {
        "hours": _fill_missing_hours(valid_hours),
        "rejected_readings": flagged.filter(F.isnotnull("reject_reason")),
    }

    def write_outputs(path: str) -> None:
        run_concurrently(
            spark, lambda name: outputs[name].write.parquet(f"{path}/{name}"), outputs
        )
        valid_hours.agg(
            F.zeroifnull(F.sum("reading_count")).alias("counted"),
            F.zeroifnull(F.sum("deliveries") - F.sum("reading_count")).alias(
                "superseded"
            ),
            F.lit(spark.read.parquet(f"{path}/rejected_readings").count())
            .cast("long")
            .alias("rejected"),
        ).write.parquet(f"{path}/totals")

    ledger = OverwriteTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'ledger')}/energy_ledger"
    )
    ledger.replace_with(write_outputs)
    log.info(
        "readings: %s", spark.read.parquet(f"{ledger.path}/totals").first().asDict()
    )
    return spark.read.parquet(f"{ledger.path}/hours")
