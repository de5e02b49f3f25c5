"""Resampled tag series: aggregation, gap filling, statistics, anomaly detection and seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, expand_struct
from gridops.functions.series import (
    autocorrelation_cycle,
    decompose,
    fill_constant,
    fill_linear,
    statistics,
)
from gridops.functions.timestamps import bin_time
from gridops.operators.series import (
    Axis,
    aggregate_by_bin,
    explode_series,
    with_empty_bins,
)
from gridops.plans.series.tags import TagSelection
from gridops.sources.schemas import METRICS
from gridops.sources.tables import Tables
from gridops.timeframe import DAY, DEFAULT_NOW, HOUR, MINUTE, SeriesWindow

DEFAULT_SPAN = 2 * HOUR


def tag_series_aggregations(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = ("energy_delivered_kwh", "power_factor"),
    now: datetime = DEFAULT_NOW,
    span: timedelta = 2 * DAY,
    step: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Compute all six aggregations per tag and bin, including empty bins between a tag's first and last value."""
    selection = TagSelection(tags, metrics)
    axis = Axis.up_to(now, span, step)
    values = selection.values(selection.readings(Tables(spark, data_dir), axis))
    value = F.col("tag_value")
    occurrences = F.col("times")
    aggregates = {
        "avg_value": F.sum(value * occurrences) / F.sum(occurrences),
        "count_value": F.sum(occurrences),
        "distinct_value": F.count("*"),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "sum_value": F.sum(value * occurrences),
    }
    bins = (
        aggregate_by_bin(values, ["tag", "tag_value"], axis, {"times": F.count("*")})
        .groupBy("tag", "bin")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return with_empty_bins(bins, ["tag"]).select(
        "tag",
        bin_time(F.col("bin"), step).alias("bin_start"),
        *aggregates,
        F.coalesce("count_value", F.lit(0)).alias("record_count"),
    )


def tag_series_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = "voltage_volts",
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Resample all tags onto a common time axis that ends before `now`.

    Interior gaps are linearly interpolated; leading and trailing gaps take the nearest value.
    """
    points = TagSelection(tags, metrics).points(
        Tables(spark, data_dir), Axis.common_before(now, span, step)
    )
    filled = points.select(
        "tag", expand_struct(fill_linear(F.col("points")))
    ).withColumnRenamed("values", "series_value")
    return explode_series(filled, ["series_value", "is_filled"], step)


def tag_series_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = METRICS,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
    aggregation: str = "avg",
    window: SeriesWindow | None = None,
) -> DataFrame:
    """Compute descriptive statistics per tag. Empty bins between a tag's first and last value count as 0.

    If given, `window` overrides `now`, `span` and `step`.
    """
    axis = (
        Axis(window.time_range, window.step) if window else Axis.up_to(now, span, step)
    )
    points = TagSelection(tags, metrics).points(
        Tables(spark, data_dir), axis, aggregation
    )
    return points.select(
        "tag", expand_struct(statistics(fill_constant(F.col("points"), 0.0)))
    )


def tag_anomaly_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = METRICS,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Return each tag's outliers, with `direction` 1 if above its trend line and -1 if below."""
    points = TagSelection(tags, metrics).points(
        Tables(spark, data_dir), Axis.up_to(now, span, step)
    )
    components = ["series_value", "anomaly_flag"]
    series = points.select(
        "tag",
        expand_struct(
            decompose(fill_linear(F.col("points")), period=0, parts=components)
        ),
    )
    exploded = explode_series(
        series.filter(F.arrays_overlap("anomaly_flag", F.lit([-1, 1]))).drop("period"),
        components,
        step,
    )
    return exploded.filter(F.col("anomaly_flag") != 0).withColumnRenamed(
        "anomaly_flag", "direction"
    )


def _active_power_points(tables: Tables, now: datetime, span: timedelta) -> DataFrame:
    return TagSelection(None, "active_power_kw").points(
        tables, Axis.up_to(now, span, MINUTE)
    )


def seasonal_load_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    cycle_minutes: int = 15,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Decompose each meter's active power into trend and seasonality of a known period, and flag residual outliers."""
    loads = _active_power_points(Tables(spark, data_dir), now, span)
    series = loads.select(
        "meter_id",
        expand_struct(decompose(fill_linear(F.col("points")), cycle_minutes)),
    )
    return explode_series(
        series.drop("period"),
        ["series_value", "trend", "baseline", "anomaly_flag"],
        MINUTE,
    )


def load_period_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
) -> DataFrame:
    """Detect the period, if any, of each meter's active power from its highest autocorrelation peak after detrending."""
    loads = _active_power_points(Tables(spark, data_dir), now, span)
    cycles = loads.select(
        "meter_id", expand_struct(autocorrelation_cycle(fill_linear(F.col("points"))))
    )
    return cycles.withColumnRenamed("period", "period_minutes")
