"""Time-series correlation within a meter, within a feeder, and between neighbouring meters.

All series in a job are aligned to a common time axis that ends just before `now`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, as_list, validate_selection
from gridops.functions.matrices import TOLERANCE
from gridops.operators.correlation import (
    correlate_small_groups,
    correlate_pairwise,
    self_correlation,
)
from gridops.operators.series import Axis, aggregate_by_bin, points_by_metric
from gridops.operators.similar_series import correlated_pairs
from gridops.operators.skew import join_dimension, skew_join
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.assets.model import enrich_readings
from gridops.plans.series.analysis import DEFAULT_SPAN
from gridops.plans.series.comparison import correlation_axis
from gridops.plans.series.tags import TagSelection
from gridops.session import checkpoint
from gridops.sources.schemas import METRICS
from gridops.sources.tables import Tables
from gridops.timeframe import DEFAULT_NOW, MINUTE, SeriesWindow


def tag_correlation(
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
    """Correlate tags pairwise within each meter, or correlate the given `tags` regardless of meter.

    Returns one row per unordered pair, including self-pairs. Empty bins count as 0. A constant series gives null.
    If given, `window` overrides `now`, `span` and `step`. Explicit `tags` are correlated in tiles, so long lists scale.
    """
    axis = correlation_axis(window) if window else Axis.common_before(now, span, step)
    series = TagSelection(tags, metrics).points(
        Tables(spark, data_dir), axis, aggregation
    )
    if tags is None:
        pairs = correlate_small_groups(series, "meter_id", "tag").drop("meter_id")
    else:
        tag_series = checkpoint(
            series.withColumns(
                {"together": F.lit(""), "tags": F.lit(len(as_list(tags)))}
            )
        )
        cross_pairs = correlate_pairwise(
            tag_series, "together", "tag", group_size="tags", empty_as=0.0
        )
        pairs = cross_pairs.select("a", "b", "coefficient").union(
            tag_series.select("tag", "tag", self_correlation(tag_series.points))
        )
    return pairs.toDF("tag", "tag1", "correlation_coefficient")


def correlated_tag_search(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.95,
    metrics: Selection = ("active_power_kw", "voltage_volts"),
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Find all tag pairs across the grid whose absolute correlation is at least `threshold`.

    Pairs can span any meters and any of the `metrics`, so this finds meters that share a supply or a fault regardless
    of the recorded topology. Empty bins count as 0, and constant series are excluded. There are no false negatives.
    """

    def extract_meter_id(tag_col: str) -> Column:
        return F.regexp_replace(tag_col, r"-\w+\z", "")

    series = TagSelection(None, metrics).points(
        Tables(spark, data_dir), Axis.common_before(now, span, step)
    )
    pairs = correlated_pairs(series, "tag", threshold).select(
        "a", "b", extract_meter_id("a"), extract_meter_id("b"), "coefficient"
    )
    return pairs.toDF("tag", "tag1", "meter_id", "meter_id1", "correlation_coefficient")


def metric_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Selection = (
        "active_power_kw",
        "current_amps",
        "thd_current_percent",
        "voltage_volts",
    ),
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Compute the upper-triangular correlation matrix of each feeder's metric averages. Empty bins count as 0."""
    metric_names = sorted(validate_selection(metrics, METRICS, "metric"))
    axis = Axis.common_before(now, span, step)
    tables = Tables(spark, data_dir)
    readings = enrich_readings(
        tables, "feeder_id", period=axis.time_range, meters=[F.isnotnull("feeder_id")]
    )
    averages = {name: F.coalesce(F.avg(name), F.lit(0.0)) for name in metric_names}
    bins = aggregate_by_bin(readings, ["feeder_id"], axis, averages)
    series = points_by_metric(bins, "feeder_id", metric_names, axis)
    pivot_columns = [
        F.max(F.when(F.col("other") == name, F.col("coefficient"))).alias(name)
        for name in metric_names
    ]
    return (
        correlate_small_groups(series, "feeder_id", "metric")
        .groupBy("feeder_id", "metric")
        .agg(*pivot_columns)
    )


def neighbour_voltage_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Correlate the voltage of meters on the same transformer, over the bins in which both reported.

    These meters should be highly correlated; one that is not may be mapped to the wrong transformer.
    The result has one row per pair, so it grows quadratically with the number of meters per transformer;
    `transformer_voltage_agreement` scales linearly.
    """
    axis = Axis.common_before(now, span, step)
    tables = Tables(spark, data_dir)
    meters = meters_with(tables, "transformer_id")
    shared_transformers = (
        meters.groupBy("transformer_id")
        .agg(F.count("*").alias("meters"))
        .filter(F.col("meters") > 1)
    )
    neighbours = join_dimension(
        meters, shared_transformers, "transformer_id", spread_by="meter_id", how="inner"
    )
    series = (
        TagSelection(None, "voltage_volts")
        .points(tables, axis)
        .join(neighbours, "meter_id")
    )
    pairs = correlate_pairwise(
        series, "transformer_id", "meter_id", group_size="meters"
    )
    return pairs.toDF(
        "transformer_id",
        "meter_a",
        "meter_b",
        "shared_minutes",
        "correlation_coefficient",
    )


def transformer_voltage_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    span: timedelta = DEFAULT_SPAN,
    step: timedelta = MINUTE,
) -> DataFrame:
    """Correlate each meter's voltage with the average of the other meters on its transformer.

    This finds the same incorrectly mapped meters as the pairwise comparison with one row per meter, so it scales to
    transformers of any size. Voltages are normalised by nominal voltage, and readings without power are excluded.
    """
    axis = Axis.common_before(now, span, step)
    tables = Tables(spark, data_dir)
    powered_readings = tables.during("meter_readings", axis.time_range).filter(
        F.col("voltage_volts") > 0
    )
    meters = meters_with(tables, "transformer_id", "voltage").filter(
        F.col("voltage") > 0
    )
    normalised_voltages = checkpoint(
        aggregate_by_bin(
            powered_readings, ["meter_id"], axis, {"volts": F.avg("voltage_volts")}
        )
        .join(meters, "meter_id")
        .select(
            "meter_id",
            "transformer_id",
            "bin",
            (F.col("volts") / F.col("voltage")).alias("own"),
        )
    )
    transformer_totals = normalised_voltages.groupBy("transformer_id", "bin").agg(
        F.sum("own").alias("total"), F.count("*").alias("meters")
    )
    both_vary = (
        F.least(F.max("own") - F.min("own"), F.max("others") - F.min("others"))
        > TOLERANCE
    )
    coefficient = F.try_divide(
        F.covar_pop("own", "others"), F.stddev_pop("own") * F.stddev_pop("others")
    )
    return (
        skew_join(
            normalised_voltages,
            transformer_totals.filter(F.col("meters") > 1),
            ["transformer_id", "bin"],
            "meter_id",
            "inner",
        )
        .withColumn(
            "others", F.try_divide(F.col("total") - F.col("own"), F.col("meters") - 1)
        )
        .groupBy("meter_id", "transformer_id")
        .agg(
            F.count("*").alias("shared_bins"),
            F.when(both_vary, coefficient).alias("correlation_coefficient"),
        )
    )
