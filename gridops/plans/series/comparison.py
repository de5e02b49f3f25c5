"""The comparison report: tag statistics and correlations across meters, for one time range and step."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import Selection, make_struct
from gridops.functions.series import fill_constant, statistics
from gridops.operators.correlation import correlate_pairwise, self_correlation
from gridops.operators.series import Axis
from gridops.operators.skew import join_dimension
from gridops.plans.assets.hierarchy import meters_with
from gridops.plans.series.tags import TagSelection
from gridops.session import checkpoint
from gridops.sources.tables import Tables
from gridops.timeframe import CUSTOM_PERIOD, DEFAULT_NOW, HOUR, SeriesWindow

log = logging.getLogger(__name__)

DEFAULT_WINDOW = SeriesWindow(
    CUSTOM_PERIOD, max_bins=100, start=DEFAULT_NOW - 50.5 * HOUR, end=DEFAULT_NOW
)

_STATISTICS = ("min_value", "max_value", "avg_value", "stdev_value", "variance_value")


def correlation_axis(window: SeriesWindow) -> Axis:
    """Return a time axis common to all series, aligned to the window's start and excluding its end."""
    time_range = replace(window.time_range, include_end=False)
    return Axis(time_range, window.step, common=True, origin=time_range.start)


def tag_comparison_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = ("active_power_kw", "voltage_volts"),
    window: SeriesWindow = DEFAULT_WINDOW,
    aggregation: str = "avg",
) -> DataFrame:
    """Compare tags pairwise within each customer, or compare the given `tags` regardless of customer.

    Returns one row per unordered pair with its correlation, plus a self-pair per tag that also holds its statistics.
    Empty bins count as 0. The step is widened until the range fits the bin limit; it is included in every row
    and logged with the period. `customer_id` is null when `tags` is given.
    """
    tables = Tables(spark, data_dir)
    selection = TagSelection(tags, metrics)
    axis = correlation_axis(window)
    log.info("comparing %s in steps of %s", window.time_range.label, window.step)
    tag_stats = selection.points(
        tables, Axis(window.time_range, window.step), aggregation
    ).select(
        "meter_id",
        "tag",
        statistics(fill_constant(F.col("points"), 0.0)).alias("statistics"),
    )
    if tags is None:
        tag_stats = tag_stats.join(meters_with(tables, "customer_id"), "meter_id")
    else:
        tag_stats = tag_stats.withColumn("customer_id", F.lit(""))
    empty_points = make_struct(
        bins=F.array(), values=F.array(), first_bin=axis.ends[0], last_bin=axis.ends[1]
    )
    aligned_points = selection.points(tables, axis, aggregation).select("tag", "points")
    series = checkpoint(
        tag_stats.join(aligned_points, "tag", "left").withColumn(
            "points", F.coalesce("points", empty_points)
        )
    )

    with_group_size = join_dimension(
        series,
        series.groupBy("customer_id").agg(F.count("*").alias("tags")),
        "customer_id",
        "tag",
    )
    pairs = correlate_pairwise(
        with_group_size, "customer_id", "tag", group_size="tags", empty_as=0.0
    ).drop("shared_bins")
    self_pairs = series.select(
        F.col("customer_id").alias("group"),
        *(F.col("tag").alias(side) for side in "ab"),
        self_correlation(F.col("points")).alias("coefficient"),
        *(f"statistics.{name}" for name in _STATISTICS),
    )
    return self_pairs.unionByName(pairs, allowMissingColumns=True).select(
        F.when(F.lit(tags is None), F.col("group")).alias("customer_id"),
        F.col("a").alias("tag"),
        F.col("b").alias("tag1"),
        F.lit(window.step.total_seconds()).cast("long").alias("step_seconds"),
        F.col("coefficient").alias("correlation_coefficient"),
        *_STATISTICS,
    )
