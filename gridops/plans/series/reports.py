"""Interactive time-series reports, parameterised by slicer option labels."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.common import (
    Selection,
    aggregate,
    array_mean,
    as_list,
    validate_selection,
    expand_struct,
    is_selected,
    make_struct,
)
from gridops.functions.series import decompose, fill_linear
from gridops.functions.timestamps import bin_start
from gridops.operators.series import (
    Axis,
    bins_to_points,
    aggregate_by_bin,
    explode_series,
    collect_bins,
)
from gridops.plans.fleet.events import cast_measures
from gridops.plans.series.tags import TagSelection
from gridops.sources.tables import Tables
from gridops.timeframe import (
    AUTO_STEP,
    CUSTOM_PERIOD,
    DEFAULT_BIN_LIMIT,
    DEFAULT_NOW,
    LOOKBACK_OPTIONS,
    PERIOD_OPTIONS,
    SECOND,
    STEP_OPTIONS,
    SeriesWindow,
    parse_span,
)

ANOMALY_MARKER = "●"
ANOMALY_COMPONENTS = ("series_value", "anomaly_flag")
NO_METRIC = "*none*"
# The truck measures that can be charted.
VEHICLE_METRICS = (
    "engine_rpm",
    "vehicle_speed",
    "engine_temp",
    "fuel_level",
    "gear_lever_position",
    "lat",
    "lon",
    "torque_at_transmission",
    "transmission_temp",
    "tire_pressure",
    "steering_wheel_angle",
)
# Dimensions a chart can be split or coloured by, mapped to their report columns.
CHART_DIMENSIONS = {"none": None, "tag": "tag", "meter": "meter_id", "metric": "metric"}

OPTION_LISTS = {
    "look_backs": LOOKBACK_OPTIONS,
    "periods": [CUSTOM_PERIOD, *PERIOD_OPTIONS],
    "steps": [AUTO_STEP, *STEP_OPTIONS],
}


def _flag_anomalies(points: Column) -> Column:
    return decompose(fill_linear(points), period=None, parts=ANOMALY_COMPONENTS)


def meter_series_report(
    spark: SparkSession,
    data_dir: str,
    *,
    tags: Selection | None = None,
    metrics: Selection = ("active_power_kw", "voltage_volts"),
    window: SeriesWindow = SeriesWindow("2hours", "1min"),
    aggregation: str = "avg",
) -> DataFrame:
    """Resample each tag's series, fill gaps, detect its seasonal period and flag anomalies.

    The report covers the given `tags`, or else the `metrics` of all meters. A point is anomalous if its
    residual is an outlier after removing trend and seasonality.
    """
    axis = Axis(window.time_range, window.step)
    return series_with_anomalies(
        TagSelection(tags, metrics).points(Tables(spark, data_dir), axis, aggregation),
        axis.step,
    )


def series_with_anomalies(points: DataFrame, step: timedelta) -> DataFrame:
    """Build the meter series report rows from each tag's `points`."""
    flagged_series = points.select(
        "tag", "meter_id", "metric", expand_struct(_flag_anomalies(F.col("points")))
    )
    is_anomaly = F.col("anomaly_flag") != 0
    return explode_series(flagged_series, ANOMALY_COMPONENTS, step).select(
        "tag",
        "bin_start",
        "meter_id",
        "metric",
        "series_value",
        "period",
        F.when(is_anomaly, F.col("series_value")).alias("anomaly"),
        F.when(is_anomaly, ANOMALY_MARKER).otherwise("").alias("anomaly_indicator"),
    )


def chart_points(report: DataFrame, split_by: str, colour_by: str) -> DataFrame:
    """Aggregate a meter series report to the maximum value per panel, line and time bin."""

    def resolve_dimension(name: str) -> Column:
        validate_selection(name, CHART_DIMENSIONS, "chart dimension")
        return F.col(CHART_DIMENSIONS[name]) if CHART_DIMENSIONS[name] else F.lit("")

    return report.groupBy(
        resolve_dimension(split_by).alias("panel"),
        resolve_dimension(colour_by).alias("line"),
        "bin_start",
    ).agg(
        F.max("series_value").alias("series_value"), F.max("anomaly").alias("anomaly")
    )


def meter_series_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    split_by: str = "metric",
    colour_by: str = "meter",
    tags: Selection | None = None,
    window: SeriesWindow = SeriesWindow("2hours", "1min"),
    aggregation: str = "avg",
) -> DataFrame:
    """Return the meter series report as chart points, split into panels and coloured by tag, meter, metric or none."""
    report = meter_series_report(
        spark, data_dir, tags=tags, window=window, aggregation=aggregation
    )
    return chart_points(report, split_by, colour_by)


def _vehicle_metric(name: str) -> Column:
    validate_selection(name, (*VEHICLE_METRICS, NO_METRIC), "metric")
    if name == NO_METRIC:
        return F.lit(None).cast("double")
    if name == "tire_pressure":
        return array_mean(F.array_compact(F.map_values(name)))
    return F.col(name)


def vehicle_series_report(
    spark: SparkSession,
    data_dir: str,
    *,
    vehicles: Selection | None = None,
    metric1: str = "engine_rpm",
    metric2: str = "vehicle_speed",
    window: SeriesWindow = SeriesWindow("1hour"),
    aggregation: str = "avg",
) -> DataFrame:
    """Resample two metrics per truck onto one time axis, fill gaps, detect seasonal periods and flag anomalies.

    The metric ``*none*``, or a second metric equal to the first, gives a null series. Tire pressure is
    charted as the mean of a truck's tires.
    """
    axis = Axis(window.time_range, window.step)
    measures = {
        "1": _vehicle_metric(metric1),
        "2": _vehicle_metric(NO_METRIC if metric2 == metric1 else metric2),
    }
    events = Tables(spark, data_dir).during("vehicle_telemetry", axis.time_range)
    events = cast_measures(
        events.filter(is_selected("vehicle_id", vehicles)), metric1, metric2
    )
    aggregates = {
        f"metric{n}": aggregate(aggregation, measure) for n, measure in measures.items()
    }
    bin_bounds = F.array_min("bins.bin"), F.array_max("bins.bin")
    flagged_metrics = make_struct(
        **{
            name: _flag_anomalies(bins_to_points(F.col("bins")[name], *bin_bounds))
            for name in aggregates
        }
    )
    vehicle_series = (
        collect_bins(
            aggregate_by_bin(events, ["vehicle_id"], axis, aggregates), "vehicle_id"
        )
        .select("vehicle_id", expand_struct(flagged_metrics))
        .select(
            "vehicle_id",
            "metric1.first_bin",
            *(F.col(f"metric{n}.series_value").alias(f"metric{n}") for n in measures),
            *(F.col(f"metric{n}.period").alias(f"period{n}") for n in measures),
            *(F.col(f"metric{n}.anomaly_flag").alias(f"flag{n}") for n in measures),
        )
    )
    anomalies = [
        F.when(F.col(f"flag{n}") != 0, F.col(f"metric{n}")).alias(f"anomalies{n}")
        for n in measures
    ]
    exploded = explode_series(
        vehicle_series, ["metric1", "metric2", "flag1", "flag2"], axis.step
    )
    return exploded.select(
        "vehicle_id",
        "bin_start",
        "metric1",
        "metric2",
        "period1",
        "period2",
        *anomalies,
    )


def option_table(spark: SparkSession, name: str) -> DataFrame:
    """Return a slicer's options (`look_backs`, `periods` or `steps`) as `label` and `seconds`, shortest first."""
    validate_selection(name, OPTION_LISTS, "option list")
    rows = [
        (
            label,
            0 if label in (AUTO_STEP, CUSTOM_PERIOD) else parse_span(label) // SECOND,
        )
        for label in OPTION_LISTS[name]
    ]
    return spark.createDataFrame(rows, "label string, seconds bigint").orderBy(
        "seconds"
    )


def series_window_steps(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Selection = ("1hour", "1day", "365days"),
    preferred_steps: Selection = (AUTO_STEP, "1min"),
    bin_limits: Sequence[int] = (100, DEFAULT_BIN_LIMIT),
    now: datetime = DEFAULT_NOW,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the grid's average power series for every combination of period, preferred step and bin limit.

    Each combination resolves to a time range and a step; `start` and `end` override `periods` with a custom range.
    The readings are scanned once and pre-aggregated at the greatest common divisor of all steps, then rolled up.
    """
    periods = CUSTOM_PERIOD if start or end else periods
    combinations = product(
        as_list(periods), as_list(preferred_steps), dict.fromkeys(bin_limits)
    )
    windows = [
        SeriesWindow(*combination, now, start, end) for combination in combinations
    ]
    range_flag_cols = {
        window.time_range: f"in_range_{index}" for index, window in enumerate(windows)
    }
    widest_range = max(range_flag_cols, key=lambda time_range: time_range.length)
    base_step = math.gcd(*(window.step // SECOND for window in windows)) * SECOND

    def build_rollup_key(window: SeriesWindow) -> Column:
        rollup_key = make_struct(
            look_back=F.lit(window.period),
            preferred=F.lit(window.preferred_step),
            max_bins=F.lit(window.max_bins),
            bin_start=bin_start("fine_bin", window.step),
            step_seconds=F.lit(window.step // SECOND).cast("long"),
            widened=F.lit(window.widened),
            period_label=F.lit(window.time_range.label),
        )
        return F.when(F.col(range_flag_cols[window.time_range]), rollup_key)

    power = F.col("active_power_kw")
    total_cols = ["readings", "power_sum", "power_count"]
    partial_aggregates = (
        Tables(spark, data_dir)
        .during("meter_readings", widest_range)
        .withColumns(
            {name: time_range.covers() for time_range, name in range_flag_cols.items()}
        )
        .groupBy(
            bin_start("event_time", base_step).alias("fine_bin"),
            *range_flag_cols.values(),
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum(power).alias("power_sum"),
            F.count(power).alias("power_count"),
        )
        .select(
            F.inline(F.array_compact(F.array(*map(build_rollup_key, windows)))),
            *total_cols,
        )
    )
    return partial_aggregates.groupBy(partial_aggregates.drop(*total_cols).columns).agg(
        F.sum("readings").alias("reading_count"),
        F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias("avg_power_kw"),
    )
